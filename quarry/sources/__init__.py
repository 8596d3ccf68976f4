"""Readers and writers for files, databases and catalog tables."""
