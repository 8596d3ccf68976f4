"""Preparation of language-model training text: tokenizing, cleaning, filtering and deduplicating documents.

Every module holds one operator with a general interface (a DataFrame and
column names in, a DataFrame out) and a job that applies it to a stored table.
Nothing outside this subpackage imports it.
"""
