"""Folders of image and other binary files: decoded image metadata and raw file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import files


def image_metadata(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Per image file: base name, height, width, channels, OpenCV mode and the folder label."""
    images = files.read_images(spark, root, glob)
    return images.select(
        files.base_name("path").alias("file_name"),
        "height",
        "width",
        "n_channels",
        "mode",
        F.col("label").cast("int").alias("label"),
    )


def binary_listing(spark: SparkSession, root: str, glob: str = "*.png") -> DataFrame:
    """Matching files of a partitioned folder: base name, size in bytes, partition label."""
    found = files.read_binary(spark, root, glob)
    return found.select(files.base_name("path").alias("file_name"), "length", F.col("label").cast("int").alias("label"))


def binary_recursive(spark: SparkSession, root: str, glob: str = "*.png") -> DataFrame:
    """Every matching file at any depth below ``root``: base name and size, no partition columns."""
    found = files.read_binary(spark, root, glob, recursive=True)
    return found.select(files.base_name("path").alias("file_name"), "length")
