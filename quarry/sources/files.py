"""File readers and writers.

Readers take declared schemas wherever the caller has one: inference costs
an extra pass over the input and can guess wrong (leading zeros, codes read
as numbers). Writers overwrite by default, so rerunning a job replaces its
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Fully qualified name of Spark's Avro file format, used when the short
# name "avro" is not registered in the running session.
AVRO_FORMAT_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

Schema = T.StructType | str | None

# Null marker for CSV reads that must keep quoted empty fields as ''.
# Spark's default marker is the empty string, which turns both an unquoted
# empty field and a quoted "" into NULL; with a marker that cannot occur in
# text, only the unquoted empty field is NULL.
KEEP_EMPTY_STRINGS = "\u0000"

# CSV options that give back every value as it was written: NULL apart from '',
# padding, quotes, backslashes and line breaks. Only the text \N itself reads
# back as NULL, and a NUL character after a quote is lost. Use them for writing and for reading. Files whose values may hold
# line breaks can't be split between tasks, so keep each of them small.
LOSSLESS_CSV = {
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Largest number of rows in one file of a partitioned write.
PARTITION_FILE_ROWS = 5_000_000


def read_text(spark: SparkSession, path: str, whole_text: bool = False) -> DataFrame:
    """One row per line (LF, CRLF or CR ends a line), column ``value``."""
    return spark.read.text(path, wholetext=whole_text)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: Schema = None,
    header: bool = True,
    sep: str = ",",
    strict: bool = False,
    null_value: str | None = None,
    empty_value: str | None = None,
    encoding: str | None = None,
    infer_types: bool = True,
    **options: str,
) -> DataFrame:
    """Delimited text.

    Without ``schema``, column types are inferred from the values (an extra
    pass over the input) unless ``infer_types`` is False, in which case every
    column is a string. With ``strict``, a malformed row (wrong field count,
    a value that does not fit its column) fails the job instead of turning
    into NULLs: a wrong field count whichever columns are used, a value when its
    column is. A header whose names differ from the schema's fails, too.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is None:
        reader = reader.option("inferSchema", infer_types)
    else:
        reader = reader.schema(schema)
    if strict:
        # Without the other two, fields are only counted up to the last column in use, and a header's names not checked.
        reader = reader.option("mode", "FAILFAST").option("columnPruning", False).option("enforceSchema", False)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if empty_value is not None:
        reader = reader.option("emptyValue", empty_value)
    if encoding is not None:
        reader = reader.option("encoding", encoding)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_raw_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str, encoding: str | None = None
) -> DataFrame:
    """Delimited text with a header line and every field kept as a string.

    Quotes are removed, but a quoted blank stays ``''`` and padding is kept,
    so the cleaning rules downstream see the text exactly as written. An
    unquoted empty field (or a field missing from a short line) is NULL.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(
        spark,
        path,
        schema=schema,
        header=True,
        sep=sep,
        encoding=encoding,
        null_value=KEEP_EMPTY_STRINGS,
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )


def read_regex_records(
    spark: SparkSession,
    path: str,
    pattern: str,
    columns: Sequence[str],
    skip: str | None = None,
) -> DataFrame:
    """Text lines split into fields by a record pattern.

    ``pattern`` describes a whole line. Its capture group *i* becomes string
    column ``columns[i-1]``. A line the pattern does not match gives a row of
    NULLs. Lines matching ``skip`` (such as repeated header lines) are dropped.
    """
    lines = read_text(spark, path)
    return regex_records(lines, pattern, columns, skip)


def regex_records(
    lines: DataFrame, pattern: str, columns: Sequence[str], skip: str | None = None
) -> DataFrame:
    """Split the ``value`` column of ``lines`` into fields by a record pattern (see above).

    Each line is matched once: the match is replaced by its fields with line
    breaks around them, which a line itself can't hold, and then split there.
    """
    value = F.col("value")
    if skip is not None:
        lines = lines.where(~F.coalesce(value.rlike(skip), F.lit(False)))
    marked = "".join(f"\n${i}" for i in range(1, len(columns) + 1))
    fields = F.split(F.regexp_replace(value, f"\\A(?:{pattern})\\z", marked), "\n", len(columns) + 1)
    return lines.select(fields.alias("fields")).select(*[F.get("fields", F.lit(i + 1)).alias(c) for i, c in enumerate(columns)])


def read_json(spark: SparkSession, path: str, schema: Schema = None, strict: bool = False) -> DataFrame:
    """JSON lines; the schema is inferred when none is declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if strict:
        # Without the other two, fields are only counted up to the last column in use, and a header's names not checked.
        reader = reader.option("mode", "FAILFAST").option("columnPruning", False).option("enforceSchema", False)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Parquet files; partition folders become columns."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """ORC files; the schema comes from the files."""
    return spark.read.orc(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro files, through the short format name or Spark's Avro class."""
    try:
        return spark.read.format("avro").load(path)
    except AnalysisException:
        return spark.read.format(AVRO_FORMAT_CLASS).load(path)


def read_images(spark: SparkSession, path: str, glob: str | None = None, drop_unreadable: bool = False) -> DataFrame:
    """Decoded images, one row per file: path, size, channels, OpenCV mode, plus partition columns.

    A file that isn't a readable image has -1 in all of these, or no row with ``drop_unreadable``.
    """
    reader = spark.read.format("image").option("dropInvalid", drop_unreadable)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    extra = [c for c in df.columns if c != "image"]
    return df.select(
        F.col("image.origin").alias("path"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"),
        *extra,
    )


def read_binary(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Whole files as binary records: path, modificationTime, length, content.

    With ``recursive`` every matching file below ``path`` is read and no
    partition columns are discovered.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.load(path)


def base_name(path_col: str = "path") -> Column:
    """Column: the last path component of a file path or URI."""
    return F.regexp_extract(F.col(path_col), r"([^/]+)$", 1)


@contextmanager
def open_together(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let partitioned writes keep a file open in each of up to ``folders`` folders.

    Otherwise each task sorts its rows by folder first, and holds them in
    memory for that. Use it where the folders are few.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    max_records_per_file: int = PARTITION_FILE_ROWS,
    **options: str | bool,
) -> None:
    """Write ``df`` to ``path`` in ``fmt`` (parquet, json, csv, orc, avro, text).

    With ``partition_by``, rows are first clustered by the partition keys
    (a ``rebalance``: adaptive execution splits a partition holding a large
    share of the rows over several tasks), so each folder gets few files
    and no single task writes a hot partition alone; no file holds more
    than ``max_records_per_file`` rows.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("maxRecordsPerFile", max_records_per_file)
    for k, v in options.items():
        writer = writer.option(k, v)
    if fmt == "avro":
        try:
            writer.format("avro").save(path)
        except AnalysisException as err:
            if "avro" not in str(err).lower():
                raise
            writer.format(AVRO_FORMAT_CLASS).save(path)
        return
    writer.format(fmt).save(path)
