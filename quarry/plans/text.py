"""Plain-text corpora: line counts and lines containing a word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import files

# A line break, and a line break that ends the text.
LINE_BREAK = r"\r\n|\r|\n"
LAST_BREAK = r"(?:\r\n|\r|\n)\z"


def line_counts(lines: DataFrame, needle: str = "Spark") -> DataFrame:
    """All lines and the lines containing ``needle`` (literal, case-sensitive), in one pass."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("value").contains(F.lit(needle))).cast("bigint").alias("n_matching"),
    )


def document_line_counts(docs: DataFrame, column: str = "text", needle: str = "Spark") -> DataFrame:
    """``line_counts`` computed straight from a text column, one document per row.

    Lines end at CRLF, CR or LF; a break at the very end starts no line and
    an empty or NULL text has none. Each document's lines are split and
    filtered inside the JVM (``split`` and ``filter``), so no line is ever
    a row of its own.
    """
    text = F.col(column)
    lines = F.split(F.regexp_replace(text, LAST_BREAK, ""), LINE_BREAK)
    has_lines = text.isNotNull() & (text != F.lit(""))
    n_lines = F.when(has_lines, F.size(lines)).otherwise(0)
    n_matching = F.when(has_lines, F.size(F.filter(lines, lambda line: line.contains(needle)))).otherwise(0)
    return docs.agg(
        F.sum(n_lines).cast("bigint").alias("n_lines"),
        F.sum(n_matching).cast("bigint").alias("n_matching"),
    )


def corpus_line_counts(spark: SparkSession, path: str, needle: str = "Spark") -> DataFrame:
    """``line_counts`` over the text files at ``path``."""
    return line_counts(files.read_text(spark, path), needle)


# Lines of each document: split at CRLF, CR or LF; a final break starts no line.
LINE_COUNTS_SQL = (
    "WITH d AS (SELECT regexp_replace(text, '\\r\\n|\\r', chr(10), 'g') AS t FROM documents "
    "WHERE text IS NOT NULL AND text <> ''), "
    "l AS (SELECT unnest(string_split(CASE WHEN suffix(t, chr(10)) THEN left(t, length(t) - 1) ELSE t END, "
    "chr(10))) AS line FROM d) "
    "SELECT count(*) AS n_lines, count(*) FILTER (WHERE contains(line, 'Spark')) AS n_matching FROM l"
)
