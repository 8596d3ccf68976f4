"""Running a streaming query over everything available, with a checkpoint that survives restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException


def file_stream(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int = 64,
    schema: StructType | str | None = None,
) -> DataFrame:
    """A stream of the rows of files arriving in ``folder`` (only names matching ``glob``).

    With no ``schema`` it is taken from the files already there, so the
    folder must not be empty. Each micro-batch reads at most
    ``max_files_per_trigger`` new files, which bounds its size however much
    has piled up.
    """
    stream = spark.readStream.format(fmt).option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    if schema is None:
        batch = spark.read.format(fmt)
        if glob:
            batch = batch.option("pathGlobFilter", glob)
        schema = batch.load(folder).schema
    return stream.schema(schema).load(folder)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop.

    Progress and state live in ``checkpoint``; running again with the same
    checkpoint continues where the last run ended, so input is neither
    lost nor counted twice across stops and restarts.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows a stream has written to ``path``; empty when it has written nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink for output mode ``update``: each micro-batch's changed rows get a folder of their own.

    What earlier batches wrote is never touched, so readers always find a whole
    result, and a batch costs as much as it changes. A batch that is repeated
    after a failure replaces its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_changes(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current rows of a result kept by :func:`add_changes`: of each key the one written last."""
    changes = read_result(spark, path, StructType([*schema, StructField("batch", LongType())]))
    values = [c for c in schema.names if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*(F.col(c) if c in keys else F.col(f"latest.{c}").alias(c) for c in schema.names))


def table_folder(tables_dir: str, name: str) -> str:
    """A path for ``file_stream`` that leads to table ``name``, whether it is stored as one file or as a folder of them.

    A stream's source must be a folder or a pattern; the brackets make a
    pattern that only this table's path matches.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
