"""Streams over tables stored as one file and as a folder, strict reading, the log overview and SQL over named frames."""

import os

import pytest
from quarry.sources import files
from quarry.streaming import devices as device_stream
from quarry.streaming import logs as log_stream
from tests.support import SMALL_DIR, normalise, spark_rows


@pytest.mark.parametrize(
    "table, job",
    [("access_log", log_stream.ingest_job), ("access_log", log_stream.hourly_status_job), ("device_readings", device_stream.co2_alerts_job)],
)
def test_streams_read_files_and_folders_alike(spark, scratch, table, job):
    spark.read.parquet(os.path.join(SMALL_DIR, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    rows = normalise(spark_rows(job(spark, SMALL_DIR)))
    assert rows and normalise(spark_rows(job(spark, scratch))) == rows


def test_strict_csv_checks_every_column_and_the_header(spark, scratch):
    def read(text):
        path = os.path.join(scratch, f"{abs(hash(text))}.csv")
        with open(path, "w") as f:
            f.write(text)
        return files.read_csv(spark, path, schema="a STRING, b STRING, n INT", strict=True)

    assert read("a,b,n\nx,y,1\n").count() == 1
    with pytest.raises(Exception):
        read("a,b,n\nx,y,one\n").collect()
    for use in (lambda df: df.count(), lambda df: df.select("a").collect()):
        with pytest.raises(Exception):
            use(read("a,b,n\nx,y,1\nx\n"))
        with pytest.raises(Exception):
            use(read("b,a,n\nx,y,1\n"))
