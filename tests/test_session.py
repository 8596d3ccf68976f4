"""Session helpers: the shared folder, and fresh names."""

from __future__ import annotations

from quarry.session import fresh_name, fresh_path, shared_root


def test_shared_root_comes_from_the_session(spark):
    root = shared_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    assert root == (configured.rstrip("/") if configured else spark.sparkContext.getCheckpointDir().rstrip("/"))
    first, second = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert first != second and first.startswith(root + "/x-")
    assert fresh_name("t") != fresh_name("t")
