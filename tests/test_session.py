"""Session helpers: the checkpoint folder."""

from __future__ import annotations

from oddpairs.session import checkpoint_root, scratch_dir


def test_checkpoint_root_reads_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root and root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b and a.startswith(root)
