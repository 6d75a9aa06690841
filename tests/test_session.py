"""Where jobs write: the shared checkpoint folder of the session."""

from __future__ import annotations

from marquee.session import ensure_checkpoint_folder, new_work_folder, shared_folder


def test_work_folders_are_fresh_and_shared(spark):
    base = shared_folder(spark)
    a, b = new_work_folder(spark, "job"), new_work_folder(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_checkpoints_can_be_written(spark):
    ensure_checkpoint_folder(spark)
    assert spark.sparkContext.getCheckpointDir()
    df = spark.range(10).checkpoint(eager=True)
    assert df.count() == 10
