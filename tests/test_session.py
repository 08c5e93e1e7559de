"""Work folders: unique, under the checkpoint folder, and removable only by the run that made them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revlens.session import checkpoint_root, materialize, release_work, work_path


def test_release_removes_only_own_folders(spark, tmp_path):
    root = checkpoint_root(spark).replace("file:", "")
    df = materialize(spark.range(10).withColumn("x", F.col("id") * 2), "scratch")
    assert df.count() == 10
    other = tmp_path / "not-ours"
    other.mkdir()
    p = work_path(spark, "never-written")
    assert p.startswith(checkpoint_root(spark))
    assert release_work(spark) >= 1
    assert other.exists()
    assert not any(name.startswith("scratch-") for name in os.listdir(f"{root}/revlens-work"))
    assert release_work(spark) == 0
