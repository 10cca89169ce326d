"""Shared work folders: where they go, what may be removed, and materialized tables."""

import os

import pytest

from tripframe.session import checkpoint_root, materialize, new_work_dir, path_exists, remove_own_folder


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a.startswith(root.rstrip("/") + "/tripframe-x-") and a != b
    assert not path_exists(spark, a)


def test_only_own_work_folders_can_be_removed(spark, scratch_dir):
    with pytest.raises(ValueError):
        remove_own_folder(spark, scratch_dir)
    with pytest.raises(ValueError):
        remove_own_folder(spark, checkpoint_root(spark))
    assert os.path.isdir(scratch_dir)


def test_materialize_round_trip_and_cleanup(spark):
    frame = spark.range(10).selectExpr("id", "id * 2 AS twice")
    copy, path = materialize(frame, "copy")
    assert sorted(tuple(r) for r in copy.collect()) == sorted(tuple(r) for r in frame.collect())
    assert path_exists(spark, path)
    remove_own_folder(spark, path)
    assert not path_exists(spark, path)
