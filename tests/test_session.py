"""Scratch locations: the shared checkpoint folder wins, and paths are never reused."""

from propledger.session import checkpoint_root, fresh_path, scratch_dir


def test_scratch_lives_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    assert scratch_dir(spark, "x").startswith(root.rstrip("/"))


def test_fresh_paths_never_repeat(tmp_path):
    paths = {fresh_path(str(tmp_path), "staged") for _ in range(50)}
    assert len(paths) == 50
