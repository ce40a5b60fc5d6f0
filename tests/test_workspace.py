"""Tests for materializing intermediate results in the configured checkpoint directory."""

from types import SimpleNamespace

import pytest

from quotemill import files
from quotemill.workspace import materialize, release, get_shared_folder


def make_stub_session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    input_files = materialize(spark.range(3)).inputFiles()
    assert input_files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in input_files
    )


def test_local_disk_fallback_requires_local_mode():
    assert get_shared_folder(make_stub_session("local[2]"))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master))


def test_release_deletes_only_temporary_tables(spark, tmp_path):
    temp_df = materialize(spark.range(3))
    persistent_df = materialize(spark.range(3), str(tmp_path / "kept"))
    temp_file = temp_df.inputFiles()[0]
    release(temp_df, persistent_df, spark.range(3))
    assert not files.exists(spark, temp_file)
    assert persistent_df.count() == 3
