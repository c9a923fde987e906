"""Test that intermediate results are written to the shared checkpoint directory and cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ludex.scratch import materialize, new_scratch_path, scratch_scope
from ludex.session import run_concurrently


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: get_first_input_file(materialize(spark.range(1)))]
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in (scoped_file, unscoped_file)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_context), "step")
