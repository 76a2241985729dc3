from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tablecast import runtime


def test_temp_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (runtime.new_temp_dir(spark, "test") for _ in range(2))
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir") in first


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with runtime.scratch_tables(spark) as write_scratch:
        df = write_scratch(spark.range(3))
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 3 and files
    assert not any(map(Path.exists, files))


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_concurrent_steps_preserve_result_order_and_propagate_errors(spark):
    assert runtime.map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
