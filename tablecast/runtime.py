"""Spark session setup and shared runtime utilities: checkpointing, temporary directories and concurrent jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecast.sources.folders import remove_at_exit, remove_dir

Item = TypeVar("Item")
Result = TypeVar("Result")

SEED = 42
CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
HIGH_COMPRESSION_CODEC = "zstd"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column operation triples the time spent building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_RUN_ID = uuid.uuid4().hex
_checkpoint_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. Master and resources come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName("tablecast")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local master may leave the setting out."""
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None)
                or _get_local_checkpoint_dir(sc.master)
            )
        return sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor of {master} can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="tablecast-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    return checkpoint_dir


def new_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage that is deleted when the application exits."""
    run_dir = f"{get_checkpoint_root(spark)}/work-{_RUN_ID}"
    remove_at_exit(spark, run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is cheap to reuse and survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, whose accurate size statistics let later joins broadcast it if it is small."""
    return _write_and_reread(df, new_temp_dir(df.sparkSession, "lookup"))


def materialize_wide(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as compressed Parquet, avoiding the eight bytes per value that a checkpoint takes."""
    return _write_and_reread(
        df, new_temp_dir(df.sparkSession, "wide"), HIGH_COMPRESSION_CODEC
    )


@contextmanager
def scratch_tables(
    spark: SparkSession, codec: str | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize_lookup` whose tables are deleted when the context exits."""
    scratch_dir = new_temp_dir(spark, "scratch")
    try:
        yield lambda df: _write_and_reread(
            df, f"{scratch_dir}/{uuid.uuid4().hex}", codec
        )
    finally:
        remove_dir(spark, scratch_dir)


def _write_and_reread(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for small but compute-heavy stages that should not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted parameters.

    Using Arrow embeds the data in the query plan, so reading it does not start a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that independent Spark jobs run concurrently.

    A single iterative fit would otherwise leave most cores idle between its stages.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
