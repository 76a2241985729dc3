"""Helpers for reading file streams and running queries until all available data is processed."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablecast.runtime import new_temp_dir
from tablecast.sources.readers import Table

REPLAY_BATCHES = 3
# RocksDB keeps state on the executors' disks, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, table: Table, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, using the table's schema.

    Also applies any :data:`STATE_SETTINGS` that are not already set on the session.
    """
    for name, value in STATE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def replay(
    spark: SparkSession, table: Table, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches to backfill a streaming job.

    A batch consists of whole files, so a table with too few files is first copied, unchanged, into smaller ones.
    """
    source_dir = table.path_in(data_dir)
    df = table.load(spark, data_dir)
    if len(df.inputFiles()) < num_batches:
        source_dir = new_temp_dir(spark, table.name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(source_dir)
        df = spark.read.schema(table.schema).parquet(source_dir)
    return read_stream(
        spark, table, source_dir, math.ceil(len(df.inputFiles()) / num_batches)
    )


def run_available(writer: DataStreamWriter, output_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint in ``output_dir``, blocking until done."""
    writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def run_foreach_batch(
    stream: DataFrame, output_dir: str, mode: str, sink: Callable[[DataFrame], object]
) -> None:
    """Run ``stream`` with :func:`run_available` in the given output mode, passing each micro-batch to ``sink``."""
    run_available(
        stream.writeStream.outputMode(mode).foreachBatch(lambda batch, _: sink(batch)),
        output_dir,
    )
