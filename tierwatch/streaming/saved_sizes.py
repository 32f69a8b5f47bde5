"""Hand the tier sizes of a stopped monitor over to the next run.

The streaming monitor keeps every host's size in its state store. Once it is
stopped, Spark reads them from the checkpoint, and they join the saved sizes
from which a batch run continues.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.plans.monitor import new_checkpoint_rows, read_saved_sizes, save_sizes
from tierwatch.sources.storage import new_work_dir
from tierwatch.streaming.jobs import run_signal_stream, signal_checkpoint, topic_stream


def sizes_in_checkpoint(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Host, last judged window and size from the checkpoint of a monitor that isn't running."""
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "size").load()
    return state.select(
        F.col("key.host").alias("host"),
        F.timestamp_micros("value.window_micros").alias("window_start"),
        F.col("value.bytes").alias("size_bytes"),
    )


def stored_sizes_from_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming monitor over the dumped topic, stop it, and save the sizes it holds."""
    work = new_work_dir(spark, "saved-sizes")
    run_signal_stream(spark, topic_stream(spark, tables_dir), work)
    path = os.path.join(work, "size_checkpoints")
    save_sizes(spark, new_checkpoint_rows(sizes_in_checkpoint(spark, signal_checkpoint(work))), path)
    return read_saved_sizes(spark, path).select("host", "window_start", "size_bytes")
