"""Jobs that monitor a directory of incoming files, or an export that is first split into chunk files."""

import math
import threading
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from riskflow.functions.file_names import parse_chunk_number
from riskflow.jobs.chunks import write_chunks
from riskflow.operators.activity import HIGH_PAYMENT_THRESHOLD
from riskflow.operators.chunking import CHUNK_SIZE
from riskflow.operators.ordering import with_running_sums, bucket_by_sampled_range
from riskflow.reporting import log
from riskflow.sources.archive import list_archived_parts, restore_feed
from riskflow.storage.filesystem import Location, ManagedFolder
from riskflow.storage.live_table import Transform
from riskflow.storage.outputs import validate_paths_disjoint
from riskflow.storage.scratch import materialized, temporary_folder
from riskflow.streaming.job import TRIGGER_SECONDS
from riskflow.streaming.monitor import Monitor, to_whole_file_splits


def monitor_folder(
    spark: SparkSession,
    input_dir: str,
    output: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    stop_event: threading.Event | None = None,
    threshold: int = HIGH_PAYMENT_THRESHOLD,
    max_files: int | None = None,
    multiline: bool = False,
    pieces: Transform = to_whole_file_splits,
) -> Monitor:
    """Write statistics and anomalies for the files in ``input_dir``, and return the monitor for reading them.

    Polls for new files every ``trigger_seconds`` until ``stop_event`` is set. If the interval is None, processes
    the available files and stops. Each micro-batch reads up to ``max_files`` pending files, oldest first.
    """
    validate_paths_disjoint(spark, input_dir, output)
    monitor = Monitor(spark, input_dir, output, threshold, max_files, multiline, pieces)
    if trigger_seconds is None:
        monitor.job.drain()
    else:
        monitor.job.run_until(stop_event or threading.Event(), trigger_seconds)
    return monitor


def replay_feed(
    reports_df: DataFrame, listing_df: DataFrame, output: str, max_batches: int
) -> Monitor:
    """Replay an archived feed through the monitor, splitting its files evenly into at most ``max_batches`` batches.

    Files are ordered by their earliest arrival time in either table, then by path. Each micro-batch's files are
    restored to a hidden directory. The directories are then renamed one at a time so the running monitor sees them.
    """
    spark = reports_df.sparkSession
    sort_key = struct("arrived_at", "file_path")
    combined_df = reports_df.select("file_path", "arrived_at").unionByName(listing_df)
    arrivals_df = combined_df.groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"), lit(1).alias("files")
    )
    with ExitStack() as stack:
        input_dir = Location(
            spark, stack.enter_context(temporary_folder(spark, "inbox"))
        )
        files_df = stack.enter_context(materialized(arrivals_df, "arrivals"))
        num_files = files_df.count()
        batch_size = max(math.ceil(num_files / max_batches), 1)
        numbered_df = with_running_sums(
            bucket_by_sampled_range(files_df, sort_key), [], sort_key, ["files"]
        )
        batched_df = numbered_df.selectExpr(
            "file_path",
            f"concat('.', (files_so_far - 1) DIV {batch_size}) AS subfolder",
        )
        batch_dirs_df = stack.enter_context(materialized(batched_df, "deliveries"))
        restored = restore_feed(
            reports_df.join(batch_dirs_df, "file_path"), input_dir.path, batch_dirs_df
        )

        monitor = Monitor(
            spark,
            input_dir.path,
            output,
            max_files=batch_size,
            pieces=partial(list_archived_parts, restored),
        )
        monitor.job.follow(
            (input_dir / f".{i}").rename(str(i))
            for i in range(math.ceil(num_files / batch_size))
        )
    return monitor


def chunk_and_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    chunk_size: int = CHUNK_SIZE,
    multiline: bool = False,
) -> DataFrame:
    """Split the export into chunks, stream them through the monitor and return per-chunk statistics.

    The monitor tracks processed files by name, and every export reuses the same names. Each run therefore
    gets its own directory under ``output``, containing the ``chunks`` and the ``monitor`` tables.
    """
    run_dir = ManagedFolder(Location(spark, output), "run").path
    write_chunks(spark, source, f"{run_dir}/chunks", chunk_size, multiline)
    monitor = monitor_folder(
        spark,
        f"{run_dir}/chunks",
        f"{run_dir}/monitor",
        trigger_seconds=None,
        multiline=True,
    )
    log.info("Chunks, statistics and anomalies are in %s", run_dir)
    return (
        monitor.statistics()
        .select(parse_chunk_number().alias("chunk_no"), "*")
        .drop("file_path")
    )
