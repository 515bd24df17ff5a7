"""Context managers that restore the archived export and feed as CSV files for file-based jobs.

Rows come unchanged from the archive in the data directory. The files are deleted when the ``with`` block exits.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from riskflow.functions.file_names import CHUNK_PREFIX, matches_chunk_glob
from riskflow.sources.export import ROWS_PER_PART, write_export
from riskflow.sources.tables import read_table
from riskflow.storage.scratch import temporary_folder


@contextmanager
def temporary_csv_export(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing ``card_export`` as CSV part files.

    Fields may contain line breaks, so each file is read by a single task. Write at least one per core for parallelism.
    """
    export_df = read_table(spark, data_dir, "card_export")
    with temporary_folder(spark, "export") as export_dir:
        write_export(
            export_df,
            export_dir,
            min(
                export_df.count() // spark.sparkContext.defaultParallelism + 1,
                ROWS_PER_PART,
            ),
        )
        yield export_dir


@contextmanager
def feed_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing ``card_feed`` as large CSV part files.

    A part file gets the chunk prefix only if its rows came from files matching the chunk glob.
    """
    feed_df = read_table(spark, data_dir, "card_feed")
    with temporary_folder(spark, "inbox") as feed_dir:
        write_export(
            feed_df.filter(matches_chunk_glob()),
            f"{feed_dir}/chunks",
            name=CHUNK_PREFIX,
        )
        write_export(feed_df.filter(~matches_chunk_glob()), f"{feed_dir}/others")
        yield feed_dir
