"""Run streaming queries into result tables with exactly-once semantics across restarts.

Each job has one output directory, which contains its tables and its checkpoint (``_checkpoint``).
Starting a job on a previously used directory resumes from that checkpoint.
"""

import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskflow.literals import create_literal_df
from riskflow.session import small_file_conf, override_conf
from riskflow.storage.filesystem import Location
from riskflow.storage.live_table import LiveTable, Transform
from riskflow.streaming.arrivals import LineNumberedStream, Stream, for_each_batch

TRIGGER_SECONDS = 5.0

_POLL_SECONDS = 0.05
_SINGLE_TRIGGER_INTERVAL_SECONDS = 30 * 24 * 3600
# Each state partition writes one file per batch, which is wasteful for an aggregate of a few dozen rows.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}
# Prevents queries started from different threads from inheriting each other's config overrides.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that is ready to start.

    ``result`` can be called at any time to read the output so far. ``settings`` apply only to this query,
    which copies the session config when it starts.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, trigger_seconds: float | None = TRIGGER_SECONDS) -> StreamingQuery:
        """Start the query with the given trigger interval. With ``None``, process the available input and stop."""
        trigger = (
            {"processingTime": f"{trigger_seconds} seconds"}
            if trigger_seconds
            else {"availableNow": True}
        )
        writer = self.writer.option(
            "checkpointLocation", f"{self.output}/_checkpoint"
        ).trigger(**trigger)
        with _START_LOCK, override_conf(self.spark, self.settings):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        return self._run(None, StreamingQuery.awaitTermination)

    def step(self) -> DataFrame:
        """Process one micro-batch, stop even if input remains, and return the result."""
        return self._run(
            _SINGLE_TRIGGER_INTERVAL_SECONDS,
            lambda query: _wait_until(query, lambda: query.lastProgress is not None),
        )

    def run_until(
        self, stop_event: threading.Event, trigger_seconds: float = TRIGGER_SECONDS
    ) -> DataFrame:
        """Run until ``stop_event`` is set, wait for the in-flight batch to finish, and return the result."""

        def await_graceful_stop(query: StreamingQuery) -> None:
            _wait_until(query, stop_event.is_set)
            last_trigger = _get_last_trigger_timestamp(query)
            _wait_until(
                query,
                lambda: not query.status["isTriggerActive"]
                or _get_last_trigger_timestamp(query) != last_trigger,
            )

        return self._run(trigger_seconds, await_graceful_stop)

    def follow(self, producer: Iterable[object]) -> DataFrame:
        """Process the new input added by each iteration of ``producer``, then stop and return the result."""

        def process_input(query: StreamingQuery) -> None:
            for _ in producer:
                query.processAllAvailable()
                # The first call may return after a source poll that began before the new input arrived.
                query.processAllAvailable()

        return self._run(_POLL_SECONDS, process_input)

    def _run(
        self,
        trigger_seconds: float | None,
        await_completion: Callable[[StreamingQuery], object],
    ) -> DataFrame:
        with small_file_conf(self.spark):
            query = self.start(trigger_seconds)
            try:
                await_completion(query)
            finally:
                query.stop()
        if error := query.exception():
            raise error
        return self.result()


def append_rows(rows: Stream, output: str) -> StreamJob:
    """Append a non-aggregated stream to a Parquet table exactly once, using the file sink or ``foreachBatch``."""
    spark = rows.sparkSession
    table_path = f"{output}/table"
    if isinstance(rows, LineNumberedStream):
        writer = for_each_batch(
            rows,
            lambda batch_df, batch_id: append_batch(batch_df, table_path, batch_id),
        )
    else:
        writer = (
            rows.writeStream.format("parquet")
            .outputMode("append")
            .option("path", table_path)
        )
    return StreamJob(
        spark, writer, output, lambda: read_appended(spark, table_path, rows.schema)
    )


def maintain_aggregate(
    reports: DataFrame, aggregate: Transform, output: str
) -> StreamJob:
    """Maintain a low-cardinality aggregate in Spark's state store, writing the complete result on each batch."""
    spark = reports.sparkSession
    aggregated_df = aggregate(reports)
    table = LiveTable(spark, f"{output}/table", aggregated_df.schema)

    def read_result() -> DataFrame:
        return (
            table.read()
            if table.has_commits()
            else aggregate(create_literal_df(spark, [], reports.schema))
        )

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        table.replace
    )
    return StreamJob(spark, writer, output, read_result, _SMALL_STATE_SETTINGS)


def upsert_rows(
    rows: Stream, key: str, combine: Transform, finalize: Transform, output: str
) -> StreamJob:
    """Upsert a stream into a table with one row per ``key``, for an unbounded number of keys.

    ``combine`` merges rows with the same key, and ``finalize`` transforms the stored rows into the result. The
    table is the only state, so there is no watermark and late data is never dropped.
    """
    table = LiveTable(rows.sparkSession, f"{output}/table", rows.schema, key, combine)
    writer = for_each_batch(rows, table.upsert)
    return StreamJob(rows.sparkSession, writer, output, lambda: finalize(table.read()))


def append_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Append to a Parquet table partitioned by batch ID. Idempotent: a replayed batch overwrites its partition."""
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_appended(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read the rows appended so far, or return an empty DataFrame if the table does not exist yet."""
    if not Location(spark, table).exists():
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(table).select(schema.names)


def _wait_until(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Block until the condition is true or the query terminates."""
    while not condition() and not query.awaitTermination(_POLL_SECONDS):
        pass


def _get_last_trigger_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None
