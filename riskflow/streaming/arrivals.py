"""Report streams with source file line numbers."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskflow.literals import create_literal_df
from riskflow.sources.chunks import open_numbered_reports
from riskflow.sources.listing import escape_glob, stream_file_listing
from riskflow.sources.tables import TABLE_SCHEMAS
from riskflow.storage.live_table import Transform

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class LineNumberedStream:
    """A stream of reports from a directory, with ``file_path``, ``line_no`` and ``arrived_at`` columns.

    Numbering lines in a streaming plan would require reading each file in a single task. Instead, this streams
    the file listing, and each micro-batch reads its files and assigns line numbers. It can be used in place of
    a streaming DataFrame for stateless transformations.
    """

    sparkSession: SparkSession
    folder: str
    max_files: int | None = None
    steps: tuple[Transform, ...] = ()

    @property
    def schema(self) -> StructType:
        return self._apply(
            create_literal_df(self.sparkSession, [], TABLE_SCHEMAS["card_feed"])
        ).schema

    def transform(self, step: Transform) -> Self:
        return replace(self, steps=(*self.steps, step))

    def for_each_batch(self, write_batch: BatchWriter) -> DataStreamWriter:
        def process_batch(listing_df: DataFrame, batch_id: int) -> None:
            with open_numbered_reports(
                self.sparkSession,
                [escape_glob(file.path) for file in listing_df.collect()],
            ) as reports:
                write_batch(self._apply(reports), batch_id)

        return stream_file_listing(
            self.sparkSession, self.folder, self.max_files
        ).writeStream.foreachBatch(process_batch)

    def _apply(self, reports: DataFrame) -> DataFrame:
        return reduce(lambda df, step: step(df), self.steps, reports)


Stream = DataFrame | LineNumberedStream


def for_each_batch(stream: Stream, write_batch: BatchWriter) -> DataStreamWriter:
    return (
        stream.for_each_batch(write_batch)
        if isinstance(stream, LineNumberedStream)
        else stream.writeStream.foreachBatch(write_batch)
    )
