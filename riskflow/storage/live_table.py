"""Result tables updated by a streaming query, with one commit per micro-batch."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from riskflow.storage.commit_log import CommitLog
from riskflow.storage.filesystem import Location, ManagedFolder

Transform = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_KEYS = 1_000_000


class LiveTable:
    """A table with atomic, idempotent batch writes: readers always see the snapshot of a completed batch.

    Use :meth:`replace` for small results and :meth:`upsert` for results that grow with the stream.
    Upserts require ``combine``: an associative, commutative aggregation that reduces rows with the
    same ``key`` to one row with the same schema.

    Rewriting a large table for each small batch would cost more than the stream itself. An upsert
    therefore writes the batch to its own Parquet directory and compacts it only with earlier directories of
    similar size (size-tiered compaction). A large directory is not rewritten until a comparable number of new
    rows has arrived, so each row is rewritten O(log n) times and a read merges O(log n) directories.

    Directories that this instance wrote and has since superseded are deleted after ``retain_seconds``,
    so readers must finish within that retention period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str | None = None,
        combine: Transform | None = None,
        retain_seconds: float = 6 * 3600,
    ):
        self._spark = spark
        self._location = Location(spark, path)
        self._log = CommitLog(self._location)
        self._schema = schema
        self._key, self._combine = key, combine
        self._retain_seconds = retain_seconds
        self._in_use: list[ManagedFolder] = []
        self._superseded: list[tuple[float, ManagedFolder]] = []

    def has_commits(self) -> bool:
        return len(self._log) > 0

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._state()[1]

    def read(self) -> DataFrame:
        """Read the latest snapshot. If the newer directories are small, unchanged rows in the oldest skip the shuffle."""
        _, _, folders = self._state()
        names = list(folders)
        base_df = self._read_folders(names[:1])
        if len(names) <= 1:
            return base_df
        updates_df = self._read_folders(names[1:])
        if sum(folders[name] for name in names[1:]) > MAX_BROADCAST_KEYS:
            return self._combine(base_df.unionByName(updates_df))
        updated_keys_df = broadcast(updates_df.select(col(self._key).alias("_key")))
        join_condition = col(self._key).eqNullSafe(col("_key"))
        affected_df = base_df.join(
            updated_keys_df, join_condition, "left_semi"
        ).unionByName(updates_df)
        return base_df.join(updated_keys_df, join_condition, "left_anti").unionByName(
            self._combine(affected_df)
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``.

        A replayed batch is written again, because Spark saves streaming state only when the batch's rows are consumed.
        """
        self._commit(len(self._log), batch_id, {self._write(df): None})

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and merge the rest with the existing rows using ``combine``."""
        number, last_batch_id, folders = self._state()
        if batch_id <= last_batch_id:
            return
        new_folder, total_rows = self._write_combined(df)
        folders_to_compact = [new_folder]
        while folders and next(reversed(folders.values())) <= 2 * total_rows:
            name, row_count = folders.popitem()
            folders_to_compact.append(name)
            total_rows += row_count
        if len(folders_to_compact) > 1:
            new_folder, total_rows = self._write_combined(
                self._read_folders(folders_to_compact)
            )
        self._commit(number, batch_id, folders | {new_folder: total_rows})

    def _state(self) -> tuple[int, int, dict[str, int]]:
        """Return the next commit number, the last batch ID, and the active directories' row counts, oldest first."""
        number = len(self._log)
        if number == 0:
            return 0, -1, {}
        entry = self._log[number - 1]
        return number, entry["batch_id"], entry["folders"]

    def _read_folders(self, names: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._location.path}/{name}" for name in names)
        )

    def _write_combined(self, df: DataFrame) -> tuple[str, int]:
        name = self._write(self._combine(df))
        return name, self._read_folders([name]).count()

    def _write(self, df: DataFrame) -> str:
        folder = ManagedFolder(self._location, "rows")
        df.write.parquet(folder.path)
        self._in_use.append(folder)
        return folder.name

    def _commit(
        self, number: int, batch_id: int, folders: dict[str, int | None]
    ) -> None:
        self._log.add(number, {"batch_id": batch_id, "folders": folders})
        now = time.monotonic()
        self._superseded += [
            (now, folder) for folder in self._in_use if folder.name not in folders
        ]
        self._in_use = [folder for folder in self._in_use if folder.name in folders]
        while self._superseded and now - self._superseded[0][0] >= self._retain_seconds:
            self._superseded.pop(0)[1].remove()
