"""A versioned Parquet table with updates, keyed merges, time travel and change auditing.

Each version consists of a full *snapshot* and an optional *overlay* of merged values.

* Updates are copy-on-write. They may affect every row, so they write a new snapshot in one pass with no shuffle.
* Merges are merge-on-read. They affect few rows of a large table, so they write only the new values per
  key, each with the version range in which it is valid. Reading a version takes at most one join,
  regardless of how many merges precede it.

Snapshot rows have a hidden row ID that is stable across versions. This allows row-level diffs even
though the data has no primary key: its IDs can be duplicated or null.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from riskflow.literals import create_literal_df
from riskflow.sql_text import to_ddl, quoted
from riskflow.storage.catalog import Namespace
from riskflow.storage.commit_log import CommitLog, CommitEntry
from riskflow.storage.filesystem import Location, ManagedFolder

_ROW = "_row"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the form used for all commit timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Version:
    """Metadata for a committed table version. ``tag`` is the idempotency key of the change that produced it.

    ``restores`` is the number of the restored version, if any, and ``sql_name`` is the table's namespace and name.
    """

    number: int
    committed_at: datetime
    operation: str
    tag: str | None
    types: dict[str, str]
    snapshot: str
    overlay: str | None = None
    overlay_key: str | None = None
    overlay_columns: list[str] = field(default_factory=list)
    restores: int | None = None
    sql_name: list[str] | None = None

    def to_entry(self) -> CommitEntry:
        return asdict(self) | {"committed_at": self.committed_at.isoformat()}

    @classmethod
    def from_entry(cls, entry: CommitEntry) -> "Version":
        return cls(
            **entry | {"committed_at": datetime.fromisoformat(entry["committed_at"])}
        )


class VersionedTable:
    """A versioned table stored in a single directory. Commits are atomic.

    If ``sql_name`` (a namespace and a name) is given, the current version is published as a SQL view. The name
    is stored in the commit log, so every later commit refreshes the view, regardless of the writer.
    """

    def __init__(
        self, spark: SparkSession, path: str, sql_name: Sequence[str] | None = None
    ):
        self.spark = spark
        self._sql_name = sql_name and list(sql_name)
        self._location = Location(spark, path)
        self._log = CommitLog(self._location)

    def versions(self) -> list[Version]:
        """Return the versions since the table was last created or replaced, oldest first."""
        versions = [Version.from_entry(entry) for entry in self._log.entries()]
        last_create_number = max(
            (version.number for version in versions if version.operation == "create"),
            default=0,
        )
        return versions[last_create_number:]

    def history(self) -> DataFrame:
        """Return :meth:`versions` as a DataFrame."""
        rows = [
            (version.number, version.committed_at, version.operation, version.tag)
            for version in self.versions()
        ]
        return create_literal_df(
            self.spark,
            rows,
            "version int, committed_at timestamp_ntz, operation string, tag string",
        )

    def current(self) -> Version:
        num_commits = len(self._log)
        if num_commits == 0:
            raise LookupError(f"there is no table at {self._location.path}")
        return Version.from_entry(self._log[num_commits - 1])

    def as_of(
        self, moment: datetime | None = None, offset_seconds: float = 0
    ) -> Version:
        """Return the version that was current ``offset_seconds`` before ``moment`` (default: now)."""
        moment = _to_naive_utc(moment or utc_now()) - timedelta(seconds=offset_seconds)
        candidates = [
            version for version in self.versions() if version.committed_at <= moment
        ]
        if not candidates:
            raise LookupError(
                f"the table at {self._location.path} did not exist at {moment}"
            )
        return candidates[-1]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (default: current). The result is unaffected by later commits."""
        return self._rows(version or self.current()).drop(_ROW)

    def tags(self) -> dict[str, Version]:
        """Return the applied tags and their versions, newest first, excluding changes that were rolled back."""
        versions_by_tag, restore_target = {}, None
        for version in reversed(self.versions()):
            if restore_target in (None, version.number):
                restore_target = version.restores
                if version.tag is not None:
                    versions_by_tag.setdefault(version.tag, version)
        return versions_by_tag

    def select_sql(self, version: Version) -> str:
        """Build a SELECT statement that reads a version, for use in a view definition."""
        columns = {name: f"base.{quoted(name)}" for name in version.types}
        from_clause = f"parquet.{quoted(self._folder(version.snapshot))} AS base"
        if version.overlay:
            overlay_sql = f"SELECT * FROM parquet.{quoted(self._folder(version.overlay))} WHERE {_visible_at_version_sql(version)}"
            from_clause += (
                f" LEFT JOIN ({overlay_sql}) ON {columns[version.overlay_key]} = _key"
            )
            for name in version.overlay_columns:
                columns[name] = (
                    f"if(_values IS NULL, {columns[name]}, _values.{quoted(name)})"
                )
        return f"SELECT {', '.join(f'{expr} AS {quoted(name)}' for name, expr in columns.items())} FROM {from_clause}"

    def publish(self) -> None:
        """Point the table's SQL view, if it has one, at the current version."""
        current = self.current()
        if sql_name := self._sql_name or current.sql_name:
            namespace = Namespace(
                self.spark, sql_name[0], self._location.path.rpartition("/")[0]
            )
            namespace.set_view(sql_name[1], self.select_sql(current))

    def create(
        self,
        df: DataFrame,
        committed_at: datetime | None = None,
        tag: str | None = None,
    ) -> Version:
        """Create or replace the table, resetting its history."""
        indexed_df = df.withColumn(_ROW, monotonically_increasing_id())
        return self._commit_snapshot(indexed_df, "create", None, tag, committed_at)

    def append(self, df: DataFrame, tag: str | None = None) -> Version:
        """Append rows by writing a new snapshot, preserving earlier changes to existing rows."""
        current = self.current()
        next_row_id = (self._snapshot(current).agg(F.max(_ROW)).first()[0] or 0) + 1
        indexed_df = df.withColumn(_ROW, monotonically_increasing_id() + next_row_id)
        return self._commit_snapshot(
            self._rows(current).unionByName(indexed_df), "append", current, tag
        )

    def update(
        self,
        assignments: Mapping[str, Column],
        tag: str | None,
        where: Column | None = None,
        committed_at: datetime | None = None,
    ) -> Version:
        """Update columns on all rows, or those matching ``where``. No-op if ``tag`` is already in :meth:`tags`.

        Each updated column takes the type of its new value.
        """
        # Read the version before the tags, so a concurrent commit is either found by tag or causes a version conflict.
        current = self.current()
        if existing_version := self.tags().get(tag):
            return existing_version
        _check_columns_exist(current, assignments)
        if committed_at:
            _check_commit_order(current, [committed_at])
        if where is not None:
            assignments = {
                name: when(where, value).otherwise(col(name))
                for name, value in assignments.items()
            }
        updated_df = self._rows(current).withColumns(dict(assignments))
        return self._commit_snapshot(updated_df, "update", current, tag, committed_at)

    def merge(
        self,
        changes: DataFrame,
        key: str,
        columns: Sequence[str],
        commits: Mapping[str, datetime],
    ) -> None:
        """Update ``columns`` on the rows whose ``key`` is in ``changes``, creating one version per commit.

        ``commits`` maps tags to commit timestamps, in commit order; tags that are already committed
        are skipped. In addition to the key and value columns, ``changes`` has a ``tag`` identifying the
        commit and a ``priority``. The highest-priority change is applied per key and commit. Changes with
        a null or unmatched key, or with any other tag, are ignored. Rows are never inserted or deleted.
        """
        base = self.current()
        committed_tags = {version.tag for version in self.versions()}
        pending_commits = {
            tag: _to_naive_utc(timestamp)
            for tag, timestamp in commits.items()
            if tag not in committed_tags
        }
        if not pending_commits:
            return
        _check_columns_exist(base, [key, *columns])
        _check_commit_order(base, list(pending_commits.values()))
        if base.overlay and (base.overlay_key, base.overlay_columns) != (
            key,
            list(columns),
        ):
            base = replace(
                base, snapshot=self._write(self._rows(base), "snapshot"), overlay=None
            )
        base = replace(
            base,
            operation="merge",
            overlay_key=key,
            overlay_columns=list(columns),
            restores=None,
        )

        version_numbers = {
            tag: number
            for number, tag in enumerate(pending_commits, start=base.number + 1)
        }
        values_df = _resolve_latest_values(changes, base, version_numbers)
        if base.overlay:
            values_df = values_df.unionByName(
                self._overlay_in_force(base).select(values_df.columns)
            )
        # Each key now has at most one row per commit, so window partition size is bounded by the number of commits.
        key_window = Window.partitionBy("_key").orderBy("_since")
        window_columns = {
            "_until": lead("_since").over(key_window),
            "_previous": lag("_values").over(key_window),
        }
        overlay = self._write(values_df.withColumns(window_columns), "overlay")
        for tag, number in version_numbers.items():
            self._commit(
                replace(
                    base,
                    number=number,
                    committed_at=pending_commits[tag],
                    tag=tag,
                    overlay=overlay,
                )
            )

    def restore(self, version: Version) -> Version:
        """Restore the table to an earlier version. Intermediate versions remain readable.

        A snapshot without an overlay is reused rather than copied, so rolling back an update rewrites no data.
        """
        current = self.current()
        if version not in self.versions():
            raise ValueError("that version is not part of this table's history")
        snapshot = (
            self._write(self._rows(version), "snapshot")
            if version.overlay
            else version.snapshot
        )
        number = current.number + 1
        commit_time = max(utc_now(), current.committed_at)
        return self._commit(
            Version(
                number,
                commit_time,
                "restore",
                None,
                version.types,
                snapshot,
                restores=version.number,
            )
        )

    def compact(self) -> Version:
        """Commit a new snapshot with the overlay applied, or return the current version if it has no overlay."""
        current = self.current()
        if current.overlay is None:
            return current
        return self._commit_snapshot(self._rows(current), "compact", current)

    def diff(
        self, before: Version, after: Version, column: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``keep`` columns, ``before`` and ``after`` for rows whose ``column`` differs between two versions.

        Both join sides have the table's full row count, even if small on disk, so neither should be broadcast.
        A row that exists in only one version is treated as null in the other.
        """
        before_df = self._rows(before).select(_ROW, col(column).alias("before"))
        after_df = self._rows(after).select(_ROW, *keep, col(column).alias("after"))
        return _filter_changed_rows(
            before_df.join(after_df.hint("merge"), _ROW, "full").select(
                *keep, "before", "after"
            )
        )

    def changes(self, column: str, keep: Sequence[str] = ()) -> DataFrame:
        """Return all changes to ``column`` between consecutive versions, as ``version`` plus the :meth:`diff` columns."""
        first, *later_versions = self.versions()
        diffs = [
            self.diff(first, first, column, keep)
            .limit(0)
            .withColumn("version", lit(first.number))
        ]
        previous = first
        for _, version_group in groupby(
            later_versions, lambda version: version.overlay or version.number
        ):
            *_, last = version_group
            if last.overlay is None:
                diffs.append(
                    self.diff(previous, last, column, keep).withColumn(
                        "version", lit(last.number)
                    )
                )
            elif column in last.overlay_columns:
                diffs.append(self._merged_changes(previous, last, column, keep))
            previous = last
        return reduce(DataFrame.unionByName, diffs).select(
            "version", *keep, "before", "after"
        )

    def _merged_changes(
        self, previous: Version, last: Version, column: str, keep: Sequence[str]
    ) -> DataFrame:
        """Compute the changes for all versions that share an overlay, using a single join."""
        overlay_df = self._overlay(last).filter(
            col("_since").between(previous.number + 1, last.number)
        )
        joined_df = self._snapshot(last).join(
            overlay_df, col(last.overlay_key) == col("_key")
        )
        return _filter_changed_rows(
            joined_df.select(
                *(
                    (
                        _merged_value_or_original("_values", name)
                        if name in last.overlay_columns
                        else name
                    )
                    for name in keep
                ),
                _merged_value_or_original("_previous", column).alias("before"),
                col("_values")[column].alias("after"),
                col("_since").alias("version"),
            )
        )

    def _rows(self, version: Version) -> DataFrame:
        """Read a snapshot with its overlay applied. Both join sides are plain scans, so Spark knows the overlay's
        size and broadcasts it only if it is small; otherwise adaptive query execution splits skewed partitions.
        """
        snapshot_df = self._snapshot(version)
        if version.overlay is None:
            return snapshot_df
        joined_df = snapshot_df.join(
            self._overlay_in_force(version),
            col(version.overlay_key) == col("_key"),
            "left",
        )
        return joined_df.select(
            *(
                (
                    _merged_value_or_original("_values", name)
                    if name in version.overlay_columns
                    else name
                )
                for name in snapshot_df.columns
            )
        )

    def _snapshot(self, version: Version) -> DataFrame:
        return self.spark.read.schema(to_ddl(version.types | {_ROW: "bigint"})).parquet(
            self._folder(version.snapshot)
        )

    def _overlay(self, version: Version) -> DataFrame:
        values_type = f"struct<{to_ddl({name: version.types[name] for name in version.overlay_columns})}>"
        key_type = version.types[version.overlay_key]
        schema = f"_key {key_type}, _since int, _until int, _values {values_type}, _previous {values_type}"
        return self.spark.read.schema(schema).parquet(self._folder(version.overlay))

    def _overlay_in_force(self, version: Version) -> DataFrame:
        return self._overlay(version).filter(_visible_at_version_sql(version))

    def _folder(self, name: str) -> str:
        return f"{self._location.path}/{name}"

    def _commit_snapshot(
        self,
        df: DataFrame,
        operation: str,
        parent: Version | None,
        tag: str | None = None,
        committed_at: datetime | None = None,
    ) -> Version:
        number, min_commit_time = (
            (parent.number + 1, parent.committed_at)
            if parent
            else (len(self._log), datetime.min)
        )
        snapshot = self._write(df, "snapshot")
        commit_time = (
            _to_naive_utc(committed_at)
            if committed_at
            else max(utc_now(), min_commit_time)
        )
        return self._commit(
            Version(
                number,
                commit_time,
                operation,
                tag,
                dict(df.drop(_ROW).dtypes),
                snapshot,
            )
        )

    def _commit(self, version: Version) -> Version:
        version = replace(
            version,
            sql_name=self._sql_name
            or (self.current().sql_name if version.number else None),
        )
        self._log.add(version.number, version.to_entry())
        if version.sql_name:
            self.publish()
        return version

    def _write(self, df: DataFrame, purpose: str) -> str:
        folder = ManagedFolder(self._location, purpose)
        df.write.parquet(folder.path)
        return folder.name


def _resolve_latest_values(
    changes: DataFrame, base: Version, version_numbers: Mapping[str, int]
) -> DataFrame:
    """Keep the highest-priority change per key and version. Partial aggregation reduces hot keys before the shuffle."""
    tag_to_version = map_from_arrays(
        lit(list(version_numbers)), lit(list(version_numbers.values()))
    )
    values = struct(
        *(col(name).cast(base.types[name]).alias(name) for name in base.overlay_columns)
    )
    return (
        changes.filter(
            col(base.overlay_key).isNotNull() & col("tag").isin(list(version_numbers))
        )
        .groupBy(
            col(base.overlay_key).cast(base.types[base.overlay_key]).alias("_key"),
            tag_to_version[col("tag")].alias("_since"),
        )
        .agg(max_by(values, "priority").alias("_values"))
    )


def _visible_at_version_sql(version: Version) -> str:
    return (
        f"_since <= {version.number} AND (_until IS NULL OR _until > {version.number})"
    )


def _merged_value_or_original(struct_column: str, column: str) -> Column:
    """Return the merged value (even if null) when ``struct_column`` is non-null, otherwise the original value."""
    return (
        when(col(struct_column).isNotNull(), col(struct_column)[column])
        .otherwise(col(column))
        .alias(column)
    )


def _filter_changed_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col("before").eqNullSafe(col("after")))


def _to_naive_utc(moment: datetime) -> datetime:
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _check_columns_exist(version: Version, columns: Iterable[str]) -> None:
    if missing_columns := [name for name in columns if name not in version.types]:
        raise ValueError(f"the table has no column {', '.join(missing_columns)}")


def _check_commit_order(current: Version, commit_times: Sequence[datetime]) -> None:
    timestamps = [current.committed_at, *map(_to_naive_utc, commit_times)]
    if timestamps != sorted(timestamps):
        raise ValueError("a commit cannot be dated before the one it follows")
