"""Exactly-once bulk loading of staged CSV files into the warehouse's raw table."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from riskflow.literals import create_literal_df
from riskflow.operators.staged_lines import validate_by_position, is_header
from riskflow.reporting import log
from riskflow.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA
from riskflow.session import small_file_conf
from riskflow.sources.listing import MAX_FILES_PER_TRIGGER, escape_glob, list_files
from riskflow.sources.numbering import (
    first_position_per_split,
    open_split_offsets,
    with_line_numbers,
)
from riskflow.sources.stage import group_files, read_line_table, read_lines
from riskflow.sources.tables import is_parquet_path
from riskflow.sql_text import to_ddl
from riskflow.storage.catalog import Namespace
from riskflow.storage.commit_log import CommitLog
from riskflow.storage.filesystem import Location, ManagedFolder
from riskflow.storage.outputs import validate_paths_disjoint, create_parquet
from riskflow.storage.scratch import materialized

RAW_TABLE = "accounts_raw"
QUARANTINE_TABLE = "accounts_quarantine"

_REJECT_COLUMN_TYPES = {
    "line_no": "bigint",
    "line_text": "string",
    "field_count": "int",
    "reason": "string",
    "bad_column": "string",
}
_SCHEMAS = {
    RAW_TABLE: f"{ACCOUNT_SCHEMA}, file_path string",
    QUARANTINE_TABLE: f"file_path string, {to_ddl(_REJECT_COLUMN_TYPES)}",
}
# Each table's default partition path within a load directory. The load's commit can override it.
_PARTITION_PATHS = {table: f"lines/target={table}" for table in _SCHEMAS}


@dataclass(frozen=True)
class CsvFormat:
    """CSV options for staged files. The first ``skip_header`` lines of each file are skipped regardless of content."""

    separator: str = ","
    skip_header: int = 1


def validate_stage(
    spark: SparkSession,
    stage: str,
    quarantine_dir: str,
    layout: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Dry-run a load: write the rejected lines to the new directory ``quarantine_dir`` and return them."""
    validate_paths_disjoint(spark, stage, quarantine_dir)
    Location(spark, stage).require("stage")
    if is_parquet_path(stage):
        validated_df = validate_by_position(
            read_line_table(spark, stage), separator=layout.separator
        )
        return create_parquet(
            _select_rejected_rows(validated_df, layout), quarantine_dir
        )
    routed_df = _validate_and_route(read_lines(spark, stage), layout).drop(
        *ACCOUNT_COLUMNS
    )
    with materialized(routed_df, "checked") as validated_df, open_split_offsets(
        validated_df
    ) as offsets:
        return create_parquet(
            _select_rejected_rows(with_line_numbers(validated_df, offsets), layout),
            quarantine_dir,
        )


class RawLoader:
    """Loader for the raw and quarantine tables. Rows carry ``file_path`` and ``load_id`` for lineage.

    Each load writes its file manifest, valid rows and rejected lines to a new directory, then commits
    that directory. An interrupted load therefore has no effect, and the next load retries its files.
    The commit log is the source of truth; the catalog tables are derived from it.
    """

    def __init__(self, namespace: Namespace):
        self._namespace = namespace
        self._spark = namespace.spark
        self._location = namespace.location / "raw"
        self._log = CommitLog(self._location)

    def load(
        self,
        stage: str,
        replace: bool = False,
        layout: CsvFormat = CsvFormat(),
        max_files: int = MAX_FILES_PER_TRIGGER,
    ) -> int:
        """Append new staged files, or do a full reload if ``replace`` is set. Return the number of files loaded.

        Each batch of ``max_files`` files (fewer if they are large) is committed separately, so an interruption
        loses at most one batch. To resume, call this again without ``replace``.
        """
        validate_paths_disjoint(self._spark, stage, self._location.path)
        Location(self._spark, stage).require("stage")
        if is_parquet_path(stage):
            return self.load_lines(read_line_table(self._spark, stage), replace, layout)
        count = 0
        with small_file_conf(self._spark):
            for batch in group_files(
                self.not_loaded(list_files(self._spark, stage), replace), max_files
            ):
                lines_df = read_lines(
                    self._spark, [escape_glob(file.path) for file in batch]
                )
                self._load_files(
                    [file.file_path for file in batch],
                    lines_df,
                    replace and not count,
                    layout,
                )
                count += len(batch)
        if replace and not count:
            self._load_files([], read_lines(self._spark, []), replace, layout)
        self.register_tables()
        return count

    def load_lines(
        self,
        lines_df: DataFrame,
        replace: bool = False,
        layout: CsvFormat = CsvFormat(),
    ) -> int:
        """Like :meth:`load`, but load the numbered lines of complete files in a single commit."""
        number = len(self._log)
        load_dir = ManagedFolder(self._location, "load")
        new_files_df = self.not_loaded(lines_df.select("file_path").distinct(), replace)
        count = create_parquet(new_files_df, f"{load_dir.path}/files").count()
        if count or replace:
            routed_df = _validate_and_route(
                self.not_loaded(lines_df, replace).filter(
                    ~is_header(layout.skip_header)
                ),
                layout,
            )
            routed_df.write.partitionBy("target").parquet(f"{load_dir.path}/lines")
            self._commit(number, load_dir, replace, count)
        else:
            load_dir.remove()
            self.register_tables()
        return count

    def load_accounts(self, accounts_df: DataFrame, replace: bool = False) -> None:
        """Load already typed account records, e.g. from a legacy system. Their ``file_path`` is null."""
        number = len(self._log)
        load_dir = ManagedFolder(self._location, "load")
        accounts_df.select(*ACCOUNT_COLUMNS).write.parquet(
            f"{load_dir.path}/{_PARTITION_PATHS[RAW_TABLE]}"
        )
        self._commit(number, load_dir, replace, count=0)

    def not_loaded(self, df: DataFrame, replace: bool = False) -> DataFrame:
        """Return rows whose ``file_path`` has not been loaded yet, or all rows if ``replace`` is set."""
        if replace or not len(self._log):
            return df
        return df.join(self._loaded_files(), "file_path", "left_anti")

    def register_tables(self) -> None:
        """Sync the raw and quarantine catalog tables with the commit log."""
        for table, schema in _SCHEMAS.items():
            location = f"{self._location.path}/{table}"
            self._namespace.ensure_table(
                table, f"{schema}, load_id string", location, partitioned_by="load_id"
            )
            self._namespace.set_partitions(table, "load_id", self._folders(table))

    def load_ids(self) -> list[str]:
        """Return the active load IDs, oldest first, starting from the most recent full reload."""
        return list(self._folders(RAW_TABLE))

    def replaced_ids(self) -> set[str]:
        """Return the IDs of loads superseded by a later full reload."""
        return {entry["load_id"] for entry in self._log.entries()} - set(
            self.load_ids()
        )

    def accounts(self, load_ids: list[str] | None = None) -> DataFrame:
        """Return the raw table's account columns, optionally restricted to ``load_ids``."""
        return self._read(RAW_TABLE, load_ids).select(*ACCOUNT_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self._read(QUARANTINE_TABLE)

    def report(self) -> DataFrame:
        """Return the loaded and rejected counts and the first rejected line number for each loaded file."""
        dfs = (
            self._loaded_files(),
            self._read(RAW_TABLE).select("file_path", lit(1).alias("loaded")),
            self.rejects().select("file_path", "line_no"),
        )
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        return combined_df.groupBy("file_path").agg(
            F.count("loaded").alias("loaded_rows"),
            F.count("line_no").alias("rejected_lines"),
            F.min("line_no").alias("first_rejected_line"),
        )

    def outcomes(self) -> DataFrame:
        """Count lines by outcome (``loaded`` or the rejection reason) and invalid column."""
        rejected_df = self.rejects().selectExpr("reason AS outcome", "bad_column")
        loaded_df = self.accounts().select(lit("loaded").alias("outcome"))
        outcomes_df = rejected_df.unionByName(loaded_df, allowMissingColumns=True)
        return outcomes_df.groupBy("outcome", "bad_column").agg(
            F.count("*").alias("line_count")
        )

    def _load_files(
        self, paths: list[str], lines_df: DataFrame, replace: bool, layout: CsvFormat
    ) -> None:
        """Write each line to its target in one pass without a shuffle, then number only the rejected lines.

        Headers normally fail validation and are filtered out of the rejects by line number. If a header parses
        as a valid account, the valid rows are also numbered and rewritten without it.
        """
        number = len(self._log)
        load_dir = ManagedFolder(self._location, "load")
        create_literal_df(self._spark, zip(paths), "file_path string").coalesce(
            1
        ).write.parquet(f"{load_dir.path}/files")
        routed_df = _validate_and_route(lines_df, layout)
        routed_df.write.partitionBy("target").parquet(f"{load_dir.path}/lines")
        written_df = self._spark.read.schema(routed_df.schema).parquet(
            f"{load_dir.path}/lines"
        )
        valid_df, rejected_df = (
            written_df.filter(col("target") == table)
            for table in (RAW_TABLE, QUARANTINE_TABLE)
        )

        path_overrides = {QUARANTINE_TABLE: "rejects"}
        with open_split_offsets(written_df) as offsets:
            _select_rejected_rows(
                with_line_numbers(rejected_df, offsets), layout
            ).write.parquet(f"{load_dir.path}/rejects")
            if (
                not with_line_numbers(first_position_per_split(valid_df), offsets)
                .filter(is_header(layout.skip_header))
                .isEmpty()
            ):
                accounts_df = with_line_numbers(valid_df, offsets).filter(
                    ~is_header(layout.skip_header)
                )
                accounts_df.select(*ACCOUNT_COLUMNS, "file_path").write.parquet(
                    f"{load_dir.path}/accounts"
                )
                path_overrides[RAW_TABLE] = "accounts"
        self._commit(number, load_dir, replace, len(paths), **path_overrides)

    def _commit(
        self,
        number: int,
        load_dir: ManagedFolder,
        replace: bool,
        count: int,
        **path_overrides: str,
    ) -> None:
        for subdir in ("files", *_PARTITION_PATHS.values()):
            (load_dir / subdir).make_folder()
        self._log.add(
            number, {"load_id": load_dir.name, "replaces": replace, **path_overrides}
        )
        self.register_tables()
        log.info("Loaded %d files into %s.%s", count, self._namespace.name, RAW_TABLE)

    def _read(self, table: str, load_ids: list[str] | None = None) -> DataFrame:
        paths = (
            path
            for load_id, path in self._folders(table).items()
            if load_ids is None or load_id in load_ids
        )
        return self._spark.read.schema(_SCHEMAS[table]).parquet(*paths)

    def _loaded_files(self) -> DataFrame:
        manifest_paths = (
            f"{self._location.path}/{load_id}/files" for load_id in self.load_ids()
        )
        return self._spark.read.schema("file_path string").parquet(*manifest_paths)

    def _folders(self, table: str) -> dict[str, str]:
        paths = {}
        for entry in self._log.entries():
            if entry["replaces"]:
                paths.clear()
            paths[entry["load_id"]] = (
                f"{self._location.path}/{entry['load_id']}/{entry.get(table, _PARTITION_PATHS[table])}"
            )
        return paths


def _validate_and_route(lines_df: DataFrame, layout: CsvFormat) -> DataFrame:
    """Validate each line and tag it with its ``target`` table, so a single scan populates both tables."""
    is_rejected = col("reason").isNotNull()
    reject_cols = {
        name: when(is_rejected, col(name)) for name in ("line_text", "field_count")
    }
    target = when(is_rejected, QUARANTINE_TABLE).otherwise(RAW_TABLE)
    return validate_by_position(lines_df, separator=layout.separator).withColumns(
        reject_cols | {"target": target}
    )


def _select_rejected_rows(validated_df: DataFrame, layout: CsvFormat) -> DataFrame:
    is_rejected = col("reason").isNotNull() & ~is_header(layout.skip_header)
    return validated_df.filter(is_rejected).select("file_path", *_REJECT_COLUMN_TYPES)
