"""Command-line interface: ``python -m riskflow <command>`` or ``spark-submit riskflow/__main__.py <command>``."""

import argparse
import importlib
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from riskflow.jobs import (
    chunks,
    dashboard,
    loading,
    monitoring,
    payments,
    preprocess,
    training,
    warehouse,
)
from riskflow.operators.activity import HIGH_PAYMENT_THRESHOLD
from riskflow.operators.chunking import CHUNK_SIZE
from riskflow.reporting import log
from riskflow.session import get_session
from riskflow.sources.chunks import stream_chunks
from riskflow.sources.export import read_export, write_export
from riskflow.storage.outputs import validate_paths_disjoint, create_parquet
from riskflow.storage.versioned import VersionedTable
from riskflow.streaming import figures, records
from riskflow.streaming.arrivals import LineNumberedStream
from riskflow.streaming.job import TRIGGER_SECONDS, StreamJob

METRIC_STREAMS = {
    "cards": figures.summary_cards,
    "education": figures.education_default_share,
    "statuses": figures.status_profile,
    "histogram": figures.limit_histogram,
    "intervals": figures.interval_statistics,
    "missing": figures.missing_values,
    "running-average": figures.running_bill_average,
}
RECORD_STREAMS = {"alerts": records.payment_alerts, "latest": records.latest_reports}
STREAMS_WITH_ACCOUNTS = {
    "cleaned": records.cleaned_reports,
    "scores": records.scored_reports,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    result_df = args.run(get_session(f"riskflow {args.command}"), args)
    if result_df is not None:
        result_df.show(args.rows, truncate=60)


def _run_preprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a CSV export and write it as a Parquet table."""
    job = preprocess.preprocess_strict if args.strict else preprocess.preprocess
    return job(spark, args.source, args.output, args.multiline)


def _run_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the credit default model on a CSV export and report its test metrics."""
    job = training.train_on_imputed if args.fill else training.train_on_complete_cases
    return job(spark, args.source, args.output, args.multiline)


def _run_cross_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the credit default model with k-fold cross-validation."""
    return training.cross_validate(spark, args.source, args.folds, args.multiline)


def _run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a CSV export with a model saved by the train command."""
    return training.score_export(
        spark, args.source, args.model, args.output, args.multiline
    )


def _run_chunk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split an export into numbered CSV chunk files."""
    job = monitoring.chunk_and_monitor if args.monitor else chunks.write_chunks
    return job(
        spark, args.source, args.output, args.chunk_size, args.multiline
    ).orderBy("chunk_no")


def _run_gather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact chunk files into a single Parquet table."""
    return chunks.compact_chunks(spark, args.folder, args.output, args.multiline)


def _run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the dashboard's summary cards and chart data from chunk files."""
    return dashboard.refresh_dashboard(
        spark, args.folder, args.output, args.multiline
    ).filter("panel = 'cards'")


def _run_monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Monitor a directory and write per-file statistics and high-payment anomalies."""
    interval, stop_event = (
        (None, None) if args.once else (args.trigger_seconds, _register_stop_event())
    )
    monitor = monitoring.monitor_folder(
        spark,
        args.folder,
        args.output,
        interval,
        stop_event,
        args.threshold,
        args.max_files,
        args.multiline,
    )
    return (
        monitor.batch_statistics().orderBy("batch_id")
        if args.by_batch
        else monitor.statistics()
    )


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a table from files arriving in a directory."""
    validate_paths_disjoint(spark, args.folder, args.output)
    job = _build_stream_job(spark, args)
    if args.read:
        return job.result()
    return (
        job.drain()
        if args.once
        else job.run_until(_register_stop_event(), args.trigger_seconds)
    )


def _run_stage(spark: SparkSession, args: Namespace) -> None:
    """Copy an export to a new staging directory, with its columns in schema order."""
    write_export(read_export(spark, args.source, args.multiline), args.folder)


def _run_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate staged files and quarantine the lines that would fail to load."""
    return loading.validate_stage(
        spark, args.stage, args.quarantine, _build_csv_format(args)
    )


def _run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load new staged files into the warehouse."""
    loader = warehouse.Warehouse(spark, args.location, args.namespace).raw
    loader.load(args.stage, args.replace, _build_csv_format(args))
    return loader.report()


def _run_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the warehouse from staged files, apply the payment increase and report portfolio metrics."""
    return warehouse.run_warehouse(spark, args.stage, args.location, args.namespace)


def _run_append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load an incremental batch and append its accounts to the clean table."""
    return warehouse.Warehouse(spark, args.location, args.namespace).append_delivery(
        args.stage, _build_csv_format(args)
    )


def _run_raise_payments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Increase the latest payments in a versioned table and commit a new version."""
    table = VersionedTable(spark, args.table)
    payments.raise_payments(table, args.factor, args.tag)
    return table.history()


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on a warehouse; accounts_clean_earlier is the clean table as it was at the given moment."""
    account_warehouse = warehouse.Warehouse(spark, args.location, args.namespace)
    account_warehouse.register_tables()
    if account_warehouse.clean.versions():
        account_warehouse.name_earlier_state(args.moment, args.offset_seconds)
    return _write_if_requested(spark.sql(args.statement), args.output)


def _run_correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge Parquet tables of payment corrections and their commits into a versioned table."""
    table = VersionedTable(spark, args.table)
    payments.apply_corrections(
        table, spark.read.parquet(args.corrections), spark.read.parquet(args.commits)
    )
    return table.history()


def _run_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a table's version history with payment totals."""
    return payments.get_payment_history(VersionedTable(spark, args.table)).orderBy(
        "version"
    )


def _run_as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a versioned table as of a timestamp (time travel)."""
    table = VersionedTable(spark, args.table)
    return _write_if_requested(
        table.read(table.as_of(args.moment, args.offset_seconds)), args.output
    )


def _run_restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore a versioned table to its state as of a timestamp."""
    table = VersionedTable(spark, args.table)
    table.restore(table.as_of(args.moment, args.offset_seconds))
    return table.history()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query, such as portfolio.bill_trend, on a data directory."""
    module_name, _, function_name = args.name.partition(".")
    query = getattr(
        importlib.import_module(f"riskflow.plans.{module_name}"), function_name
    )
    return _write_if_requested(query(spark, args.data_dir), args.output)


def _build_csv_format(args: Namespace) -> loading.CsvFormat:
    return loading.CsvFormat(args.separator, args.skip_header)


def _write_if_requested(df: DataFrame, output: str | None) -> DataFrame:
    return create_parquet(df, output) if output else df


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.table in METRIC_STREAMS:
        return METRIC_STREAMS[args.table](
            stream_chunks(spark, args.folder, args.max_files), args.output
        )
    stream_factory = stream_chunks if args.table == "cleaned" else LineNumberedStream
    report_stream = stream_factory(spark, args.folder, args.max_files)
    if args.table in RECORD_STREAMS:
        return RECORD_STREAMS[args.table](report_stream, args.output)
    if args.accounts is None:
        raise SystemExit(f"the table {args.table} needs --accounts")
    return STREAMS_WITH_ACCOUNTS[args.table](
        report_stream, args.output, spark.read.parquet(args.accounts)
    )


def _register_stop_event() -> threading.Event:
    """Install SIGINT and SIGTERM handlers that set the returned event instead of terminating the process."""
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


_OPTIONS = {
    "--accounts": {
        "help": "Parquet table of accounts, for the fill means or the model"
    },
    "--by-batch": {
        "action": "store_true",
        "help": "show the figures per micro-batch instead of per file",
    },
    "--chunk-size": {"type": int, "default": CHUNK_SIZE, "help": "rows per file"},
    "--factor": {
        "type": Decimal,
        "default": payments.RAISE_FACTOR,
        "help": "what each payment is multiplied by",
    },
    "--fill": {
        "action": "store_true",
        "help": "remove repeats and fill gaps instead of skipping incomplete rows",
    },
    "--folds": {
        "type": int,
        "default": 5,
        "help": "how many parts the accounts are dealt into",
    },
    "--max-files": {"type": int, "help": "files per micro-batch"},
    "--moment": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it has a zone; default now",
    },
    "--monitor": {
        "action": "store_true",
        "help": "also stream the chunks through the monitor",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--namespace": {
        "default": warehouse.DEFAULT_NAMESPACE,
        "help": "database of the warehouse's tables",
    },
    "--offset-seconds": {
        "type": float,
        "default": 0,
        "help": "how long before the moment",
    },
    "--once": {
        "action": "store_true",
        "help": "handle the files that are there, then stop",
    },
    "--output": {"help": "a new folder for the result"},
    "--read": {
        "action": "store_true",
        "help": "only show the table, which another process may be keeping current",
    },
    "--replace": {"action": "store_true", "help": "forget earlier loads"},
    "--separator": {"default": ",", "help": "what stands between two fields"},
    "--skip-header": {
        "type": int,
        "default": 1,
        "help": "lines to pass over at the top of each file",
    },
    "--strict": {
        "action": "store_true",
        "help": "drop incomplete rows instead of filling them",
    },
    "--tag": {
        "help": "a name for this change; a run with a tag that is in force changes nothing"
    },
    "--threshold": {
        "type": int,
        "default": HIGH_PAYMENT_THRESHOLD,
        "help": "payments above this are anomalies",
    },
    "--trigger-seconds": {
        "type": float,
        "default": TRIGGER_SECONDS,
        "help": "how often to look for files",
    },
    "--table": {
        "required": True,
        "choices": [*METRIC_STREAMS, *RECORD_STREAMS, *STREAMS_WITH_ACCOUNTS],
    },
}
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], str]
] = {
    "preprocess": (_run_preprocess, "source output --strict --multiline"),
    "train": (_run_train, "source --output --fill --multiline"),
    "cross-validate": (_run_cross_validate, "source --folds --multiline"),
    "score": (_run_score, "source model output --multiline"),
    "chunk": (_run_chunk, "source output --chunk-size --monitor --multiline"),
    "gather": (_run_gather, "folder output --multiline"),
    "dashboard": (_run_dashboard, "folder output --multiline"),
    "monitor": (
        _run_monitor,
        "folder output --trigger-seconds --once --max-files --threshold --multiline --by-batch",
    ),
    "stream": (
        _run_stream,
        "folder output --table --trigger-seconds --once --read --max-files --accounts",
    ),
    "stage": (_run_stage, "source folder --multiline"),
    "validate": (_run_validate, "stage quarantine --separator --skip-header"),
    "load": (
        _run_load,
        "stage location --namespace --replace --separator --skip-header",
    ),
    "warehouse": (_run_warehouse, "stage location --namespace"),
    "append": (_run_append, "stage location --namespace --separator --skip-header"),
    "raise": (_run_raise_payments, "table --factor --tag"),
    "sql": (
        _run_sql,
        "location statement --namespace --moment --offset-seconds --output",
    ),
    "correct": (_run_correct, "table corrections commits"),
    "history": (_run_history, "table"),
    "as-of": (_run_as_of, "table --moment --offset-seconds --output"),
    "restore": (_run_restore, "table --moment --offset-seconds"),
    "query": (_run_query, "name data_dir --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskflow", description="Credit-card account analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
    return parser
