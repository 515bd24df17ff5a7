"""Tests for reading files on disk: exports, staged files, chunk directories and restored archives."""

import gzip
import os
from datetime import UTC

import pytest
from pyspark.errors import StreamingQueryException

from riskflow.schema import ACCOUNT_COLUMNS
from riskflow.session import override_conf
from riskflow.sources import archive, chunks
from riskflow.sources.export import read_export, open_numbered_export
from riskflow.sources.numbering import open_numbered_lines
from riskflow.sources.tables import read_table
from riskflow.streaming.arrivals import LineNumberedStream
from riskflow.streaming.job import append_rows
from tests.compare import assert_rows
from tests.tables import HEADER, NOON, account, to_csv_line, write_csv

TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "0",
}


def test_export_columns_are_resolved_by_name(spark, tmp_path):
    row = dict(zip(ACCOUNT_COLUMNS, map(str, range(25))))
    header = (
        "\N{ZERO WIDTH NO-BREAK SPACE}"
        + ",".join(reversed(HEADER.split(",")))
        + ",Branch.Code"
    )
    path = write_csv(
        tmp_path / "export.csv",
        [to_csv_line(row, ACCOUNT_COLUMNS[::-1]) + ",x"],
        header,
    )
    assert [actual.asDict() for actual in read_export(spark, path).collect()] == [row]


def test_export_with_missing_column_is_rejected(spark, tmp_path):
    path = write_csv(tmp_path / "export.csv", [], HEADER.replace(",AGE,", ",YEARS,"))
    with pytest.raises(ValueError, match="lacks age"):
        read_export(spark, path)


def test_export_parts_with_mismatched_headers_are_rejected(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [account()])
    write_csv(
        tmp_path / "b.csv",
        [account()],
        HEADER.replace("SEX,EDUCATION", "EDUCATION,SEX"),
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("read", [read_export, open_numbered_export])
@pytest.mark.parametrize("name", ["absent.csv", "absent.parquet"])
def test_missing_input_error_includes_file_name(spark, tmp_path, read, name):
    with pytest.raises(FileNotFoundError, match=name), read(
        spark, str(tmp_path / name)
    ):
        pass


def test_export_rows_are_numbered_across_files_and_splits(spark, tmp_path):
    write_csv(tmp_path / "part_0.csv", (account(id=row_no) for row_no in range(1, 41)))
    write_csv(
        tmp_path / "part_1.csv", (account(id=row_no) for row_no in range(41, 301))
    )
    with override_conf(spark, TINY_SPLIT_SETTINGS), open_numbered_export(
        spark, str(tmp_path)
    ) as export:
        assert_rows(
            export.select("row_no", "id"),
            [(row_no, str(row_no)) for row_no in range(1, 301)],
        )


def test_staged_line_numbers_are_preserved_across_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {i}" if i % 9 else "" for i in range(900)],
        "office/short.csv": ["x"],
    }
    for name, lines in files.items():
        write_csv(tmp_path / name, lines)
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\ny\r\n".encode())
    )
    files["packed.csv.gz"] = ["y"]
    expected = [
        (f"file:{tmp_path}/{name}", line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate([HEADER, *lines], start=1)
    ]
    text_df = spark.read.text(str(tmp_path), recursiveFileLookup=True)
    with override_conf(spark, TINY_SPLIT_SETTINGS), open_numbered_lines(
        text_df
    ) as lines:
        assert lines.rdd.getNumPartitions() > 3
        assert_rows(lines, expected)
        assert_rows(lines.filter("value = 'line 700'").select("line_no"), [(702,)])


def test_line_numbers_are_stable_when_cluster_scales_down(spark, tmp_path):
    def simulate_cores(count):
        split_conf = {
            "spark.sql.files.minPartitionNum": count,
            "spark.sql.files.openCostInBytes": "0",
        }
        return override_conf(spark, split_conf)

    write_csv(tmp_path / "a.csv", map(str, range(2, 1001)), header="1")
    with simulate_cores("4"), open_numbered_lines(
        spark.read.text(str(tmp_path))
    ) as lines, simulate_cores("3"):
        assert_rows(
            lines.drop("file_path"),
            [(line_no, str(line_no)) for line_no in range(1, 1001)],
        )


def test_chunk_files_are_discovered_recursively_by_name_pattern(spark, tmp_path):
    write_csv(
        tmp_path / "credit_chunk_0.csv",
        [account(id=1, limit_bal="120000.0"), dict.fromkeys(ACCOUNT_COLUMNS)],
    )
    write_csv(
        tmp_path / "a" / "b=1" / "credit_chunk_0_retry.csv",
        [account(id=2, limit_bal="NA")],
    )
    write_csv(tmp_path / "a" / "credit_chunk_1.csv", [])
    for ignored_name in ("credit_chunk_2.csv.tmp", "Credit_Chunk_3.CSV"):
        write_csv(tmp_path / "a" / ignored_name, [account(id=9)])
    accounts = chunks.read_chunks(spark, str(tmp_path))
    assert_rows(
        accounts.select("id", "limit_bal"), [(1, 120_000), (2, None), (None, None)]
    )


def test_streamed_reports_include_line_number_and_arrival_time(spark, tmp_path):
    lines = [to_csv_line(account(id=7)) + "\r", "", to_csv_line(account(id='"8.0"'))]
    path = write_csv(tmp_path / "inbox" / "credit_chunk_0.csv", lines)
    os.utime(path, (NOON.replace(tzinfo=UTC).timestamp(),) * 2)
    stream = LineNumberedStream(spark, str(tmp_path / "inbox"))
    output_df = append_rows(stream, str(tmp_path / "out")).drain()
    assert_rows(
        output_df.select(
            "id", "default_payment_next_month", "file_path", "line_no", "arrived_at"
        ),
        [(7, 0, f"file:{path}", 2, NOON), (8, 0, f"file:{path}", 4, NOON)],
    )


def test_streamed_lines_are_numbered_across_splits(spark, tmp_path):
    write_csv(
        tmp_path / "inbox" / "long [1].csv",
        (account(id=line_no) for line_no in range(2, 301)),
    )
    with override_conf(spark, TINY_SPLIT_SETTINGS):
        numbered_df = append_rows(
            LineNumberedStream(spark, str(tmp_path / "inbox")), str(tmp_path / "out")
        ).drain()
        unnumbered_df = append_rows(
            chunks.stream_chunks(spark, str(tmp_path / "inbox")),
            str(tmp_path / "plain"),
        ).drain()
    assert len(numbered_df.inputFiles()) > 3 and len(unnumbered_df.inputFiles()) > 3
    assert_rows(
        numbered_df.select("id", "line_no"),
        [(line_no, line_no) for line_no in range(2, 301)],
    )
    assert_rows(unnumbered_df, numbered_df.drop("line_no").collect())


def test_each_chunk_is_parsed_with_its_own_header_across_splits(spark, tmp_path):
    row = dict(zip(ACCOUNT_COLUMNS, range(25)))
    write_csv(tmp_path / "credit_chunk_0.csv", [row])
    reversed_header = "branch," + ",".join(reversed(HEADER.split(",")))
    write_csv(
        tmp_path / "credit_chunk_1.csv",
        ["x," + to_csv_line(row, ACCOUNT_COLUMNS[::-1])] * 90,
        reversed_header,
    )
    write_csv(tmp_path / "credit_chunk_2.csv", ["7"], "Id")
    with override_conf(spark, TINY_SPLIT_SETTINGS):
        assert_rows(
            chunks.read_chunks(spark, str(tmp_path)),
            [row.values()] * 91 + [(7, *[None] * 24)],
        )


@pytest.mark.parametrize("watch", [chunks.stream_chunks, LineNumberedStream])
def test_stream_rejects_reordered_header(spark, tmp_path, watch):
    write_csv(
        tmp_path / "inbox" / "swapped.csv",
        [account()],
        HEADER.replace("SEX,EDUCATION", "EDUCATION,SEX"),
    )
    with pytest.raises(
        StreamingQueryException, match="swapped.csv is not in table order"
    ):
        append_rows(
            watch(spark, str(tmp_path / "inbox")), str(tmp_path / "out")
        ).drain()


def test_restored_feed_has_one_entry_per_path_regardless_of_part_count(
    spark, tmp_path, awkward_data
):
    reports = read_table(spark, awkward_data, "card_feed")
    folder = tmp_path / "in box"
    restored_df = archive.restore_feed(reports, str(folder), lines_per_piece=20_000)
    part_files = [str(path) for path in folder.rglob("*.csv")]
    assert len(part_files) == restored_df.count() > len(list(folder.glob("*/*.csv")))
    assert (
        len(list(folder.glob("*/*.csv")))
        == reports.select("file_path").distinct().count()
    )
    actual_df = chunks.read_reports(spark, part_files, ACCOUNT_COLUMNS).drop(
        "file_path"
    )
    assert_rows(actual_df, reports.select(*ACCOUNT_COLUMNS).collect())
