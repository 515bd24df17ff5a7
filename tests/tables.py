"""Helpers for building small test tables and CSV files. All data is synthetic, and malformed values are intentional."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskflow.schema import (
    ACCOUNT_COLUMNS,
    BILL_COLUMNS,
    LABEL_COL,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
)
from riskflow.sources.tables import TABLE_SCHEMAS, table_path

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
LONG_MAX = 2**63 - 1
HEADER = (
    ",".join(name.upper() for name in ACCOUNT_COLUMNS[:-1])
    + ",default payment next month"
)
NOON = datetime(2024, 10, 1, 12)

DIRTY_FIELDS = (
    *(
        "",
        " ",
        "\t",
        "NA",
        "null",
        "-",
        "+",
        ".",
        "-.",
        "1e3",
        "$40",
        "1 2",
        "--1",
        "1.2.3",
        "0x1F",
        "7L",
        "#",
    ),
    *(
        " 4 ",
        "\t7\t",
        "+7",
        "007",
        "5.",
        ".5",
        "-.5",
        "-3.75",
        "120000.0",
        "4." + "9" * 60,
        "0" * 50 + "1",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "-2147483649",
        "9223372036854775807",
        "9" * 45,
    ),
    *(
        "5\N{NO-BREAK SPACE}",
        "\N{FULLWIDTH DIGIT FIVE}",
        "\x015",
        "5\x7f",
        "5\x00",
        "5\x85",
        "\x0c6\x0b",
    ),
)
FIELDS_THAT_NEED_QUOTES = (
    *("12,500", '"8"', '"', 'say "no"', "\\", '\\"'),
    *("3\n", "\r\n9", "8\r", "1\n2", "a long remark, " * 500),
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def account(**overrides: object) -> dict:
    """Return a fully populated account record with the given column overrides."""
    return (
        dict.fromkeys(ACCOUNT_COLUMNS, 1)
        | {"limit_bal": 10_000, LABEL_COL: 0}
        | overrides
    )


def to_csv_line(row: Mapping, columns: Sequence[str] = ACCOUNT_COLUMNS) -> str:
    return ",".join("" if row[name] is None else str(row[name]) for name in columns)


def write_csv(path: Path, rows: Iterable[Mapping | str], header: str = HEADER) -> str:
    """Write a CSV file atomically so that streaming readers never see a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        header,
        *(row if isinstance(row, str) else to_csv_line(row) for row in rows),
    ]
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(temp_path.rename(path))


def write_table(path: Path | str, table_name: str, rows: Sequence[Mapping]) -> None:
    fields = (
        field.replace("`", "").split() for field in TABLE_SCHEMAS[table_name].split(",")
    )
    schema = pa.schema({column: _ARROW_TYPES[sql_type] for column, sql_type in fields})
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_folder(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table to the data directory. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def make_null_heavy_tables() -> dict[str, list[dict]]:
    """Return tables with nulls in every nullable column and a single distinct credit limit."""
    file_metadata = {"file_path": "credit_chunk_0.csv", "arrived_at": NOON}
    return {
        "card_accounts": [
            {},
            {"limit_bal": 7},
            {"id": 1, "limit_bal": 7, "education": 1},
        ],
        "card_export": [{"row_no": 1}, {"row_no": 2}],
        "stage_lines": [file_metadata | {"line_no": 2, "line_text": "," * 24}],
        "card_feed": [
            file_metadata | {"line_no": 2},
            file_metadata | {"line_no": 3, "limit_bal": 7, "education": 1},
        ],
        "feed_files": [file_metadata],
        "payment_corrections": [
            {"correction_id": 1, "version_no": 1},
            {"correction_id": 2, "version_no": 2, "id": 1},
        ],
        "table_commits": [{"version_no": 1}, {"version_no": 2, "committed_at": NOON}],
        "holdout_scores": [{}, {"actual_label": 0, "probability": 0.0}],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables dense in edge cases: boundary values, extremes, missing data, duplicates and skewed keys."""
    rng = random.Random(seed)
    feed_rows, file_rows = _generate_feed(rng)
    return {
        "card_accounts": _generate_accounts(rng, 240),
        "card_export": _generate_export_rows(rng, 2100),
        "stage_lines": _generate_staging_lines(rng),
        "card_feed": feed_rows,
        "feed_files": file_rows,
        "payment_corrections": [
            {
                "correction_id": correction_id,
                "version_no": rng.choice([1, 2, 3, 4, 5, 7, 8, 99]),
                "id": rng.choice([None, 3, 3, 10**9, *range(12)]),
                "pay_amt1": rng.choice([None, 0, 5, 15, -15, INT_MAX]),
            }
            for correction_id in rng.sample(range(1000), 90)
        ],
        "table_commits": [
            {
                "version_no": version_no,
                "committed_at": (
                    None if offset is None else NOON + timedelta(seconds=offset)
                ),
            }
            for version_no, offset in {
                1: 0,
                2: 60,
                3: None,
                5: 30,
                4: 30,
                6: 90.5,
                7: 90.500001,
                8: 100.5,
            }.items()
        ],
        "holdout_scores": _generate_scores(rng),
    }


def _generate_accounts(rng: random.Random, count: int) -> list[dict]:
    amounts = [0, 4, 5, -4, -5, 15, -15, 105, 1234, 50_000, 50_001, INT_MAX, INT_MIN]
    values_by_column = {
        "id": [
            3,
            3,
            3,
            3,
            3,
            3,
            0,
            -2,
            5,
            6,
            2**40,
            LONG_MAX,
            LONG_MAX - 1,
            *range(12),
        ],
        "limit_bal": [
            INT_MIN,
            -5,
            0,
            1,
            20_000,
            50_000,
            50_001,
            200_000,
            200_001,
            1_000_000,
            1_000_001,
            INT_MAX,
        ],
        **dict.fromkeys(("sex", "education", "marriage", "age"), range(4)),
        **dict.fromkeys(STATUS_COLUMNS, (-2, -2, -1, -1, 0, 1, 2)),
        **dict.fromkeys(BILL_COLUMNS + PAYMENT_COLUMNS, amounts),
        LABEL_COL: [0, 0, 0, 1, 1, 2, -1],
    }
    rows = [
        {
            name: None if rng.random() < 0.04 else rng.choice(values)
            for name, values in values_by_column.items()
        }
        for _ in range(count * 2 // 3)
    ]
    rows += [dict.fromkeys(ACCOUNT_COLUMNS)] * 2
    rows += rng.choices(rows[:5], k=count - len(rows))
    return rng.sample(rows, count)


def _inject_dirty_values(
    rng: random.Random, row: Mapping, dirty_values: Sequence[str]
) -> dict:
    def to_raw_field(value: int | None) -> str | None:
        if rng.random() < 0.03:
            return rng.choice(dirty_values)
        return (
            None
            if value is None
            else rng.choice(["{}", "{}", "{}", "{}.0", " {} "]).format(value)
        )

    return {name: to_raw_field(value) for name, value in row.items()}


def _generate_export_rows(rng: random.Random, count: int) -> list[dict]:
    row_numbers = [-LONG_MAX, LONG_MAX, *rng.sample(range(-50, 10 * count), count - 2)]
    rows = (
        _inject_dirty_values(rng, row, DIRTY_FIELDS + FIELDS_THAT_NEED_QUOTES)
        for row in _generate_accounts(rng, count)
    )
    return [row | {"row_no": row_no} for row_no, row in zip(row_numbers, rows)]


def _generate_staging_lines(rng: random.Random) -> list[dict]:
    def generate_data_lines(
        count: int, columns: Sequence[str] = ACCOUNT_COLUMNS
    ) -> list[str]:
        return [
            to_csv_line(_inject_dirty_values(rng, row, DIRTY_FIELDS), columns)
            for row in _generate_accounts(rng, count)
        ]

    def quote_fields(line: str) -> str:
        return '"' + line.replace(",", '" , "') + '"'

    reversed_columns = ACCOUNT_COLUMNS[::-1]
    columns_with_duplicate = (*ACCOUNT_COLUMNS, "sex")
    base_lines = [
        HEADER,
        *generate_data_lines(200),
        "",
        "," * 24,
        "1,2",
        HEADER,
        '1"2' + "," * 24,
    ]
    lines_by_path = {
        "stage/a.csv": base_lines,
        "stage/A.csv": base_lines,
        "windows export.csv": [
            f"{line}\r"
            for line in [
                "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER,
                *generate_data_lines(12),
            ]
        ],
        "stage/mark in data.csv": [
            HEADER,
            "\N{ZERO WIDTH NO-BREAK SPACE}" + to_csv_line(account()),
        ],
        "stage/quoted.csv": [
            quote_fields(line) for line in [HEADER, *generate_data_lines(12)]
        ],
        "stage/backwards.csv": [
            ",".join(reversed_columns),
            *generate_data_lines(12, reversed_columns),
        ],
        "stage/doubled.csv": [
            HEADER + ",age",
            *generate_data_lines(12, columns_with_duplicate),
        ],
        "stage/short.csv": [
            "Age,,ID,\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}D",
            "31,x,8,9",
            "31,8",
        ],
        "stage/semicolons.csv": [
            line.replace(",", ";") for line in [HEADER, *generate_data_lines(9)]
        ],
        "stage/only_header.csv": [HEADER],
        "": ["", "5"],
    }
    lines = [
        (path, line_no, text)
        for path, texts in lines_by_path.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    lines += [
        ("stage/no_header.csv", line_no, text)
        for line_no, text in zip((0, 7, 2**40), generate_data_lines(9))
    ]
    return [
        dict(zip(("file_path", "line_no", "line_text"), line))
        for line in rng.sample(lines, len(lines))
    ]


def _generate_feed(rng: random.Random) -> tuple[list[dict], list[dict]]:
    paths = [
        *(
            f"in/d1/credit_chunk_{chunk_no}.csv"
            for chunk_no in (0, 1, 2, 5, 10, 32_768, 70_000, 999_999_999)
        ),
        *(
            f"in/d1/credit_chunk_{suffix}"
            for suffix in (
                "007.csv",
                "1234567890.csv",
                "3_retry.csv",
                "3.csv.tmp",
                ".csv",
            )
        ),
        *(
            "in/d2/Credit_Chunk_0.CSV",
            "in/d2/_hidden.csv",
            "in/d2/.credit_chunk_1.csv",
            "in/d2/credit_chunk_1.csv.gz",
        ),
        *(
            "credit_chunk_4.csv",
            "/credit_chunk_9.csv",
            "credit_chunk_1.csv/other.csv",
            "in/d3/",
            "",
            "../up.csv",
        ),
        *(
            "in/a=b c%20*?[x]/credit_chunk_\N{SNOWMAN}:#.csv",
            "in/credit_chunk_" + "x" * 300 + ".csv",
        ),
    ]
    timestamps = [
        NOON + timedelta(seconds=offset)
        for offset in (0, 0, 4.999999, 5, 59.5, 60, 3600, 86_400)
    ]
    arrival_times = {path: rng.choice(timestamps) for path in paths}
    feed_rows = []
    for line_no, row in enumerate(_generate_accounts(rng, 420), start=2):
        path = rng.choice([paths[0]] * 10 + paths[2:])
        arrived_at = (
            rng.choice(timestamps) if rng.random() < 0.05 else arrival_times[path]
        )
        feed_rows.append(
            row
            | {"file_path": path, "line_no": line_no * 499, "arrived_at": arrived_at}
        )
    return feed_rows, [
        {"file_path": path, "arrived_at": arrival_times[path]} for path in paths[:-1]
    ]


def _generate_scores(rng: random.Random) -> list[dict]:
    boundary_values = [
        0.0,
        1.0,
        0.5,
        0.35,
        0.07,
        0.29,
        0.57,
        0.99,
        0.995,
        0.35000000000000003,
        5e-324,
    ]
    samplers = {
        "fine": rng.random,
        "Fine": lambda: rng.choice(boundary_values),
        None: lambda: rng.randrange(101) / 100,
        "flat": lambda: 0.2,
        "broken": lambda: rng.choice([None, float("nan"), -1.0, 35.0]),
    }
    rows = [
        {
            "id": 1,
            "model_name": name,
            "actual_label": rng.choice([0, 0, 0, 1, 1, 2, None]),
            "probability": sampler(),
        }
        for name, sampler in samplers.items()
        for _ in range(150)
    ]
    return rows + [
        {"model_name": "no defaults", "actual_label": 0, "probability": rng.random()}
        for _ in range(9)
    ]
