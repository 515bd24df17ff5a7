"""Job progress logging, written at INFO level to the ``riskflow`` logger."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

log = logging.getLogger("riskflow")

PREVIEW_ROWS = 5


def log_schema(title: str, df: DataFrame) -> None:
    """Log the column names and types."""
    log.info(
        "%s, columns: %s",
        title,
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes),
    )


def log_table(title: str, df: DataFrame) -> None:
    """Log the schema and a preview of the first rows Spark returns, which avoids a full scan."""
    log_schema(title, df)
    cells = [
        df.columns,
        *([str(value) for value in row] for row in df.take(PREVIEW_ROWS)),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = (
        "  ".join(cell.rjust(width) for cell, width in zip(line, widths))
        for line in cells
    )
    log.info("%s, first rows:\n%s", title, "\n".join(lines))


def log_missing_counts(title: str, missing_counts: Mapping[str, int]) -> None:
    """Log the number of missing values in each column."""
    lines = (f"  {name}: {count or 'none'}" for name, count in missing_counts.items())
    log.info("%s, missing values:\n%s", title, "\n".join(lines))
