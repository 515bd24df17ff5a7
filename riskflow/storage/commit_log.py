"""Commit log that records the completed writes to a table.

A writer first writes its Parquet files to a new directory and then appends an entry to the log.
Readers only follow log entries, so uncommitted files from an interrupted write are never visible.
"""

import json
from typing import Any

from riskflow.storage.filesystem import Location

CommitEntry = dict[str, Any]


class CommitLog:
    """A log of immutable entries, numbered from 0 and stored as one small JSON file each."""

    def __init__(self, table: Location):
        self._folder = table / "_commits"
        self._length = 0
        self._entries: list[CommitEntry] = []

    def __len__(self) -> int:
        """Count the commits by exponential search. Numbers are contiguous, so no directory listing is needed."""
        length, step = self._length, 1
        while step:
            if self._file(length + step - 1).exists():
                length, step = length + step, step * 2
            else:
                step //= 2
        self._length = length
        return length

    def __getitem__(self, number: int) -> CommitEntry:
        return json.loads(self._file(number).read_text())

    def entries(self) -> list[CommitEntry]:
        """Return all entries, oldest first."""
        self._entries.extend(
            self[number] for number in range(len(self._entries), len(self))
        )
        return list(self._entries)

    def add(self, number: int, entry: CommitEntry) -> None:
        """Commit an entry with optimistic concurrency. ``number`` is the log's length when the writer read the table.

        If another writer has committed since, that number is taken and ``FileExistsError`` is raised,
        which prevents silent lost updates. Only HDFS also detects conflicts between simultaneous
        commits; on other file systems, use a single writer per table at a time.
        """
        self._file(number).create_text(json.dumps(entry))

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:012d}.json"
