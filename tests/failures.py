"""Fault injection helpers that simulate a crash after data is written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from riskflow.storage.commit_log import CommitLog


class InjectedFailure(Exception):
    pass


@contextmanager
def failing_commit(after: int = 0) -> Iterator[None]:
    """Allow the first ``after`` table commits to succeed and fail all later ones."""
    original_add = CommitLog.add
    call_counter = count()

    def add_or_fail(log: CommitLog, commit_number: int, entry: dict) -> None:
        if next(call_counter) >= after:
            raise InjectedFailure("made-up crash before a commit")
        original_add(log, commit_number, entry)

    with patch.object(CommitLog, "add", add_or_fail):
        yield


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the latest streaming checkpoint commit to simulate a crash after the batch was written."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
