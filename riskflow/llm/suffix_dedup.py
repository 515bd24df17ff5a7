"""Exact byte-level substring deduplication using a distributed suffix array and longest previous factors.

Each substring of the minimum length (a *window*) has a minimizer (its *core*): the quarter-length substring
with the lowest hash. Identical windows have identical cores, so the suffix array can be partitioned into
independent buckets by core. Adjacent windows usually share a core and are shuffled together as a *piece*.

1. Shuffle pieces as digests and deduplicate them, keeping the first occurrence.
2. Fetch bytes only for pieces that share their core with a different piece.
3. Sort each of those buckets, first splitting any oversized bucket by extending the core.
4. Join results back to documents for first-occurrence pieces only. Windows without a result default to
   ``LATER_COPY``, which avoids fanning results out to every duplicate of a passage.

Word-level deduplication runs the same steps on texts in which each word is replaced by a fixed-width hash.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from riskflow.llm.arrays import (
    to_struct_array,
    changes,
    pack_strings,
    row_sums,
    find_true_runs,
)
from riskflow.llm.blocks import (
    NOT_SPACE,
    SPANS_TYPE,
    TextBlock,
    flat_map_blocks,
    hash_spans,
    map_batches,
    make_block_udf,
)
from riskflow.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    text,
    join_findings,
)
from riskflow.llm.suffix_array import (
    FIRST_COPY,
    LATER_COPY,
    UNIQUE,
    compute_window_states,
)
from riskflow.llm.workspace import Workspace, keep

_BUCKET_COLUMNS = ["core", "branch"]
_PIECE_SCHEMA = f"{KEY_SCHEMA}, start int, windows int, lead int, core bigint, digest bigint, repeated boolean"
_FLANK_SCHEMA = (
    f"{KEY_SCHEMA}, start int, core bigint, repeated boolean, left binary, right binary"
)
_WINDOW_STATE_SCHEMA = f"{KEY_SCHEMA}, start int, windows int, state int"
_RESULT_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept binary"
)
_PASSAGE_SCHEMA = (
    f"n_passage_bytes bigint, passage_spans {SPANS_TYPE}, kept_without_passages binary"
)

_WINDOW_BATCH_SIZE = 1 << 16
_NUM_BRANCHES = 8
_WORD_HASH_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 400,
    keep_first: bool = True,
    bucket_pieces: int = 1024,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    If ``keep_first`` is false, the first occurrence is removed too. Matches are computed on the original input.
    They may overlap or repeat within a document, but never cross document boundaries. ``bucket_pieces`` caps
    the number of pieces a task sorts per core and does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs, as byte offsets) and ``kept``, which is
    binary because a span boundary can split a multi-byte character. Nothing is removed from null, empty or short
    texts. Rows with the same id and text tie for first occurrence: all keep their bytes with ``keep_first``,
    and none do without it.

    A long passage of short words can be shorter than ``min_length``. Setting ``passage_words`` runs a second pass
    of similar cost that finds every repeated sequence of that many words, regardless of its byte length or the
    ASCII whitespace between words. This adds ``n_passage_bytes``, ``passage_spans`` and ``kept_without_passages``
    (the text with both kinds of duplicate removed) and leaves the other columns unchanged.
    """
    if min_length < 1 or bucket_pieces < 1:
        raise ValueError("min_length and bucket_pieces must be positive")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    texts = select_keyed_texts(docs)
    window_states = _find_duplicate_windows(
        texts, lambda block: block, min_length, bucket_pieces, "on_bytes"
    )
    result_schema = _RESULT_SCHEMA
    if passage_words:
        word_states = _find_duplicate_windows(
            texts,
            _encode_words_as_hashes,
            passage_words * _WORD_HASH_BYTES,
            bucket_pieces,
            "on_words",
        )
        window_states = window_states.join(word_states, list(KEY_COLUMNS), "full")
        result_schema = f"{_RESULT_SCHEMA}, {_PASSAGE_SCHEMA}"

    dedup_udf = make_block_udf(
        partial(
            _remove_duplicate_spans,
            min_length,
            passage_words,
            LATER_COPY if keep_first else FIRST_COPY,
        ),
        result_schema,
    )
    state_columns = window_states.drop(*KEY_COLUMNS).columns
    return join_findings(
        docs,
        window_states,
        lambda findings: dedup_udf(text(), *(findings[name] for name in state_columns)),
    )


def _find_duplicate_windows(
    texts: DataFrame,
    encode: Callable[[TextBlock], TextBlock],
    length: int,
    bucket_pieces: int,
    output_column: str,
) -> DataFrame:
    """Classify the ``length``-byte windows of each encoded text, collecting the states per document in ``output_column``."""
    core_length = max(1, length // 4)

    def map_encoded_blocks(
        rows: DataFrame, func: Callable[..., Iterator[Mapping]], schema: str
    ) -> DataFrame:
        return flat_map_blocks(
            rows,
            lambda block, batch: func(length, core_length, encode(block), batch),
            schema,
        )

    with Workspace() as workspace:
        all_pieces = map_encoded_blocks(texts, _split_into_pieces, _PIECE_SCHEMA)
        pieces = workspace.store(
            _find_first_occurrences(all_pieces, ["core", "digest"]), "pieces"
        )
        shared_cores = workspace.store(
            pieces.groupBy("core").count().filter("count > 1"), "shared-cores"
        )
        candidates = _collect_per_document(
            pieces.join(shared_cores, "core", "left_semi").drop("digest"), "pieces"
        )
        flanks = map_encoded_blocks(
            texts.join(candidates, list(KEY_COLUMNS)), _extract_flanks, _FLANK_SCHEMA
        )

        bucket_states = _sort_buckets(
            flanks, length - core_length, bucket_pieces, workspace
        )
        all_states = reduce(
            DataFrame.unionByName, bucket_states, _to_window_states(pieces, depth=0)
        )
        return keep(_collect_per_document(all_states, output_column), "repeats")


def _encode_words_as_hashes(block: TextBlock) -> TextBlock:
    """Replace each word with its 64-bit hash and drop the whitespace."""
    words = block.words(NOT_SPACE)
    return TextBlock(
        pack_strings(
            hash_spans(block.raw, words.starts, words.ends),
            words.bounds * _WORD_HASH_BYTES,
        )
    )


def _find_first_occurrences(pieces: DataFrame, dedup_keys: list[str]) -> DataFrame:
    """Deduplicate on ``dedup_keys``, keeping the earliest piece and flagging it ``repeated`` if it has duplicates."""
    occurrence = struct(
        *KEY_COLUMNS,
        "start",
        *pieces.drop(*KEY_COLUMNS, "start", "repeated", *dedup_keys).columns,
    )
    repeated = F.max("repeated") | (F.count("*") > 1)
    grouped = pieces.groupBy(*dedup_keys).agg(
        F.min(occurrence).alias("place"), repeated.alias("repeated")
    )
    return grouped.select(*dedup_keys, "place.*", "repeated")


def _collect_per_document(rows: DataFrame, output_column: str) -> DataFrame:
    return (
        rows.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(
            collect_list(struct(*rows.drop(*KEY_COLUMNS).columns)).alias(output_column)
        )
    )


def _to_window_states(pieces: DataFrame, depth: int) -> DataFrame:
    """Assign provisional states to first-occurrence pieces. Conflicts resolve by greatest depth, then highest state."""
    state = when(col("repeated"), FIRST_COPY).otherwise(UNIQUE)
    return pieces.select(
        *KEY_COLUMNS,
        "start",
        "windows",
        state.alias("state"),
        lit(depth).alias("depth"),
    )


def _sort_buckets(
    pieces: DataFrame, flank: int, bucket_pieces: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield window states for all buckets, splitting oversized ones until they fit or the core spans a whole window."""
    pieces = pieces.withColumn("branch", lit(0).cast("bigint"))
    for depth in count(1):
        pieces = _find_first_occurrences(pieces, [*_BUCKET_COLUMNS, "left", "right"])
        pieces = workspace.store(
            pieces.withColumn(
                "windows", F.length("left") + F.length("right") - flank + 1
            ),
            "flanks",
        )
        yield _to_window_states(pieces, depth)
        if flank == 0:
            return
        oversized_buckets = workspace.store(
            pieces.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(col("count") > bucket_pieces),
            "crowded",
        )
        pieces_to_sort = pieces.join(
            oversized_buckets, _BUCKET_COLUMNS, "left_anti"
        ).repartition(*_BUCKET_COLUMNS)
        states = map_batches(
            pieces_to_sort.sortWithinPartitions(
                *_BUCKET_COLUMNS, *KEY_COLUMNS, "start"
            ),
            partial(_classify_windows, flank),
            _WINDOW_STATE_SCHEMA,
        )
        yield states.withColumn("depth", lit(depth))
        if oversized_buckets.isEmpty():
            return
        pieces_to_split = pieces.join(oversized_buckets, _BUCKET_COLUMNS, "left_semi")
        yield _to_window_states(pieces_to_split, depth).withColumn(
            "state", lit(LATER_COPY)
        )
        pieces = _extend_cores(pieces_to_split, flank)
        flank = flank // _NUM_BRANCHES


def _extend_cores(pieces: DataFrame, flank: int) -> DataFrame:
    """Split pieces into shorter runs of windows, extending each run's core with the bytes its windows share.

    A window's *lead* is the number of bytes before its core. Runs are split at fixed lead values, so
    identical windows stay in the same bucket.
    """
    step = flank // _NUM_BRANCHES + 1
    extension, run = flank - step + 1, col("run")
    max_lead = F.length("left")
    min_lead = flank - F.length("right")
    left_extension = least(run * step, lit(extension))
    right_extension = extension - left_extension
    run_max_lead = least(max_lead, run * step + step - 1)
    run_min_lead = greatest(min_lead, run * step)
    shared_bytes = substring(
        "left", max_lead - left_extension + 1, left_extension
    ), substring("right", 1, right_extension)

    runs = sequence((min_lead / step).cast("int"), (max_lead / step).cast("int"))
    return pieces.withColumn("run", explode(runs)).select(
        *KEY_COLUMNS,
        "core",
        "repeated",
        xxhash64("branch", run, *shared_bytes).alias("branch"),
        (col("start") + max_lead - run_max_lead).alias("start"),
        substring(
            "left", max_lead - run_max_lead + 1, run_max_lead - left_extension
        ).alias("left"),
        substring(
            "right", right_extension + 1, flank - run_min_lead - right_extension
        ).alias("right"),
    )


def _split_into_pieces(
    length: int, core_length: int, block: TextBlock, rows: pa.RecordBatch
) -> Iterator[Mapping]:
    window_ends = block.ends - length + 1
    text_boundaries = np.concatenate([block.starts, window_ends])
    for offset in range(0, window_ends[-1], _WINDOW_BATCH_SIZE):
        chunk = block.data[offset : offset + _WINDOW_BATCH_SIZE + length - 1]
        core_starts = offset + _find_minimizer_offsets(chunk, length, core_length)
        boundaries = np.union1d(
            offset + np.flatnonzero(changes(core_starts)),
            text_boundaries.clip(offset, offset + len(core_starts)),
        )
        doc_indices = block.text_at(boundaries[:-1])
        in_bounds = boundaries[:-1] < window_ends[doc_indices]
        starts, n_windows, doc_indices = (
            boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds],
            doc_indices[in_bounds],
        )
        core_starts = core_starts[starts - offset]
        yield {name: rows[name].take(doc_indices) for name in KEY_COLUMNS} | {
            "start": starts - block.starts[doc_indices],
            "windows": n_windows,
            "lead": core_starts - starts,
            "core": _compute_digests(block.raw, core_starts, core_starts + core_length),
            "digest": _compute_digests(
                block.raw, starts, starts + n_windows + length - 1
            ),
            "repeated": np.zeros(len(starts), bool),
        }


def _find_minimizer_offsets(
    data: np.ndarray, length: int, core_length: int
) -> np.ndarray:
    """Return the offset of each window's minimizer: its leftmost ``core_length``-byte substring with the lowest hash."""
    hashes = _rolling_reduce(
        data.astype(np.uint32),
        core_length,
        lambda a, b: (a ^ a >> 15) * np.uint32(0x9E3779B1) + b,
    )
    packed = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    return _rolling_reduce(packed, length - core_length + 1, np.minimum) & (2**31 - 1)


def _rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values with ``combine``, by repeatedly doubling the covered width."""
    width = 1
    while step := min(width, window_size - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _compute_digests(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxhash.xxh3_64_intdigest(raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _extract_flanks(
    length: int, core_length: int, block: TextBlock, rows: pa.RecordBatch
) -> Iterator[Mapping]:
    pieces = rows["pieces"].flatten()
    doc_indices = rows["pieces"].value_parent_indices().to_numpy()
    starts = block.starts[doc_indices] + pieces.field("start").to_numpy()
    core_starts = starts + pieces.field("lead").to_numpy()
    ends = starts + pieces.field("windows").to_numpy() + length - 1
    yield {
        **{name: rows[name].take(doc_indices) for name in KEY_COLUMNS},
        **{name: pieces.field(name) for name in ("start", "core", "repeated")},
        "left": [
            block.raw[start:core_start]
            for start, core_start in zip(starts.tolist(), core_starts.tolist())
        ],
        "right": [
            block.raw[core_start + core_length : end]
            for core_start, end in zip(core_starts.tolist(), ends.tolist())
        ],
    }


def _classify_windows(
    flank: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Mapping]:
    """Yield runs of ``FIRST_COPY`` and ``LATER_COPY`` windows. Pieces must be sorted by bucket and corpus position."""
    for pieces, bucket_ids in _rebatch_by_bucket(batches):
        left_flanks = pieces["left"].to_pylist()
        states = np.pad(
            compute_window_states(
                bucket_ids, left_flanks, pieces["right"].to_pylist(), flank
            ),
            ((0, 0), (0, 1)),
        )
        base_offsets = (
            pieces["start"].to_numpy()
            + np.array([len(left) for left in left_flanks])
            - flank
        )
        for state in (FIRST_COPY, LATER_COPY):
            starts, ends = find_true_runs(states.ravel() == state)
            rows, columns = np.divmod(starts, states.shape[1])
            runs = {
                "start": base_offsets[rows] + columns,
                "windows": ends - starts,
                "state": np.full(len(rows), state),
            }
            yield {name: pieces[name].take(rows) for name in KEY_COLUMNS} | runs


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to bucket boundaries, and yield each batch with its per-row bucket ids."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        bucket_ids = np.cumsum(
            changes(pieces["core"].to_numpy()) | changes(pieces["branch"].to_numpy())
        )
        if last_bucket_start := int(np.searchsorted(bucket_ids, bucket_ids[-1])):
            yield pieces[:last_bucket_start], bucket_ids[:last_bucket_start]
        pending = [pieces[last_bucket_start:]]
    for pieces in pending:
        yield pieces, np.zeros(len(pieces), np.int64)


def _remove_duplicate_spans(
    length: int,
    passage_words: int | None,
    removed_from: int,
    block: TextBlock,
    on_bytes: pa.ListArray,
    on_words: pa.ListArray | None = None,
) -> pa.Array:
    removal_mask = _expand_window_states(length, block, on_bytes) >= removed_from
    for end in find_true_runs(removal_mask)[1].tolist():
        removal_mask[end : end + length - 1] = True
    fields = {
        "n_bytes": block.ends - block.starts,
        "n_removed": row_sums(removal_mask, block.bounds, np.int64),
        "removed_spans": block.byte_spans(*find_true_runs(removal_mask)),
        "kept": block.without(removal_mask),
    }
    if passage_words:
        passage_mask = _mark_duplicate_passages(
            passage_words, removed_from, block, on_words
        )
        fields |= {
            "n_passage_bytes": row_sums(passage_mask, block.bounds, np.int64),
            "passage_spans": block.byte_spans(*find_true_runs(passage_mask)),
            "kept_without_passages": block.without(removal_mask | passage_mask),
        }
    return to_struct_array(**fields)


def _mark_duplicate_passages(
    passage_words: int, removed_from: int, block: TextBlock, state_runs: pa.ListArray
) -> np.ndarray:
    """Return a byte mask of repeated ``passage_words``-word sequences, ignoring windows that start inside a word hash."""
    words = block.words(NOT_SPACE)
    encoded = _encode_words_as_hashes(block)
    doc_indices = block.text_at(words.starts)
    hash_offsets = (
        encoded.starts[doc_indices]
        + (np.arange(len(doc_indices)) - words.bounds[doc_indices]) * _WORD_HASH_BYTES
    )
    first_words = np.flatnonzero(
        _expand_window_states(passage_words * _WORD_HASH_BYTES, encoded, state_runs)[
            hash_offsets
        ]
        >= removed_from
    )
    deltas = np.zeros(len(block.data), np.int8)
    (
        deltas[words.starts[first_words]],
        deltas[words.ends[first_words + passage_words - 1]],
    ) = (1, -1)
    return np.cumsum(deltas, dtype=np.int32) > 0


def _expand_window_states(
    length: int, block: TextBlock, state_runs: pa.ListArray
) -> np.ndarray:
    """Return the state of the window starting at each byte offset, or ``UNIQUE`` where no window starts."""
    runs = state_runs.flatten()
    starts = (
        block.starts[state_runs.value_parent_indices().to_numpy()]
        + runs.field("start").to_numpy()
    )
    ends = starts + runs.field("windows").to_numpy()

    states = np.full(len(block.data), UNIQUE, np.uint8)
    for start, end in zip(
        block.starts.tolist(), np.maximum(block.ends - length + 1, 0).tolist()
    ):
        states[start:end] = LATER_COPY
    run_values = runs.field("state").to_numpy()
    order = np.lexsort([run_values, runs.field("depth").to_numpy()])
    for state, start, end in zip(
        run_values[order].tolist(), starts[order].tolist(), ends[order].tolist()
    ):
        states[start:end] = state
    return states
