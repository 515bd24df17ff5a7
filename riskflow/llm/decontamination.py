"""Detect benchmark contamination in a training corpus using phrase search over a positional index."""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from riskflow.llm.arrays import to_list_array, to_struct_array, concat_ranges
from riskflow.llm.blocks import TextBlock, map_batches
from riskflow.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    text,
    join_findings,
    exclude_documents,
)
from riskflow.llm.positional_index import Segment, extract_terms, write_index
from riskflow.llm.workspace import Workspace, keep
from riskflow.storage.scratch import temporary_folder

_POSITION_BITS = 32


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index the documents, search for the benchmark items, and add the columns from :func:`search_index`.

    A null or empty text has no words and no matches.
    """
    return join_findings(
        docs,
        _index_and_search(docs, items, window, slop),
        lambda finding: finding.dropFields(*KEY_COLUMNS),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that match any window of a benchmark item, leaving the remaining rows unchanged."""
    contaminated = _index_and_search(docs, items, window, slop).filter("n_hit > 0")
    return exclude_documents(
        docs, keep(contaminated.select(*KEY_COLUMNS), "contaminated")
    )


def search_index(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    item_bytes: int = 4 << 20,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words from a benchmark item (``item_id``, ``text``).

    An item shorter than ``window`` forms a single window; an item with no words forms none. ``slop`` lets each
    word appear up to that many positions later than in the phrase. Items are broadcast in blocks of about
    ``item_bytes``, with one index scan per block, so benchmarks of any size are supported.

    Returns, per document key: ``n_words``; ``matches``, each item's maximal matched spans as word offsets;
    ``n_hit``, the number of words covered by any span; and the distinct ``item_ids``. Items with a null id
    are matched but omitted from ``item_ids``, and duplicate items count once.
    """
    if window < 1 or slop < 0:
        raise ValueError("the window must be positive and the slop not negative")
    sc = index.sparkSession.sparkContext
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"{KEY_SCHEMA}, n_words bigint, matches array<struct<start: bigint, end: bigint, item_id: {id_type}>>"
    items = items.select("item_id", text().alias("text")).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1) / item_bytes
    )

    with Workspace() as workspace:
        block_results = []
        for block_id in range(num_blocks):
            block = items.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            ).toArrow()
            windows = sc.broadcast(_build_item_windows(block, window))
            block_results.append(
                workspace.store(
                    map_batches(
                        index, partial(_search_segments, windows, slop), schema
                    ).distinct(),
                    "matches",
                )
            )
            windows.destroy()
        matches = sort_array(flatten(collect_list("matches")))
        merged = (
            reduce(DataFrame.union, block_results)
            .groupBy(*KEY_COLUMNS, "n_words")
            .agg(matches.alias("matches"))
        )
        item_ids = sort_array(array_compact(array_distinct("matches.item_id")))
        return keep(
            merged.withColumns(
                {
                    "n_hit": _count_covered_positions(col("matches")),
                    "item_ids": item_ids,
                }
            ),
            "contamination",
        )


def _index_and_search(
    docs: DataFrame, items: DataFrame, window: int, slop: int
) -> DataFrame:
    with temporary_folder(docs.sparkSession, "index") as index_dir:
        return search_index(write_index(docs, index_dir), items, window, slop)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start offset."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        covered = acc["covered"] + max_end - greatest(acc["reach"], span["start"])
        return struct(covered.alias("covered"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    return aggregate(
        spans, struct(zero.alias("covered"), zero.alias("reach")), add_span
    )["covered"]


def _build_item_windows(
    items: pa.Table, window: int
) -> tuple[pa.Array, pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the item ids, the vocabulary, and each window's term ids and item index, grouped by window length."""
    terms, term_ids, offsets = extract_terms(TextBlock(items["text"].combine_chunks()))
    word_counts = np.diff(offsets)
    windows_by_length = []
    for length in np.unique(word_counts[word_counts > 0].clip(max=window)):
        item_indices = np.flatnonzero(word_counts.clip(max=window) == length)
        window_counts = word_counts[item_indices] - length + 1
        phrases = term_ids[
            concat_ranges(offsets[item_indices], window_counts)[:, None]
            + np.arange(length)
        ]
        windows_by_length.append((phrases, np.repeat(item_indices, window_counts)))
    return items["item_id"].combine_chunks(), terms, windows_by_length


def _search_segments(
    windows: Broadcast, slop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Mapping]:
    item_ids, terms, windows_by_length = windows.value
    for segment in (
        Segment(batch, row) for batch in batches for row in range(len(batch))
    ):
        term_ids = segment.term_numbers(terms)
        spans = np.empty((2, 0), np.int64)
        for phrases, item_indices in windows_by_length:
            for hits in segment.find(term_ids[phrases], slop):
                packed_spans = item_indices[hits.phrases] << _POSITION_BITS | np.stack(
                    [hits.firsts, hits.lasts]
                )
                spans = _merge_overlapping_spans(np.hstack([spans, packed_spans]))

        spans = spans[:, np.argsort(spans[0] % 2**_POSITION_BITS)]
        (item_indices, _), (starts, ends) = np.divmod(spans, 2**_POSITION_BITS)
        doc_offsets = segment.bounds[segment.document_at(starts)]
        matches = to_struct_array(
            start=starts - doc_offsets,
            end=ends + 1 - doc_offsets,
            item_id=item_ids.take(item_indices),
        )
        doc_columns = {
            name: segment.documents.field(name) for name in (*KEY_COLUMNS, "n_words")
        }
        yield doc_columns | {
            "matches": to_list_array(matches, np.searchsorted(starts, segment.bounds))
        }


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans, given as a row of start positions and a row of inclusive end positions."""
    starts, ends = np.sort(spans, axis=1)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return np.stack([starts[is_new_span], ends[np.roll(is_new_span, -1)]])
