"""Deterministic, size-limited sampling of labelled texts for classifiers trained in a single process."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from riskflow.llm.blocks import TextBlock, slice_into_blocks
from riskflow.llm.documents import text
from riskflow.llm.workspace import Workspace


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    """Sample up to ``max_rows`` untruncated texts, totalling at most ``max_bytes``, each with its ``label``.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null id, null label or empty text are excluded.
    Identical texts are deduplicated, keeping the highest label. Selection and ordering are hash-based,
    so neither depends on the physical layout of the tables.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = (
        valid_labels.filter(sample_key <= max_rows / max(valid_labels.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", text().alias("text"))
        .filter("text != ''")
        .join(broadcast(sampled_labels), "doc_id")
    )
    deduplicated = texts.groupBy(xxhash64("text").alias("order")).agg(
        F.min("text"), F.max("label")
    )

    with Workspace() as workspace:
        sample = workspace.store(
            deduplicated.toDF("order", "text", "label"), "labelled-sample"
        )
        selected_hashes, remaining_bytes = [], max_bytes
        for text_hash, num_bytes in sorted(
            sample.select("order", octet_length("text")).head(max_rows)
        ):
            if num_bytes <= remaining_bytes:
                selected_hashes.append(text_hash)
                remaining_bytes -= num_bytes
        selected_keys = docs.sparkSession.createDataFrame(
            pa.table({"order": pa.array(selected_hashes, pa.int64())})
        )
        sample_table = (
            sample.join(broadcast(selected_keys), "order").toArrow().sort_by("order")
        )
    return pa.record_batch(
        {name: sample_table[name].combine_chunks() for name in ("text", "label")}
    )


def iter_labelled_blocks(
    sample: pa.RecordBatch,
) -> Iterator[tuple[TextBlock, np.ndarray]]:
    """Yield text blocks from a sample with 0/1 labels, each with a boolean array that is True for label 1."""
    for block_slice in slice_into_blocks(sample["text"]):
        yield TextBlock(sample["text"][block_slice]), sample["label"][
            block_slice
        ].to_numpy() == 1
