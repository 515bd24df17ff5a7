"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskflow.llm.arrays import to_struct_array, counts_to_offsets, row_sums
from riskflow.llm.blocks import (
    TextBlock,
    slice_into_blocks,
    map_batches,
    make_block_udf,
)
from riskflow.llm.documents import text, with_struct_fields
from riskflow.llm.workspace import Workspace

UNDETERMINED = "und"
# These two limits cap the broadcast matrix at 128 MB.
MAX_LANGUAGES, _BUCKET_BITS = 256, 17

_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier. ``log_likelihoods`` has one row per language and one column per n-gram bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit on all rows with a non-null ``lang``. Each task pre-aggregates n-gram counts by language and bucket."""
        labelled = docs.filter(col("lang").isNotNull()).select(
            col("lang").cast("string"), text().alias("text")
        )
        partial_counts = map_batches(
            labelled, _count_ngrams, "lang string, bucket int, count bigint"
        )
        with Workspace() as workspace:
            totals = workspace.store(
                partial_counts.groupBy("lang", "bucket").agg(
                    F.sum("count").alias("count")
                ),
                "n-grams",
            )
            languages = sorted(
                row.lang
                for row in totals.filter(col("bucket") == _NUM_BUCKETS).head(
                    MAX_LANGUAGES + 1
                )
            )
            if len(languages) > MAX_LANGUAGES:
                raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
            totals_table = totals.toArrow()

        counts = np.zeros((len(languages), _NUM_BUCKETS + 1))
        language_indices = pc.index_in(
            totals_table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[language_indices, totals_table["bucket"].to_numpy()] = totals_table[
            "count"
        ].to_numpy()
        doc_counts = counts[:, -1]
        ngram_counts = counts[:, :-1]
        # Smooth towards the pooled distribution so that high- and low-resource languages are treated equally.
        pooled = (ngram_counts.sum(axis=0) + 1) / (ngram_counts.sum() + _NUM_BUCKETS)
        frequencies = ngram_counts / np.maximum(
            ngram_counts.sum(axis=1, keepdims=True), 1
        )
        likelihoods = (1 - _SMOOTHING) * frequencies + _SMOOTHING * pooled
        return cls(
            languages,
            np.log(doc_counts / doc_counts.sum()),
            np.log(likelihoods).astype(np.float32),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability, ``score``. Ties go to the first language by name.

        Texts that are null or contain no letters get ``UNDETERMINED`` and a score of 0, as do all texts if
        the model has no languages.
        """
        matrix = docs.sparkSession.sparkContext.broadcast(self.log_likelihoods)
        predict = partial(_predict, self.languages, self.log_priors, matrix)
        return with_struct_fields(
            docs, make_block_udf(predict, "lang_pred string, score double")(text())
        )


def _hash_ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash the texts into a sparse count matrix, returned as each n-gram's bucket and per-text row offsets.

    N-grams are limited to one lowercased word and its surrounding separators. Any ASCII non-letter is a separator.
    """
    texts = [f"{doc_text.lower()} " for doc_text in block.strings()]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    is_letter = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    keep_mask = is_letter | np.roll(is_letter, 1)
    offsets = counts_to_offsets(
        row_sums(
            keep_mask,
            counts_to_offsets([len(doc_text) for doc_text in texts]),
            np.int64,
        )
    )
    code_points = (code_points * is_letter)[keep_mask]
    is_letter = is_letter[keep_mask]

    buckets = np.empty((len(code_points), _MAX_NGRAM_LENGTH), np.intp)
    hashes = np.zeros(len(code_points), np.uint32)
    for length in range(_MAX_NGRAM_LENGTH):
        prefix_hashes = np.roll(hashes * is_letter, 1)
        hashes = (
            (prefix_hashes ^ prefix_hashes >> 15)
            + code_points
            + np.uint32(length + 1 << 24)
        ) * np.uint32(0x9E3779B1)
        buckets[:, length] = hashes >> 32 - _BUCKET_BITS
    return buckets.ravel(), offsets * _MAX_NGRAM_LENGTH


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Mapping]:
    """Count a partition's n-grams by language and bucket. An extra final bucket holds the document count."""
    counts = defaultdict(partial(np.zeros, _NUM_BUCKETS + 1, np.int64))
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for language_index, language in enumerate(languages.dictionary.to_pylist()):
            texts = batch["text"].filter(languages.indices.to_numpy() == language_index)
            counts[language][-1] += len(texts)
            for block_slice in slice_into_blocks(texts):
                counts[language][:-1] += np.bincount(
                    _hash_ngrams(TextBlock(texts[block_slice]))[0],
                    minlength=_NUM_BUCKETS,
                )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "count": bucket_counts[buckets],
        }


def _predict(
    languages: list[str], log_priors: np.ndarray, matrix: Broadcast, block: TextBlock
) -> pa.Array:
    predicted_indices = np.full(len(block), len(languages))
    scores = np.zeros(len(block))
    if languages:
        buckets, offsets = _hash_ngrams(block)
        log_joint = (
            np.column_stack(
                [row_sums(row.take(buckets), offsets) for row in matrix.value]
            )
            + log_priors
        )
        has_letters = np.array(
            [any(map(str.isalpha, doc_text)) for doc_text in block.strings()]
        )
        predicted_indices[has_letters] = log_joint.argmax(axis=1)[has_letters]
        scores[has_letters] = (
            1
            / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                has_letters
            ]
        )
    return to_struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(predicted_indices),
        score=scores,
    )
