"""Small test corpora. All text is synthetic: random syllables plus deliberate edge cases."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

from riskflow.literals import create_literal_df
from riskflow.sources.tables import table_path

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "rank",
    "fingerprint",
    "size",
    "node",
    "count",
    "start",
    "term",
    "row",
    "places",
    "digest_high",
    "a.b c",
)
# Synthetic insults.
TOXIC_WORDS = ("zorgle", "quüxbat", "frimp", "wazzik")


def words(
    rng: random.Random,
    count: int,
    syllables: str = "ka lo mi ne su ra té vo bi da ñu pe",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int, **options: str) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=count)
    return (
        "".join(
            word + sep for word, sep in zip(words(rng, count, **options), separators)
        ).rstrip(" ,.\n")
        + "."
    )


def generate_toxic_text(rng: random.Random) -> str:
    tokens = generate_prose(rng, 80).split(" ")
    for pos in rng.sample(range(0, 70, 5), 3):
        tokens.insert(pos, rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def generate_edge_case_documents(rng: random.Random) -> list[Document]:
    """Generate null, empty and blank texts, null, duplicate and extreme IDs, and a duplicate row."""
    duplicate_row = (9005, generate_prose(rng, 90))
    text_cases = [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\r\n"),
        (9003, None),
        (None, None),
        (9004, "\x00\N{SNOWMAN}𝒳"),
    ]
    id_cases = [
        (doc_id, generate_prose(rng, 90))
        for doc_id in (None, None, 9006, 9006, -(2**63), 2**62)
    ]
    return [*text_cases, duplicate_row, duplicate_row, *id_cases]


def documents(
    spark: SparkSession, rows: Iterable[Document], output_columns: Sequence[str] = ()
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal and output column names."""
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return docs_df.select(
        "*",
        *(lit("extra").alias(name) for name in (*COLLIDING_COLUMNS, *output_columns))
    )


def create_data_folder(
    spark: SparkSession, data_dir: Path, **tables: Sequence[Sequence]
) -> str:
    """Write the tables as Parquet, leaving omitted ones empty. Extra document columns collide with output names."""
    schemas = {
        "documents": "doc_id bigint, text string, n_chars bigint, lang string, score string, spans string, row string",
        "labels": "doc_id bigint, quality int, toxic int",
        "benchmark": "item_id bigint, text string",
    }
    for name, schema in schemas.items():
        create_literal_df(spark, tables.get(name, []), schema).coalesce(
            2
        ).write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def verify_and_collect_results(
    result_df: DataFrame, input_rows: Sequence[Document]
) -> list[Row]:
    """Assert that all input rows and extra columns are preserved, then return the results in rank order."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    results = result_df.withColumn(
        "tie_break", xxhash64(coalesce("text", lit("")))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(input_rows)
    assert all(row[name] == "extra" for row in results for name in COLLIDING_COLUMNS)
    return sorted(
        results, key=lambda row: (row.doc_id is None, row.doc_id, row.tie_break)
    )


def compute_duplicate_byte_masks(
    docs: Sequence[tuple[int | None, bytes]], ngram_size: int, keep_first: bool
) -> list[bytearray]:
    """Return a mask per document with 1 for bytes in a duplicate word n-gram. ``docs`` must be in rank order."""

    def extract_ngrams(raw: bytes) -> list[tuple[bytes, int, int]]:
        matches = list(re.finditer(rb"\S+", raw))
        spans = [
            (first.start(), last.end())
            for first, last in zip(matches, matches[ngram_size - 1 :])
        ]
        return [(b" ".join(raw[start:end].split()), start, end) for start, end in spans]

    ngram_counts, first_seen = Counter(), {}
    for doc_id, raw in docs:
        for ngram, start, _ in extract_ngrams(raw):
            ngram_counts[ngram] += 1
            first_seen.setdefault(ngram, (doc_id, raw, start))
    masks = [bytearray(len(raw)) for _, raw in docs]
    for (doc_id, raw), mask in zip(docs, masks):
        for ngram, start, end in extract_ngrams(raw):
            if (
                first_seen[ngram] != (doc_id, raw, start)
                if keep_first
                else ngram_counts[ngram] > 1
            ):
                mask[start:end] = b"\1" * (end - start)
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    boundaries = [
        pos
        for pos, (prev, curr) in enumerate(zip([False, *mask], [*mask, False]))
        if prev != curr
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
