"""Queries that run each operator on a data directory's ``documents`` table with production parameters.

Each query returns one row per document, usually with digests instead of full text. Documents with a null
id belong to no fold and are excluded from training. Queries that can be expressed in SQL are followed by
an equivalent DuckDB ``*_SQL`` constant, which the tests use as a reference implementation.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from riskflow.llm import quality_rules
from riskflow.llm.byte_pairs import BytePairCodec
from riskflow.llm.decontamination import find_contamination
from riskflow.llm.identifiers import IDENTIFIER_TYPES
from riskflow.llm.jaccard_join import link_near_duplicates
from riskflow.llm.language import LanguageModel
from riskflow.llm.line_dedup import remove_repeated_lines
from riskflow.llm.personal_data import sanitize
from riskflow.llm.quality_model import QualityModel
from riskflow.llm.suffix_dedup import remove_repeated_bytes
from riskflow.llm.toxicity import ToxicityModel
from riskflow.sources.tables import table_path

SCORE_CUTOFF = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def fit_toxicity(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity model on a data directory, holding out a quarter of the labels."""
    labels = _read_training_labels(spark, sf_dir, "toxic", _in_fold(2, of=4))
    return ToxicityModel.fit(read_corpus_table(spark, sf_dir), labels)


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every occurrence of each duplicated 400-byte substring, including the first.

    The last three columns describe the duplicate passages of over 50 words, which can be shorter than 400 bytes,
    and the text that remains after also removing them.
    """
    result = remove_repeated_bytes(
        read_corpus_table(spark, sf_dir),
        min_length=400,
        keep_first=False,
        passage_words=51,
    )
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_passage_bytes",
        _array_size("passage_spans").alias("n_passages"),
        sha2("kept_without_passages", 256).alias("without_passages_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    result = link_near_duplicates(
        read_corpus_table(spark, sf_dir), shingle_words=4, threshold=0.85
    )
    return result.select("doc_id", "n_shingles", "component_id", "n_links")


NGRAM_JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([words[n:n + 3] FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.doc_id, other FROM shared JOIN sizes AS a USING (doc_id) JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT links.doc_id, target FROM links JOIN reached ON reached.doc_id = other)
SELECT doc_id, size AS n_shingles, (SELECT min(target) FROM reached WHERE doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching benchmark items."""
    result = find_contamination(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_DECONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest([words[n + 1:n + width] FOR n IN range(len(words))]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM places JOIN windows USING (phrase))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(array_to_string(list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))), ',')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality using a model fitted with a fifth of the labels held out."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    model = QualityModel.fit(
        docs, _read_training_labels(spark, sf_dir, "quality", held_out)
    )
    return model.score(docs).select("doc_id", held_out, "score", _predicted_label())


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and its toxic spans as comma-separated ``start:end`` pairs."""
    scored = fit_toxicity(spark, sf_dir).score(read_corpus_table(spark, sf_dir))
    spans = _format_spans(col("toxic_spans"), "start", "end").alias("spans")
    return scored.select(
        "doc_id", _in_fold(2, of=4), "score", _predicted_label(), spans
    )


def quality_rule_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all standard rules."""
    docs = read_corpus_table(spark, sf_dir)
    rules = quality_rules.build_standard_rules(measured=True)
    steps = quality_rules.order_rules(
        quality_rules.with_quality_metrics(quality_rules.sample_documents(docs)), rules
    )
    result = quality_rules.apply_cascade(
        quality_rules.with_quality_metrics(docs), steps
    )
    base_failed = rules["too_short"] | rules["repeated_phrases"]
    return result.select(
        "doc_id",
        *quality_rules.QUALITY_METRICS,
        base_failed.alias("base_failed"),
        "kept",
    )


def pii_sanitisation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's identifiers by type, and list all spans to mask as comma-separated ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [kind.name for kind in IDENTIFIER_TYPES]
    fields = ("kind", "start", "end")
    return sanitize(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(filter_spans(*kinds), *fields), 256).alias("base_sha256"),
        _format_spans(col("spans"), *fields).alias("spans"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted with a quarter of the documents held out."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    return (
        LanguageModel.fit(docs.filter(~held_out))
        .predict(docs)
        .select("doc_id", held_out, "lang_pred", "score")
    )


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    encoded = BytePairCodec.from_file(VOCABULARY_FILE).encode(
        read_corpus_table(spark, sf_dir), round_trip=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and passages, and list their spans as comma-separated ``start:end`` pairs."""
    return remove_repeated_lines(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_removed_chars",
        "n_passage_words",
        _array_size("removed_spans").alias("n_spans"),
        _format_spans(col("removed_spans"), "start", "end").alias("spans"),
        "kept_text",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")


def _read_training_labels(
    spark: SparkSession, sf_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(column).alias("label"))
    )


def _predicted_label() -> Column:
    return (col("score") >= SCORE_CUTOFF).cast("int").alias("predicted")


def _array_size(array: Column | str) -> Column:
    return size(array).cast("bigint")


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
