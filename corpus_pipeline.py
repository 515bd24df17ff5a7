"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet on the cluster's shared
storage, so losing an executor never recomputes more than one stage. Every stage except the last preserves
its input columns, regardless of their names. Null and empty texts pass through all stages, and an empty
input produces an empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from riskflow.llm.byte_pairs import BytePairCodec
from riskflow.llm.decontamination import drop_contaminated
from riskflow.llm.documents import text
from riskflow.llm.jaccard_join import drop_near_duplicates
from riskflow.llm.personal_data import sanitize
from riskflow.llm.queries import (
    SCORE_CUTOFF,
    VOCABULARY_FILE,
    fit_toxicity,
    read_corpus_table,
)
from riskflow.llm.workspace import Workspace, keep


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return docs.filter(
        fit_toxicity(spark, sf_dir).judge(text())["score"] < SCORE_CUTOFF
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity (5-word shingles, threshold 0.8), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that reveal it, keeping all rows and updating ``n_chars`` where the text changes."""
    sanitized_df = sanitize(docs.select("doc_id", "text", struct("*").alias("row")))
    row = col("row").withField("text", col("sanitized_text"))
    if "n_chars" in docs.columns:
        length = when(size("spans") > 0, F.length("sanitized_text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return sanitized_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``round_trips`` (whether the ids decode back to the original text)."""
    encoded_df = BytePairCodec.from_file(VOCABULARY_FILE).encode(docs, round_trip=True)
    return encoded_df.withColumn(
        "round_trips", col("decoded") == text().cast("binary")
    ).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii_sanitisation", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with Workspace() as workspace:
        for name, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
        return keep(last_stage(spark, docs, sf_dir), last_name)
