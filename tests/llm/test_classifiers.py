"""Tests for the quality, toxicity and language classifiers on held-out text and edge cases."""

import random

import pytest
from pyspark.sql.functions import col, format_string, lit

from riskflow.literals import create_literal_df
from riskflow.llm.labelled import labelled_sample
from riskflow.llm.language import LanguageModel
from riskflow.llm.quality_model import QualityModel
from riskflow.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    TOXIC_WORDS,
    documents,
    generate_toxic_text,
    generate_edge_case_documents,
    generate_prose,
    verify_and_collect_results,
    words,
)

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su ra",
    "bb": "sch ung ber ka ö lo",
    "cc": "да не ко ми ра",
}


def fit_classifier(spark, model_cls, examples, rng):
    rows = [
        (doc_id, text) for doc_id, (text, _) in enumerate(examples)
    ] + generate_edge_case_documents(rng)
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)] + [
        (9000, 1),
        (9005, None),
        (None, 1),
    ]
    return model_cls.fit(
        documents(spark, rows, ["label"]),
        create_literal_df(spark, labels + labels[:3], LABELS_SCHEMA),
    )


def generate_low_quality_text(rng):
    tokens = words(rng, 40)
    return rng.choice(
        ["### ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * 50]
    )


def test_quality_score_reflects_length_of_low_quality_lines(spark):
    rng = random.Random(6)
    examples = [
        (
            (generate_prose(rng, 150), 1)
            if i % 4
            else (
                f"{generate_low_quality_text(rng)}\n{generate_low_quality_text(rng)}",
                0,
            )
        )
        for i in range(240)
    ]
    model = fit_classifier(spark, QualityModel, examples, rng)
    good_text, bad_line = generate_prose(rng, 80), "### ".join(words(rng, 50))
    texts = [
        *(generate_prose(rng, 100) for _ in range(19)),
        generate_prose(rng, 200_000),
        *(generate_low_quality_text(rng) for _ in range(20)),
    ]
    rows = [
        *enumerate([*texts, f"{good_text}\n{bad_line}\n\n{generate_prose(rng, 80)}"]),
        *generate_edge_case_documents(rng),
    ]
    results_by_id = {
        row.doc_id: row
        for row in verify_and_collect_results(
            model.score(documents(spark, rows, ["score"])), rows
        )
    }
    assert [results_by_id[doc_id].score > 0.5 for doc_id in range(40)] == [
        True
    ] * 20 + [False] * 20
    assert results_by_id[40].bad_lines == [
        (len(good_text) + 1, len(good_text) + 1 + len(bad_line))
    ]
    assert results_by_id[40].good_share == pytest.approx(
        1 - len(bad_line) / len(results_by_id[40].text), abs=0.1
    )
    assert [results_by_id[doc_id].score for doc_id in (9000, 9001, 9002)] == [0, 0, 0]


def test_toxicity_model_learns_toxic_words_from_document_labels(spark):
    rng = random.Random(7)
    examples = [
        (generate_prose(rng, 80), 0) if i % 6 else (generate_toxic_text(rng), 1)
        for i in range(360)
    ]
    model = fit_classifier(spark, ToxicityModel, examples, rng)
    long_text = generate_prose(rng, 100_000)
    texts = [
        *(generate_prose(rng, 80) for _ in range(19)),
        long_text,
        *(generate_toxic_text(rng) for _ in range(20)),
    ]
    rows = [
        *enumerate(
            [
                *texts,
                f"{long_text} {generate_toxic_text(rng)} {generate_toxic_text(rng)}",
            ]
        ),
        *generate_edge_case_documents(rng),
    ]
    results_by_id = {
        row.doc_id: row
        for row in verify_and_collect_results(
            model.score(documents(spark, rows, ["score"])), rows
        )
    }
    assert [results_by_id[doc_id].score >= 0.3 for doc_id in range(41)] == [
        False
    ] * 20 + [True] * 21
    tagged_phrases = [
        row.text[start:end]
        for row in results_by_id.values()
        for start, end in row.toxic_spans
    ]
    assert (
        set(" ".join(tagged_phrases).split()) == set(TOXIC_WORDS)
        and len(tagged_phrases) >= 60
    )
    assert [results_by_id[doc_id].score for doc_id in (9000, 9001, 9002)] == [0, 0, 0]


def test_clean_token_limit_can_be_set_or_disabled(spark):
    rng = random.Random(21)
    rows = [
        (n, generate_prose(rng, 80) if n % 10 else generate_toxic_text(rng))
        for n in range(100)
    ]
    docs_df = documents(spark, rows)
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") % 10 == 0).cast("int").alias("label")
    )
    models = [
        ToxicityModel.fit(docs_df, labels_df, clean_tokens=limit)
        for limit in (500, 10_000, None)
    ]
    low_limit_slots, high_limit_slots, no_limit_slots = (
        len(model.tagger.slots) for model in models
    )
    assert low_limit_slots < high_limit_slots == no_limit_slots
    with pytest.raises(ValueError, match="clean_tokens"):
        ToxicityModel.fit(docs_df, labels_df, clean_tokens=0)


def test_detects_toxicity_in_rare_language_from_two_positive_examples(spark):
    rng = random.Random(9)

    def generate_rare_language_text(n_insults):
        """Generate text with synthetic insults that share a stem and have random suffixes."""
        tokens = words(rng, 80, SYLLABLES["bb"]) + [
            f"grumpf{suffix}" for suffix in words(rng, n_insults, SYLLABLES["bb"])
        ]
        return " ".join(rng.sample(tokens, len(tokens)))

    examples = [
        (generate_prose(rng, 80), 0) if i % 6 else (generate_toxic_text(rng), 1)
        for i in range(240)
    ]
    examples += [(generate_rare_language_text(0), 0) for _ in range(30)] + [
        (generate_rare_language_text(6), 1) for _ in range(2)
    ]
    rows = [
        (doc_id, generate_rare_language_text(6 * (doc_id % 2))) for doc_id in range(20)
    ]
    results = verify_and_collect_results(
        fit_classifier(spark, ToxicityModel, examples, rng).score(
            documents(spark, rows)
        ),
        rows,
    )
    assert [row.score >= 0.3 for row in results] == [False, True] * 10


@pytest.mark.parametrize(("kind", "score"), [(QualityModel, 0.5), (ToxicityModel, 0.0)])
def test_classifier_handles_empty_training_set_and_empty_input(spark, kind, score):
    model = kind.fit(documents(spark, []), create_literal_df(spark, [], LABELS_SCHEMA))
    assert model.score(documents(spark, [])).collect() == []
    rows = [(1, "some words"), (2, None)]
    results = verify_and_collect_results(model.score(documents(spark, rows)), rows)
    assert [row.score for row in results] == pytest.approx([score, 0], abs=0.05)


def test_labelled_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs_df = spark.range(400).select(
        col("id").alias("doc_id"), format_string("%010d", "id").alias("text")
    )
    labels_df = docs_df.select("doc_id", lit(1).alias("label"))
    assert (
        30
        <= len(labelled_sample(docs_df, labels_df, max_rows=50, max_bytes=10_000))
        <= 50
    )
    sample = labelled_sample(docs_df, labels_df, max_rows=50, max_bytes=205)
    assert len(sample) == 20 and sample == labelled_sample(
        docs_df.repartition(5), labels_df, max_rows=50, max_bytes=205
    )


def test_language_model_identifies_languages(spark):
    rng = random.Random(8)
    training_rows = [
        (generate_prose(rng, 60, syllables=SYLLABLES[lang]), lang)
        for lang in ["aa"] * 40 + ["bb", "cc"] * 4
    ]
    model = LanguageModel.fit(
        create_literal_df(
            spark,
            [*training_rows, ("ka", None), (None, "aa")],
            "text string, lang string",
        )
    )
    languages = list(SYLLABLES) * 10
    texts = [
        generate_prose(rng, 12, syllables=SYLLABLES[lang]).title() for lang in languages
    ]
    rows = [
        *enumerate(
            [
                *texts,
                "12 + 3 — ½",
                generate_prose(rng, 200_000, syllables=SYLLABLES["bb"]),
            ]
        ),
        *generate_edge_case_documents(rng),
    ]
    results_by_id = {
        row.doc_id: row
        for row in verify_and_collect_results(
            model.predict(documents(spark, rows, ["score", "lang"])), rows
        )
    }
    assert [results_by_id[doc_id].lang_pred for doc_id in range(32)] == [
        *languages,
        "und",
        "bb",
    ]
    assert all(0.9 < results_by_id[doc_id].score <= 1 for doc_id in range(30))
    assert [
        (results_by_id[doc_id].lang_pred, results_by_id[doc_id].score)
        for doc_id in (9000, 9001, 9002)
    ] == [("und", 0)] * 3
    assert results_by_id[9004].lang_pred in SYLLABLES


def test_language_model_handles_empty_training_set(spark):
    model = LanguageModel.fit(documents(spark, [], ["lang"]))
    assert model.predict(documents(spark, [])).collect() == []
    assert model.predict(documents(spark, [(1, "words")])).first().lang_pred == "und"
