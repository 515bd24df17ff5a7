"""End-to-end pipeline tests on a corpus seeded with one test case per stage."""

import random

import corpus_pipeline
from tests.llm.corpora import (
    create_data_folder,
    generate_toxic_text,
    generate_edge_case_documents,
    generate_prose,
)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(14)
    texts = [
        generate_toxic_text(rng) if doc_id % 6 == 5 else generate_prose(rng, 80)
        for doc_id in range(300)
    ]
    labels = [(doc_id, None, int(doc_id % 6 == 5)) for doc_id in range(300)]
    benchmark_text = generate_prose(rng, 25)
    # The name and the email address are synthetic.
    stage_cases = [
        texts[0],
        f"{texts[1]} more",
        generate_toxic_text(rng),
        f"{generate_prose(rng, 50)} {benchmark_text}",
        "Xantrop: jo@example.org",
    ]
    edge_case_rows = generate_edge_case_documents(rng)
    rows = [
        (*row, len(row[1] or ""), None, "a", "b", "c")
        for row in (*enumerate(texts + stage_cases), *edge_case_rows)
    ]
    data_dir = create_data_folder(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    results = corpus_pipeline.run(spark, data_dir).collect()
    clean_rows = {
        (doc_id, text) for doc_id, text in enumerate(texts) if doc_id % 6 != 5
    }
    assert {row[:2] for row in results} == clean_rows | set(edge_case_rows) | {
        (304, "[REDACTED]: [EMAIL]")
    }
    assert len(results) == len({row[:2] for row in results})
    for row in results:
        assert row[2:7] == (len(row.text or ""), None, "a", "b", "c")
        assert row.round_trips and (row.n_tokens > 0) == bool(row.text)


def test_handles_empty_input_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, create_data_folder(spark, tmp_path)).collect() == []
    )
