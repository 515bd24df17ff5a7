"""Tests for the Jaccard join, signature trees and connected components, checked against all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskflow.literals import create_literal_df
from riskflow.llm.arrays import counts_to_offsets
from riskflow.llm.components import find_connected_components
from riskflow.llm.jaccard_join import link_near_duplicates
from riskflow.llm.signature_tree import SignatureTree, build_bitmaps, find_similar_pairs
from riskflow.llm.workspace import Workspace
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    generate_edge_case_documents,
    generate_prose,
    verify_and_collect_results,
    words,
)
from tests.traffic import track_row_metrics


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[pos : pos + size])
        for pos in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def compare_all_pairs(shingle_sets, threshold):
    """Return each set's connected component root (lowest index) and link count."""
    roots, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j in combinations(range(len(shingle_sets)), 2):
        if is_similar(shingle_sets[i], shingle_sets[j], threshold):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots, link_counts


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["one", "two"])
    return tokens


@pytest.mark.parametrize(
    ("size", "threshold", "tile_texts"), [(4, "0.85", 6), (5, "0.8", 256)]
)
def test_components_and_link_counts_match_brute_force(
    spark, size, threshold, tile_texts
):
    rng = random.Random(size)
    cluster_tokens = words(rng, 120)
    edit_chain = [words(rng, 70)]
    boilerplate = generate_prose(rng, 60)
    for _ in range(14):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    numeric_tokens = [str(i) for i in range(19 + size)]
    texts = [
        " ".join(tokens)
        for tokens in (
            *edit_chain,
            *(
                apply_random_edits(rng, cluster_tokens, rng.randrange(4))
                for _ in range(40)
            ),
        )
    ]
    texts += [
        " ".join(numeric_tokens[: len(numeric_tokens) - n_dropped])
        for n_dropped in (0, 3 if size == 4 else 4, 8)
    ]
    texts += [
        f"{boilerplate} {generate_prose(rng, rng.randrange(1, 30))}" for _ in range(20)
    ]
    texts += [
        "Ab",
        "aB\n",
        "ab ab",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
        *[generate_prose(rng, 30_000)] * 2,
    ]
    texts.append(f"{texts[-1]} more")
    rows = [
        *enumerate(rng.sample(texts, len(texts))),
        *generate_edge_case_documents(rng),
    ]

    result_df = link_near_duplicates(
        documents(spark, rows, ["n_links"]), size, float(threshold), tile_texts
    )
    results = verify_and_collect_results(result_df, rows)
    shingle_sets = [shingles(row.text, size) for row in results]
    roots, link_counts = compare_all_pairs(shingle_sets, Fraction(threshold))
    for row, shingle_set, n_links, root_row in zip(
        results, shingle_sets, link_counts, (results[root] for root in roots)
    ):
        is_first = (row.doc_id, row.text) == (root_row.doc_id, root_row.text)
        assert (row.n_shingles, row.n_links, row.component_id, row.is_first) == (
            len(shingle_set),
            n_links,
            root_row.doc_id,
            is_first,
        )


def test_preserves_links_between_clusters_and_to_unclustered_documents(spark):
    rng = random.Random(3)
    # Windows of 100 distinct words are similar if they start at most 11 apart, so adjacent clusters are linked.
    vocabulary = [f"w{i}" for i in range(400)]
    starts = [start for start in (*range(0, 121, 10), 135) for _ in range(20)] + [
        145,
        155,
        170,
    ]
    texts = [
        " ".join([*vocabulary[start : start + 100], f"own{i}"])
        for i, start in enumerate(starts)
    ]
    base_tokens = words(rng, 100)
    texts += [
        " ".join(apply_random_edits(rng, base_tokens, rng.randrange(35)))
        for _ in range(80)
    ]
    rows = [
        *enumerate(rng.sample(texts, len(texts))),
        *generate_edge_case_documents(rng),
    ]

    result_df = link_near_duplicates(
        documents(spark, rows), 1, 0.8, tile_texts=4, count_links=False
    )
    results = verify_and_collect_results(result_df, rows)
    roots, _ = compare_all_pairs(
        [shingles(row.text, 1) for row in results], Fraction("0.8")
    )
    assert [row.component_id for row in results] == [
        results[root].doc_id for root in roots
    ]
    assert "n_links" not in result_df.columns


def test_rows_written_scale_linearly_with_cluster_size(spark):
    shared_text = generate_prose(random.Random(2), 40)
    rows_written = []
    for cluster_size in (100, 400):
        docs_df = documents(
            spark,
            [(doc_id, f"{shared_text} {doc_id}") for doc_id in range(cluster_size)],
        )
        with track_row_metrics(spark) as metrics:
            results = link_near_duplicates(
                docs_df, tile_texts=4, count_links=False
            ).collect()
        assert {row.component_id for row in results} == {0}
        rows_written.append(metrics["written"])
    assert rows_written[1] < 4.5 * rows_written[0]


def test_handles_empty_input(spark):
    assert link_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(12))
def test_tree_traversal_matches_brute_force(seed):
    rng = random.Random(seed)
    threshold = Fraction(3, 5)
    token_sets = [
        set(rng.sample(range(start, start + 12), rng.randint(5, 11)))
        for start in rng.choices(range(90), k=70)
    ]
    sizes = np.array([len(token_set) for token_set in token_sets])
    bitmaps = build_bitmaps(
        np.array([token for token_set in token_sets for token in token_set]),
        counts_to_offsets(sizes),
    )
    expected = [
        (a, b)
        for a, b in combinations(range(70), 2)
        if is_similar(token_sets[a], token_sets[b], threshold)
    ]

    def find_sorted_pairs(tree_a, tree_b):
        return sorted(
            tuple(sorted(pair))
            for pair in zip(*find_similar_pairs(tree_a, tree_b, threshold))
        )

    split_index = 1 + 6 * seed
    full_tree, left_tree, right_tree = (
        SignatureTree(np.arange(*span), bitmaps, sizes)
        for span in ((0, 70), (0, split_index), (split_index, 70))
    )
    assert find_sorted_pairs(full_tree, full_tree) == expected
    assert find_sorted_pairs(left_tree, right_tree) == [
        (a, b) for a, b in expected if a < split_index <= b
    ]


def test_long_path_forms_single_component(spark):
    path = random.Random(0).sample(range(24), 24)
    edges_df = create_literal_df(
        spark, [*zip(path, path[1:]), (50, 51), (52, 52)], "a int, b int"
    )
    with Workspace() as workspace:
        assert_rows(
            find_connected_components(edges_df, workspace),
            [*((node, 0) for node in range(1, 24)), (51, 50)],
        )
