"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

1. Deduplicate identical texts.
2. Prune texts with too many corpus-unique shingles to reach the threshold. Counting a fixed fraction of the
   hash range across the corpus prunes most texts; the remaining texts have all their shingles counted.
3. Partition texts with the same grouping key (``home``) into bounded-size *tiles*, one signature tree each.
4. Apply prefix filtering: similar texts share one of their rarest shingles, so only compare tiles that do.
5. Emit a spanning forest and link counts per comparison, rather than all pairs, and compute the connected
   components from the forests.

When link counts are not needed, texts in a skewed group that connect to its most central text within their
own tile form a cluster (``family``). Tiles in the same cluster are never compared with each other.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from riskflow.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    distinct_per_row,
    concat_ranges,
    row_sums,
)
from riskflow.llm.blocks import (
    NOT_SPACE,
    TextBlock,
    hash_spans,
    map_batches,
    mix64,
    make_block_udf,
)
from riskflow.llm.components import find_connected_components
from riskflow.llm.documents import (
    NULL_ID_RANK,
    key,
    alias_columns,
    text,
    with_struct_fields,
    join_findings,
    exclude_documents,
)
from riskflow.llm.signature_tree import SignatureTree, build_bitmaps, find_similar_pairs
from riskflow.llm.workspace import Workspace, keep

# Fraction of the hash range sampled in the first pass, as a multiple of the fraction of shingles a similar text may lack.
_PROBE_MARGIN = Fraction(5, 3)
_SHINGLES_PER_TILE = 500_000
# Up to this many tiles, comparing all tile pairs is cheaper than clustering the group first.
_TILE_COUNT_THRESHOLD = 4
_NODE_TYPE = "struct<rank: bigint, text_no: bigint>"


def link_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_texts: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle; a null, empty or blank text has no shingles and is never linked. ``tile_texts``
    sets the average number of texts per tree and does not affect the result.

    Adds ``n_shingles``, ``n_links`` (the number of other directly linked rows, including identical texts and
    duplicate rows), ``component_id`` (the smallest id in the connected component; null only if all its ids are
    null) and ``is_first`` (true for the earliest document in each component and duplicates of that row).

    With ``count_links=False``, ``n_links`` is omitted. The components are the same, but the cost is linear
    rather than quadratic in the number of near-duplicates of a text.
    """
    if shingle_words < 1 or tile_texts < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words and tile_texts must be positive, and the threshold in (0, 1]"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    rank = key()["rank"]
    digest = {"digest_high": xxhash64(text()), "digest_low": xxhash64(lit(1), text())}

    with Workspace() as workspace:
        hashed_docs = docs.select(
            *alias_columns(digest), rank.alias("rank"), text().alias("text")
        )
        texts = workspace.store(
            _deduplicate_texts(hashed_docs, list(digest), shingle_words, similarity),
            "texts",
        )
        shingle_sets = workspace.store(
            _build_candidate_sets(texts, shingle_words, similarity, workspace),
            "shingle-sets",
        )
        members = _assign_tiles(
            _sort_shingles_by_frequency(texts, shingle_sets, similarity, workspace),
            tile_texts,
            workspace,
        )
        if not count_links:
            members = _cluster_skewed_groups(members, similarity, tile_texts, workspace)
        link_tiles = partial(_link_tile_pairs, similarity)
        schema = f"node {_NODE_TYPE}, root {_NODE_TYPE}, links bigint"
        forests = workspace.store(
            map_batches(_build_tile_pairs(members, workspace), link_tiles, schema),
            "forests",
        )

        cluster_edges = members.filter("family IS NOT NULL").select("node", "family")
        roots = find_connected_components(
            forests.select("node", "root").union(cluster_edges), workspace
        )
        link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
        components = texts.select(*digest, "size", "copies", _node_struct()).join(
            roots, "node", "left"
        )
        components = keep(
            components.join(link_counts, "node", "left"), "similarity-classes"
        )

    def build_result(finding: Column) -> Column:
        is_empty = finding["size"] == 0
        root = coalesce(finding["root"], finding["node"])
        fields = struct(
            finding["size"].alias("n_shingles"),
            when(is_empty, 0)
            .otherwise(finding["copies"] - 1 + coalesce(finding["links"], lit(0)))
            .alias("n_links"),
            nullif(
                when(is_empty, rank).otherwise(root["rank"]), lit(NULL_ID_RANK)
            ).alias("component_id"),
            (is_empty | (finding["root"].isNull() & (rank == root["rank"]))).alias(
                "is_first"
            ),
        )
        return fields if count_links else fields.dropFields("n_links")

    return join_findings(docs, components, build_result, on=digest)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the earliest row of each :func:`link_near_duplicates` component, with its columns unchanged."""
    keyed_docs = docs.select("doc_id", "text", *alias_columns(key()))
    linked = link_near_duplicates(
        keyed_docs, shingle_words, threshold, count_links=False
    )
    return exclude_documents(
        docs, linked.filter(~col("is_first")).select(*key()).distinct(), distinct=True
    )


def _deduplicate_texts(
    docs: DataFrame, digest_cols: list[str], shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return one row per distinct text with an id, its minimum ``rank``, shingle set ``size`` and sampled shingles."""
    grouped = docs.groupBy(*digest_cols).agg(
        F.min("rank").alias("rank"),
        count("*").alias("copies"),
        F.first("text").alias("text"),
    )
    numbered = grouped.withColumn("text_no", monotonically_increasing_id())
    highest = int(min(1, (1 - similarity) * _PROBE_MARGIN) * (2**64 - 1))
    return with_struct_fields(numbered, _sample_shingles(highest, shingle_words))


def _node_struct() -> Column:
    """Build a text's node in the similarity graph. Nodes sort by their earliest document."""
    return struct("rank", "text_no").alias("node")


def _member_struct(*extra_cols: str) -> Column:
    """Build a struct of the per-text fields needed to compare tiles."""
    return struct("node", "copies", "size", "shingles", *extra_cols)


def _sample_shingles(highest: int, shingle_words: int) -> Column:
    return make_block_udf(
        partial(_compute_shingle_sets, shingle_words, highest),
        "size bigint, shingles array<bigint>",
    )("text")


def _min_overlap(similarity: Fraction) -> Column:
    """Return the minimum number of shingles a text must share with another to reach the similarity threshold."""
    return expr(
        f"(size * {similarity.numerator} + {similarity.denominator - 1}) div {similarity.denominator}"
    )


def _explode_shingles(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.select("text_no", explode("shingles").alias("shingle"))


def _count_shingle_frequencies(shingle_sets: DataFrame) -> DataFrame:
    return (
        _explode_shingles(shingle_sets)
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("text_no").alias("origin"))
    )


def _build_candidate_sets(
    texts: DataFrame, shingle_words: int, similarity: Fraction, workspace: Workspace
) -> DataFrame:
    """Prune texts using their sampled shingles, then compute full shingle sets for the remaining candidates."""
    unique_penalties = (
        _count_shingle_frequencies(texts)
        .filter("holders = 1")
        .select(col("origin").alias("text_no"), lit(-1).alias("spare"))
    )
    mismatch_budgets = texts.filter("size > 0").select(
        "text_no", col("size") - _min_overlap(similarity)
    )
    within_budget = (
        unique_penalties.union(mismatch_budgets)
        .groupBy("text_no")
        .agg(F.sum("spare").alias("spare"))
        .filter("spare >= 0")
    )
    candidates = texts.join(
        workspace.store(within_budget.select("text_no"), "possible"),
        "text_no",
        "left_semi",
    )
    return with_struct_fields(
        candidates.select("text_no", "text"), _sample_shingles(2**64 - 1, shingle_words)
    ).drop("text")


def _sort_shingles_by_frequency(
    texts: DataFrame,
    shingle_sets: DataFrame,
    similarity: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Sort each text's shared shingles by ascending frequency; similar texts share one of the first ``prefix``.

    The grouping key ``home`` is the median ``origin`` (lowest containing ``text_no``) of these shingles: for
    near-duplicates, the text most of them came from. Among near-duplicates, ``centrality`` increases with the
    cosine similarity between a text's shingle set and the group mean. ``family`` is initialized to null.
    """
    shared_shingles = workspace.store(
        _count_shingle_frequencies(shingle_sets).filter("holders > 1"),
        "shared-shingles",
    )
    sorted_shingles = sort_array(collect_list(struct("holders", "shingle", "origin")))
    text_shingles = _explode_shingles(shingle_sets).join(shared_shingles, "shingle")
    sorted_sets = (
        text_shingles.repartition("text_no")
        .groupBy("text_no")
        .agg(sorted_shingles.alias("all"))
    )
    enriched_texts = texts.select("text_no", "rank", "copies", "size").join(
        sorted_sets, "text_no"
    )
    total_frequency = aggregate(
        "all.holders", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    candidates = enriched_texts.select(
        _node_struct(),
        "copies",
        "size",
        col("all.shingle").alias("shingles"),
        (size("all") - _min_overlap(similarity) + 1).cast("int").alias("prefix"),
        get(sort_array("all.origin"), (size("all") / 2).cast("int")).alias("home"),
        (total_frequency / sqrt("size")).alias("centrality"),
        lit(None).cast(_NODE_TYPE).alias("family"),
    )
    return workspace.store(candidates.filter("prefix > 0"), "candidates")


def _assign_tiles(
    candidates: DataFrame, tile_texts: int, workspace: Workspace
) -> DataFrame:
    """Assign each text a ``tile``, splitting each ``home`` group according to its text and shingle counts."""
    tiles_needed = greatest(count("*") / tile_texts, F.sum("size") / _SHINGLES_PER_TILE)
    large_groups = workspace.store(
        candidates.groupBy("home")
        .agg(ceil(tiles_needed).alias("tiles"))
        .filter("tiles > 1"),
        "large-homes",
    )
    tile_id = xxhash64("home", pmod(xxhash64("node"), col("tiles")))
    return workspace.store(
        candidates.join(large_groups, "home", "left").withColumn("tile", tile_id),
        "tile-members",
    )


def _cluster_skewed_groups(
    members: DataFrame, similarity: Fraction, tile_texts: int, workspace: Workspace
) -> DataFrame:
    """Set ``family`` to a skewed group's centre for the texts connected to it, and move them to separate tiles."""
    is_skewed = coalesce("tiles", lit(1)) > _TILE_COUNT_THRESHOLD
    skewed = members.filter(is_skewed)
    if skewed.isEmpty():
        return members
    centres = workspace.store(
        skewed.groupBy("home").agg(
            max_by(_member_struct(), "centrality").alias("centre")
        ),
        "centres",
    )
    tiles = (
        skewed.groupBy("home", "tile")
        .agg(collect_list(_member_struct()).alias("texts"))
        .join(centres, "home")
    )
    other_members = F.filter(
        "texts", lambda member: member["node"] != col("centre.node")
    )
    tiles_with_centre = tiles.select(
        concat(array("centre"), other_members).alias("texts")
    )
    connected = map_batches(
        tiles_with_centre,
        partial(_find_connected_to_centre, similarity),
        f"node {_NODE_TYPE}, family {_NODE_TYPE}",
    )
    clusters = workspace.store(
        connected.union(centres.select("centre.node", "centre.node")), "families"
    )

    clustered = skewed.drop("family", "tile", "tiles").join(clusters, "node", "left")
    regrouped = clustered.withColumn(
        "home", coalesce(-1 - col("family.text_no"), "home")
    )
    return members.filter(~is_skewed).unionByName(
        _assign_tiles(regrouped, tile_texts, workspace)
    )


def _find_candidate_tile_pairs(prefixes: DataFrame) -> DataFrame:
    """Return the tile pairs that share each prefix shingle, without generating pairs within the same cluster."""
    other_prefixes = prefixes.toDF("other", "other_family", "shingle", "other_slots")
    unclustered_pairs = (
        prefixes.filter("family IS NULL")
        .join(other_prefixes, "shingle")
        .filter("other_family IS NOT NULL OR tile < other")
    )
    cluster_shingles = (
        other_prefixes.filter("other_family IS NOT NULL")
        .select("other_family", "shingle")
        .distinct()
    )
    cross_cluster = prefixes.join(cluster_shingles, "shingle").filter(
        "family < other_family"
    )
    return unclustered_pairs.unionByName(
        cross_cluster.join(other_prefixes, ["other_family", "shingle"])
    )


def _build_tile_pairs(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each tile's texts as ``first``, alone and paired with each tile sharing a prefix shingle as ``second``.

    A tile's texts are hashed into 64 slots, and each pair includes only the slots with a shared prefix shingle.
    """
    slotted = members.withColumn(
        "slot", expr("shiftleft(1L, CAST(pmod(xxhash64(node.text_no), 64) AS int))")
    )
    exploded = slotted.withColumn(
        "shingle", explode(F.slice("shingles", 1, col("prefix")))
    )
    prefixes = exploded.groupBy(
        "tile", col("family.text_no").alias("family"), "shingle"
    )
    candidate_pairs = _find_candidate_tile_pairs(
        workspace.store(prefixes.agg(bit_or("slot").alias("slots")), "tile-prefixes")
    )
    slot_masks = array(bit_or("slots"), bit_or("other_slots")).alias("wanted")
    pairs = candidate_pairs.groupBy("tile", "other").agg(
        array("tile", "other").alias("pair"), slot_masks
    )

    tiles = slotted.groupBy("tile").agg(
        collect_list(_member_struct("slot", "family")).alias("texts")
    )
    pair_sides = pairs.select(
        "pair", inline(arrays_zip("pair", "wanted")).alias("tile", "slots")
    ).join(tiles, "tile")
    selected_texts = F.filter(
        "texts", lambda member: member["slot"].bitwiseAND(col("slots")) != 0
    )
    # Repartition by pair so that a tile in many pairs has its comparisons spread across tasks.
    repartitioned = pair_sides.select(
        "pair", selected_texts.alias("texts")
    ).repartition("pair")
    cross_tile = repartitioned.groupBy("pair").agg(
        F.first("texts").alias("first"), last("texts").alias("second")
    )
    within_tile = tiles.filter("size(texts) > 1 AND texts[0].family IS NULL").select(
        "texts", F.slice("texts", 1, 0)
    )
    return cross_tile.drop("pair").union(within_tile)


def _compute_shingle_sets(
    shingle_words: int, highest: int, block: TextBlock
) -> pa.Array:
    """Return each text's distinct shingle count and the shingle hashes that are at most ``highest``."""
    words = block.words(NOT_SPACE)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that shingles never span two texts and a short text still forms one full shingle.
    padded_offsets = counts_to_offsets(word_counts + shingle_words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        block.raw.lower(), words.starts, words.ends
    )
    hashes = padded
    for offset in range(1, shingle_words):
        hashes = mix64(hashes[:-1]) + padded[offset:]

    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingles, shingle_offsets = distinct_per_row(
        hashes[concat_ranges(padded_offsets[:-1], shingle_counts)],
        counts_to_offsets(shingle_counts),
    )
    is_sampled = shingles <= highest
    sampled_shingles = to_list_array(
        shingles[is_sampled].view(np.int64),
        counts_to_offsets(row_sums(is_sampled, shingle_offsets, np.int64)),
    )
    return to_struct_array(size=np.diff(shingle_offsets), shingles=sampled_shingles)


def _link_tile_pairs(
    similarity: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[Mapping]:
    for batch in batches:
        pairs = zip(batch["first"], batch["second"])
        forests = pa.concat_arrays(
            [
                _build_spanning_forest(first.values, second.values, similarity)
                for first, second in pairs
            ]
        )
        yield {name: forests.field(name) for name in ("node", "root", "links")}


def _find_connected_to_centre(
    similarity: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[Mapping]:
    """Yield the texts connected to each tile's centre (its first text), using only links within the tile."""
    for texts in (tile.values for batch in batches for tile in batch["texts"]):
        centre = texts.field("node")[0]
        forest = _build_spanning_forest(texts, texts[:0], similarity)
        if len(forest) and forest.field("node")[0] == centre:
            roots = forest.field("root").field("text_no").to_numpy()
            connected = forest.field("node").filter(roots == roots[0])[1:]
            yield {"node": connected, "family": pa.repeat(centre, len(connected))}


def _build_spanning_forest(
    first: pa.StructArray, second: pa.StructArray, similarity: Fraction
) -> pa.StructArray:
    """Return each linked text's root (earliest connected text) and linked row count, across two tiles or within one."""
    texts = pa.concat_arrays([first, second])
    nodes = texts.field("node")
    shingle_sets = texts.field("shingles")
    num_texts = len(texts)
    sizes = texts.field("size").to_numpy()
    copies = texts.field("copies").to_numpy()
    bitmaps = build_bitmaps(
        shingle_sets.flatten().to_numpy(),
        counts_to_offsets(shingle_sets.value_lengths().to_numpy()),
    )
    left_tree = SignatureTree(np.arange(len(first)), bitmaps, sizes)
    right_tree = (
        SignatureTree(np.arange(len(first), num_texts), bitmaps, sizes)
        if len(second)
        else left_tree
    )
    left, right = find_similar_pairs(left_tree, right_tree, similarity)

    link_counts = (
        np.bincount(left, copies[right], num_texts)
        + np.bincount(right, copies[left], num_texts)
    ).astype(np.int64)
    sort_order = np.lexsort(
        [nodes.field("text_no").to_numpy(), nodes.field("rank").to_numpy()]
    )
    positions = np.argsort(sort_order)
    roots = sort_order[
        _find_component_roots(num_texts, positions[left], positions[right])[positions]
    ]
    linked = np.flatnonzero(link_counts)
    return to_struct_array(
        node=nodes.take(linked),
        root=nodes.take(roots[linked]),
        links=link_counts[linked],
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
