import random
import string
from collections import defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from riverledger.llm import hamming, near_duplicates, queries, tiling
from riverledger.llm.hamming import HammingIndex
from riverledger.llm.kernels import forests
from riverledger.llm.near_duplicates import (
    max_distance_for_similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from riverledger.llm.prefix_filter import split_by_rare_shingles
from riverledger.llm.tiling import build_spanning_edges
from tests import archives
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    split_words,
)

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def reference_near_duplicates(rows, width, threshold_pct):
    shingle_sets = {}
    for doc_id, text, *_ in rows:
        words = split_words((text or "").translate(TO_LOWER))
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 100 * min(len(shingle_sets[a]), len(shingle_sets[b]))
        >= threshold_pct * max(len(shingle_sets[a]), len(shingle_sets[b]), 1)
        and 100 * (overlap := len(shingle_sets[a] & shingle_sets[b]))
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def collect_components(df):
    return collect_sorted_rows(df, "doc_id", "n_shingles", "component_id", "kept")


def mutate_text(rng, text, n_changes):
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


def test_oversized_group_matches_brute_force(spark, monkeypatch, either_join):
    monkeypatch.setattr(hamming, "BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5000)
    rng = random.Random(1)
    texts = [generate_text(rng, 120) for _ in range(30)]
    variants = [texts[0]]
    for _ in range(250):
        variants.append(
            mutate_text(
                rng, rng.choice([variants[0], *variants[-3:]]), rng.randint(0, 6)
            )
        )
    rows = list(zip(rng.sample(range(-500, 500), 281), texts + variants))
    expected = reference_near_duplicates(rows, 3, 85)
    assert 40 < sum(is_kept for *_, is_kept in expected) < 200
    assert (
        collect_components(
            near_duplicate_groups(create_documents_df(spark, rows), 3, 0.85)
        )
        == expected
    )


def split(table, shingle_sets, similarity):
    rows = [
        (node, len(shingles), np.array(sorted(shingles), np.uint64).tobytes())
        for node, shingles in enumerate(shingle_sets)
    ]
    members_df = table("node bigint, n_shingles bigint, shingles binary", rows)
    return collect_sorted_rows(
        split_by_rare_shingles(members_df, similarity), "group", "node", "passive"
    )


@pytest.mark.parametrize("max_open_blocks", [1, 1000], ids=["split", "paired"])
def test_finds_near_duplicates_among_documents_with_shared_boilerplate(
    spark, monkeypatch, max_open_blocks
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 8000)
    monkeypatch.setattr(tiling, "MAX_OPEN_BLOCKS", max_open_blocks)
    rng = random.Random(4)
    boilerplate = " ".join(f"b{n}" for n in range(150))
    texts = [
        " ".join([boilerplate, *(f"w{n}.{k}" for k in range(rng.randint(16, 40)))])
        for n in range(200)
    ]
    texts += [mutate_text(rng, text, rng.randint(1, 6)) for text in texts[:60]] + [
        f"{boilerplate} a b c d e f g"
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = reference_near_duplicates(rows, 3, 85)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 200
    assert (
        collect_components(
            near_duplicate_groups(create_documents_df(spark, rows), 3, 0.85)
        )
        == expected
    )


def test_prefix_filter_keeps_all_similar_pairs_as_candidates(table):
    rng, similarity = random.Random(5), Fraction(4, 5)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(400)]
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(400), 2)
        if len(shingle_sets[a] & shingle_sets[b])
        >= similarity * len(shingle_sets[a] | shingle_sets[b])
    }
    members_by_group = defaultdict(dict)
    for group, node, passive in split(table, shingle_sets, similarity):
        members_by_group[group][node] = passive
    candidate_pairs = {
        (a, b)
        for members in members_by_group.values()
        for a, b in combinations(sorted(members), 2)
        if not (members[a] and members[b])
    }
    assert len(similar_pairs) > 100 and similar_pairs <= candidate_pairs


def test_shared_boilerplate_alone_produces_no_candidates(table):
    # Every pair has 83% Jaccard similarity, except the exact duplicate pairs among the first 100 sets.
    canonical_ids = [n - n % 2 if n < 100 else n for n in range(2000)]
    shingle_sets = [
        {*range(100), *range(1000 + 10 * canonical_id, 1010 + 10 * canonical_id)}
        for canonical_id in canonical_ids
    ]
    assert split(table, shingle_sets, Fraction(85, 100)) == [
        (canonical_ids[n], n, False) for n in range(100)
    ]


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_clusters_all_pairs_within_hamming_distance(spark, table, chunk_errors):
    index, rng, signatures = (
        HammingIndex(24, 5, chunk_errors),
        np.random.default_rng(2),
        [],
    )
    for _ in range(200):
        original = rng.integers(0, 2**16, 24, dtype=np.uint16)
        mutated = original.copy()
        mutated[rng.choice(24, rng.integers(4, 8), replace=False)] ^= 1
        signatures += [original, mutated]
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if (signatures[a] != signatures[b]).sum() <= 5
    ]
    signatures_df = table(
        "node bigint, signature binary",
        [(node, signature.tobytes()) for node, signature in enumerate(signatures)],
    )
    assert (
        collect_sorted_rows(
            hamming.cluster_signatures(signatures_df, index), "root", "node"
        )
        == expected_pairs
    )


def test_finds_single_matching_pair_anywhere_in_oversized_group(table):
    # In each group of 40, only the last two members have the same signature.
    rows = [(n // 40, n, np.uint16(min(n % 40, 38)).tobytes(), 1) for n in range(1200)]
    members_df = table("group bigint, node bigint, signature binary, weight int", rows)
    edges_df = build_spanning_edges(
        members_df,
        ["signature"],
        partial(forests.link_tiles, max_distance=0),
        capacity=5,
    )
    assert {
        tuple(sorted(edge)) for edge in collect_sorted_rows(edges_df, "node", "root")
    } == {(n, n + 1) for n in range(38, 1200, 40)}


def test_max_distance_is_derived_from_false_negative_rate():
    rng = np.random.default_rng(3)
    max_distance = max_distance_for_similarity(0.85, 96, 16, 0.01)
    sampled_distances = rng.binomial(96, 0.15, 200_000)
    assert (
        (sampled_distances > max_distance).mean()
        <= 0.01
        < (sampled_distances > max_distance - 1).mean()
    )
    with pytest.raises(ValueError, match="too little"):
        HammingIndex(96, max_distance_for_similarity(0.1, 96, 16, 1e-5))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(40)]
    spans = {1: words[:22], 2: words[:19], 3: words[:25], 4: words[1:17]}
    groups_df = near_duplicate_groups(
        create_documents_df(spark, [(n, " ".join(span)) for n, span in spans.items()]),
        3,
        0.85,
    )
    assert collect_components(groups_df) == [
        (1, 20, 1, True),
        (2, 17, 1, False),
        (3, 23, 1, False),
        (4, 14, 4, True),
    ]


def test_edge_case_texts_match_brute_force(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two words"),
        (5, "TWO\x0bwords\r\n"),
        (6, "two\xa0words"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, f"{long_text} more"),
        (11, long_text[: len(long_text) // 2]),
        (12, "a a a a a"),
        (13, "a a a"),
        (14, "a a"),
    ]
    assert collect_components(
        near_duplicate_groups(create_documents_df(spark, rows), 3, 0.85)
    ) == reference_near_duplicates(rows, 3, 85)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (3, "less"),
        (3, "more"),
        (None, "same"),
        (4, None, None, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "same"),
        (1, "same"),
        (3, "more"),
        (4, None),
    ]


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = archives.read(sample_dir, "documents")["documents"]
    assert collect_components(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == reference_near_duplicates(rows, 3, 85)
