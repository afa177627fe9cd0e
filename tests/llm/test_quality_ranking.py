import random
import zlib

import numpy as np
import pytest

from riverledger.llm import queries
from riverledger.llm.quality_ranking import (
    Ranker,
    build_preference_pairs,
    compute_quantile_cutoff,
    rank_quality,
)
from tests import archives
from tests.llm.corpora import create_documents_df, generate_text, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
PAIRS_SCHEMA = "winner_id bigint, loser_id bigint"


def test_fit_recovers_true_weights_from_noisy_preferences(table):
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(500, 3))
    pairs = rng.integers(0, 500, (30_000, 2))
    first_wins = (
        rng.logistic(size=len(pairs))
        < (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    )
    features_df = table(
        "doc_id bigint, features array<float>", list(enumerate(features.tolist()))
    )
    preferences_df = table(
        PAIRS_SCHEMA, np.where(first_wins[:, None], pairs, pairs[:, ::-1]).tolist()
    )
    assert Ranker.fit(
        features_df, preferences_df, max_pairs=20_000
    ).weights == pytest.approx(weights, abs=0.08)


def test_fit_matches_grid_search_minimum_of_logistic_loss(table):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(60, 2))
    pairs = rng.integers(0, 60, (300, 2))
    pairs = np.where(
        (features[pairs, 0] @ [1, -1] > rng.logistic(size=300))[:, None],
        pairs,
        pairs[:, ::-1],
    )
    grid = np.mgrid[-2:2:0.02, -2:2:0.02].reshape(2, -1)
    losses = np.logaddexp(
        0, (features[pairs[:, 1]] - features[pairs[:, 0]]) @ grid
    ).mean(axis=0)
    features_df = table(
        "doc_id bigint, features array<float>", list(enumerate(features.tolist()))
    )
    ranker = Ranker.fit(features_df, table(PAIRS_SCHEMA, pairs.tolist()))
    assert ranker.weights == pytest.approx(grid[:, losses.argmin()], abs=0.02)


def test_preference_pairs_are_bounded_and_rank_positives_over_negatives(table):
    labels = [(n, int(n % 5 > 0)) for n in range(500)] + [
        (1, 0),
        (600, None),
        (None, 0),
    ]
    pairs = collect_sorted_rows(
        build_preference_pairs(table(LABELS_SCHEMA, labels), deals=4),
        "winner_id",
        "loser_id",
    )
    assert 200 < len(pairs) <= 400
    assert all(
        winner % 5 and winner != 1 and loser % 5 == 0 and loser < 500
        for winner, loser in pairs
    )


@pytest.mark.parametrize(
    ("share", "dropped"), [(0, 0), (0.25, 25), (0.6, 50), (1, 100)]
)
def test_quantile_cutoff_keeps_ties(table, share, dropped):
    strengths = [n / 10 for n in range(50)] + [7.0] * 50
    ranked_df = table(
        "doc_id bigint, strength double", [*enumerate(strengths), (100, None)]
    )
    cutoff = compute_quantile_cutoff(ranked_df, table(LABELS_SCHEMA, []), share)
    assert sum(strength < cutoff for strength in strengths) == dropped


def test_handles_edge_case_rows(spark, table):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, rng.randint(20, 900))) for n in range(100, 160)]
    rows = [
        (n, text if n % 3 else text.upper().replace(" ", "!! ")) for n, text in rows
    ]
    labels = [(n, int(n % 3 > 0)) for n, _ in rows] + [(1, 1), (2, None)]
    good_text = generate_text(rng, 80)
    rows += [
        (1, None),
        (2, " "),
        (3, good_text, None, None),
        (3, good_text, "xx"),
        (None, good_text),
        (4, "BUY NOW!! " * 100_000),
    ]

    scored_df = rank_quality(
        create_documents_df(spark, rows), table(LABELS_SCHEMA, labels)
    )

    edge_rows = collect_sorted_rows(
        scored_df.filter("doc_id < 100 OR doc_id IS NULL"), "doc_id", "kept", "score"
    )
    assert [row[:2] for row in edge_rows] == [
        (None, True),
        (1, False),
        (2, False),
        (3, True),
        (3, True),
        (4, False),
    ]
    assert (
        edge_rows[0][2] == edge_rows[3][2] == edge_rows[4][2]
        and edge_rows[1][2] == edge_rows[2][2] == 0
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_keeps_all_documents_without_negative_labels(spark, table, labels):
    scored_df = rank_quality(
        create_documents_df(spark, [(1, "some words"), (2, "### ###")]),
        table(LABELS_SCHEMA, labels),
    )
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [(1, True), (2, True)]


def test_handles_explicit_preferences_and_empty_input(spark, table):
    docs_df = create_documents_df(
        spark, [(1, "plain words"), (2, "LOUD WORDS"), (3, "MORE NOISE"), (4, "calm")]
    )
    labels_df = table(LABELS_SCHEMA, [])
    scored_df = rank_quality(
        docs_df,
        labels_df,
        table(PAIRS_SCHEMA, [(1, 2), (1, 99), (None, 2)]),
        drop_share=0.5,
    )
    assert collect_sorted_rows(scored_df.filter("kept"), "doc_id") == [(1,), (4,)]
    assert rank_quality(create_documents_df(spark, []), labels_df).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, table, sample_dir, tmp_path):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in archives.read(sample_dir, "labels")["labels"]
    }
    scores = collect_sorted_rows(
        queries.quality_scores(spark, sample_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert all(
        is_held_out == (zlib.crc32(b"%d" % n) % 5 == 0) and predicted == (score >= 0.3)
        for n, is_held_out, score, predicted in scores
    )
    held_out_predictions = {
        n: predicted
        for n, is_held_out, _, predicted in scores
        if is_held_out and n in labels
    }
    assert (
        np.mean(
            [predicted == labels[n] for n, predicted in held_out_predictions.items()]
        )
        >= 0.97
    )

    flipped_labels = [
        (n, quality ^ (n in held_out_predictions)) for n, quality in labels.items()
    ]
    table(LABELS_SCHEMA, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert (
        collect_sorted_rows(
            queries.quality_scores(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )
        == scores
    )
