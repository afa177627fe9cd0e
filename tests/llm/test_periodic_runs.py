import random
from collections import Counter
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riverledger.llm.kernels import runs
from riverledger.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    split_words,
)

# Generates synthetic letter sequences with nested repeats.
REPETITIVE_TEXT_STRATEGY = st.recursive(
    st.text("abcd", min_size=1, max_size=6),
    lambda inner: st.builds(
        lambda parts, repeats: "".join(parts)[:40] * repeats,
        st.lists(inner, max_size=3),
        st.integers(1, 5),
    ),
    max_leaves=8,
)


def reference_runs(words, min_length=24, min_repeats=3):
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[lag:])
        ):
            size = len(list(group))
            if is_match and size + lag >= max(min_length, min_repeats * lag):
                periods.setdefault((start, size + lag), lag)
            start += size
    return sorted(
        ((*span, lag) for span, lag in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_result(text):
    words = split_words(text)
    detected_runs = reference_runs(words)
    dropped_indices = {
        i
        for start, length, period in detected_runs
        for i in range(start + period, start + length)
    }
    most_repeated_run = max(
        detected_runs, key=lambda run: Fraction(*run[1:]), default=None
    )
    return (
        len(words),
        detected_runs,
        most_repeated_run,
        " ".join(word for i, word in enumerate(words) if i not in dropped_indices),
    )


def reference_segments(words, offset, min_length):
    counts = Counter(words)
    rare_indices = [i for i, word in enumerate(words) if counts[word] < 3]
    if len(words) < min_length or not rare_indices:
        return [(offset, offset + len(words))] * (len(words) >= min_length)
    spans = zip([0, *(i + 1 for i in rare_indices)], [*rare_indices, len(words)])
    return [
        segment
        for start, end in spans
        for segment in reference_segments(words[start:end], offset + start, min_length)
    ]


def kernel_runs(texts, *thresholds):
    batches = runs.find(
        [pa.record_batch({"text": [" ".join(text) for text in texts]})], *thresholds
    )
    return [
        [tuple(run.values()) for run in doc_runs]
        for batch in batches
        for doc_runs in batch["runs"].to_pylist()
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(REPETITIVE_TEXT_STRATEGY, min_size=1, max_size=4),
    st.sampled_from([1, 7, 24]),
    st.integers(3, 4),
)
def test_finds_all_runs(texts, min_length, min_repeats):
    assert kernel_runs(texts, min_length, min_repeats) == [
        reference_runs(text, min_length, min_repeats) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.integers(0, 14).map(lambda word: word * word // 20), min_size=15, max_size=70
    )
)
def test_splits_segments_until_no_rare_words_remain(words):
    segments = runs.find_candidate_segments(
        np.array(words), np.zeros(len(words)), min_length=4, min_repeats=3
    )
    assert sorted(
        (segment.start, segment.stop) for segment in segments
    ) == reference_segments(words, 0, 4)


@given(st.lists(REPETITIVE_TEXT_STRATEGY, min_size=1, max_size=2))
@settings(max_examples=100, deadline=None)
def test_hash_collisions_cause_no_false_positives(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runs, "span_hashes", lambda _, starts, *__: np.zeros_like(starts))
        assert kernel_runs(texts, 7, 3) == [reference_runs(text, 7) for text in texts]


def test_handles_near_periodic_fibonacci_and_thue_morse_words():
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 2500:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    assert kernel_runs([fibonacci, thue_morse], 24, 3) == [
        reference_runs(fibonacci),
        [],
    ]


def test_find_periodic_runs_matches_brute_force(spark):
    rng = random.Random(1)
    phrase = generate_text(rng, 9)
    texts = [
        f"{generate_text(rng, 40)} {f'{phrase} ' * 4}{generate_text(rng, 30)}",
        f"{phrase}\n{phrase}\n{phrase[:-5]}",
        "ha " * 23,
        "ho\t" * 24 + "and " + "ha\n" * 24,
        ("la " * 25 + "lu ") * 3,
        "a b " * 12 + "c a b " * 8,
        generate_text(rng, 900),
        None,
        "",
        " \r\n",
    ]
    rows = [(None, texts[0]), (None, texts[0]), *enumerate(texts)]
    runs_df = find_periodic_runs(create_documents_df(spark, rows))
    expected = [(doc_id, *reference_result(text)) for doc_id, text in rows]
    assert (
        collect_sorted_rows(
            runs_df, "doc_id", "n_words", "runs", "strongest", "collapsed"
        )
        == expected
    )


def test_handles_very_long_texts_and_periods(spark):
    chapter = " ".join(f"w{n}" for n in range(50_000))
    rows = [(1, f"first {chapter} {chapter} {chapter} w0 last"), (2, "ha " * 400_000)]
    assert collect_sorted_rows(
        find_periodic_runs(create_documents_df(spark, rows)), "runs", "collapsed"
    ) == [
        ([(0, 400_000, 1)], "ha"),
        ([(1, 150_001, 50_000)], f"first {chapter} last"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_periodic_runs(create_documents_df(spark, [])).isEmpty()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(REPETITIVE_TEXT_STRATEGY, min_size=1, max_size=4),
    st.sampled_from([" ", "\r\n", " \t", "\v\f", "\xa0 "]),
)
def test_collapse_repeats_matches_reference(sequences, separator):
    texts = [separator.join(letters) for letters in sequences]
    for text, actual in zip(
        texts, runs.collapse_repeats(pa.array(texts), 24, 3).to_pylist()
    ):
        _, detected_runs, _, expected = reference_result(text)
        assert (
            (" ".join(split_words(actual)) == expected)
            if detected_runs
            else (actual is None)
        )


def test_collapse_preserves_whitespace_and_columns(spark):
    long_text = generate_text(random.Random(9), 200_000)
    # Synthetic repetitive texts, mapped to their expected collapsed form.
    collapsed_by_text = {
        "Title\n"
        + "\n  buy it now" * 20
        + "\n\nThe end.\n": "Title\n\n  buy it now\n\nThe end.\n",
        long_text + " ha" * 50_000: f"{long_text} ha",
    }
    texts = [
        *collapsed_by_text,
        *collapsed_by_text,
        None,
        "",
        " \n",
        "  two\r\n\tlines ",
        long_text,
    ]
    docs_df = create_documents_df(
        spark, [(n % 2 or None, text) for n, text in enumerate(texts)]
    )

    collapsed_df = collapse_periodic_runs(docs_df)

    expected_df = create_documents_df(
        spark,
        [
            (n % 2 or None, collapsed_by_text.get(text, text))
            for n, text in enumerate(texts)
        ],
    )
    assert collapsed_df.columns == docs_df.columns and collect_sorted_rows(
        collapsed_df, "*"
    ) == collect_sorted_rows(expected_df, "*")
    assert collapse_periodic_runs(create_documents_df(spark, [])).isEmpty()
