import random
import re
import string
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverledger.llm import collocations, queries
from riverledger.llm.collocations import (
    chunk_dictionary,
    mine_collocations,
    rank_phrases,
)
from riverledger.llm.kernels import chunks, phrases
from tests import archives
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text, collect_sorted_rows

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def reference_ngram_counts(texts, longest):
    counts = Counter()
    for text in texts:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(TO_LOWER)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for i in range(len(words)):
                counts.update(
                    tuple(words[i : i + size])
                    for size in range(min(longest, len(words) - i) + 1)
                )
    return counts


def reference_collocations(rows, min_count, top):
    expected = []
    for lang in sorted({"und" if row[2] is None else row[2] for row in rows}):
        counts = reference_ngram_counts(
            [
                text
                for _, text, doc_lang in rows
                if lang == ("und" if doc_lang is None else doc_lang)
            ],
            4,
        )
        candidates = {
            words: f" {' '.join(words)} "
            for words in counts
            if len(words) > 1 and counts[words] >= min_count
        }
        scored = []
        for words, padded_phrase in candidates.items():
            count, superphrases = counts[words], (
                other
                for other in candidates
                if other != words and padded_phrase in candidates[other]
            )
            if not any(100 * counts[other] >= 80 * count for other in superphrases):
                score, k = min(
                    (2_000_000 * count // (counts[words[:k]] + counts[words[k:]]), k)
                    for k in range(1, len(words))
                )
                scored.append(
                    (
                        " ".join(words),
                        count,
                        counts[words[:k]],
                        counts[words[k:]],
                        counts[()],
                        score,
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return expected


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abAÉ\0 \t.,\n\x1c", max_size=60), min_size=1),
    st.integers(2, 5),
    st.integers(1, 4),
)
def test_each_ngram_occurrence_is_counted_in_exactly_one_chunk(
    texts, longest, mean_words
):
    batch = pa.record_batch({"lang": ["xx"] * len(texts), "text": texts})
    parsed = [
        chunk_batch
        for chunk_batch in chunks.parse([batch], longest - 1, mean_words)
        if chunk_batch.num_rows
    ]
    weighted = [
        chunk_batch.append_column("frequency", pa.array([3] * chunk_batch.num_rows))
        for chunk_batch in parsed
    ]
    actual = {}
    for blocks in phrases.count_in_chunks(weighted, longest, buckets={"yy": 3}):
        for row in range(blocks.num_rows):
            for merged in phrases.merge_phrase_counts(
                [blocks.slice(row, 1)] * 2, min_count=1
            ):
                actual |= zip(merged["phrase"].to_pylist(), merged["count"].to_pylist())
    assert actual == {
        " ".join(words): 6 * count
        for words, count in reference_ngram_counts(texts, longest).items()
    }


def test_partial_counts_are_merged_incrementally(monkeypatch):
    monkeypatch.setattr(phrases, "WAITING_COUNTS", 1)
    monkeypatch.setattr(phrases, "SHARE_BYTES", 1)
    entry = pa.record_batch(
        {"lang": ["xx"], "chunk": ["a b a."], "owns": [3], "frequency": [2**40]}
    )
    unigram_blocks = [
        blocks.slice(1, 1)
        for blocks in phrases.count_in_chunks([entry] * 5, longest=2, buckets={"xx": 1})
    ]
    assert len(unigram_blocks) == 5
    (merged,) = phrases.merge_phrase_counts(unigram_blocks, min_count=6 * 2**40)
    assert merged.to_pylist() == [
        {"lang": "xx", "n_words": 1, "phrase": "a", "count": 10 * 2**40}
    ]


def test_chunk_dictionary_deduplicates_shared_passage_at_any_offset(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 2000)
    rows = [
        (n, f"{generate_text(rng, n + 1)} {passage} {generate_text(rng, 5)}")
        for n in range(20)
    ]
    dictionary_df = chunk_dictionary(create_documents_df(spark, rows), chunk_words=8)
    total_words, stored_words = dictionary_df.agg(
        F.sum(F.expr("owns * frequency")), F.sum("owns")
    ).first()
    assert (
        total_words == sum(len(text.split()) for _, text in rows)
        and stored_words < 3500
    )


def test_ranking_matches_brute_force(spark, monkeypatch, either_join):
    monkeypatch.setattr(collocations, "HEAT_PHRASES", 1)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(collocations, "MEASURED_LANGUAGES", 2)
    rng = random.Random(2)
    # Synthetic phrases. Two tie on everything except their bytes, which sort differently in UTF-8 and UTF-16.
    parts = [
        *"abcdeABÉé",
        "new york",
        "New York City",
        "as well as",
        "a b c d e",
        "ha ha ha ha",
        ",",
        "!\n",
        "\t",
    ]
    langs = rng.choices(["en", "und", None, ""], k=90)
    rows = [
        (n, " ".join(rng.choices(parts, k=rng.randint(0, 60))), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [(None, "x \U0001f600 y. Ａ Ｂ. \U0001f601 \U0001f602", "de")] * 9 + [
        (7, None, "en"),
        (8, "", "fr"),
    ]
    rows.append((9, "ha " * 300_000, "nl"))
    result_df = mine_collocations(create_documents_df(spark, rows), min_count=8, top=12)
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_collocations(
        rows, min_count=8, top=12
    )


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 2**62
    counts = [
        ("", 0, 2 * large_count - 1),
        ("a", 1, large_count + 1),
        ("b", 1, large_count),
        ("a b", 2, large_count),
    ]
    counts_df = archives.create_dataframe(
        spark, "phrase string, n_words bigint, count bigint", counts
    ).withColumn("lang", F.lit("xx"))
    assert collect_sorted_rows(rank_phrases(counts_df), *COLUMNS) == [
        (
            "xx",
            1,
            "a b",
            large_count,
            large_count + 1,
            large_count,
            2 * large_count - 1,
            999_999,
        )
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None), (1, ""), (1, " .\n")]])
def test_input_without_words_returns_empty_result(spark, rows):
    result_df = mine_collocations(create_documents_df(spark, rows), min_count=1)
    assert result_df.columns == list(COLUMNS) and result_df.isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.PHRASE_COLLOCATIONS_SQL).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(queries.phrase_collocations(spark, sample_dir), expected)
