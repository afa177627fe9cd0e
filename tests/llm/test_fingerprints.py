import random
import statistics

import pytest
import xxhash

from riverledger.llm import fingerprints
from riverledger.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    sketch_from_hex,
    merge_sketches,
    sketch_to_hex,
)
from tests import archives
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    split_words,
)

SCHEME = BottomK()


def shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def bottom_k_hashes(shingle_set, size=SCHEME.size):
    def hash_shingle(shingle):
        value = 42
        for word in shingle:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        return value >> 1

    return sorted(map(hash_shingle, shingle_set))[:size]


def estimate_similarities(spark, pairs):
    texts_df = archives.create_dataframe(
        spark,
        "n bigint, one string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    sketches_df = texts_df.withColumns(
        {name: SCHEME.sketch(name) for name in ("one", "other")}
    )
    metrics = (
        SCHEME.resemblance("one", "other"),
        SCHEME.containment("one", "other"),
        SCHEME.distinct_shingles("one"),
    )
    return [row[1:] for row in collect_sorted_rows(sketches_df, "n", *metrics)]


@pytest.mark.parametrize("part_shingles", [7, fingerprints.PART_SHINGLES])
def test_sketch_equals_bottom_k_hashes_regardless_of_part_size(
    spark, monkeypatch, part_shingles
):
    monkeypatch.setattr(fingerprints, "PART_SHINGLES", part_shingles)
    rng = random.Random(1)
    texts = [
        generate_text(rng, n_words, "de")
        for n_words in (1, 4, 5, 6, 11, 12, 131, 132, 133, 60_000)
    ]
    rows = [
        *enumerate([*texts, None, "", " \n", "a " * 500, "a\tb\0 \xa0c"]),
        (None, "x"),
        (None, "x"),
    ]
    sketches_df = fingerprint_documents(create_documents_df(spark, rows))
    expected = sorted(
        ((doc_id, bottom_k_hashes(shingles(text))) for doc_id, text in rows),
        key=lambda row: row[0] is not None,
    )
    assert collect_sorted_rows(sketches_df, "doc_id", "sketch") == expected
    assert (
        collect_sorted_rows(
            sketches_df, "doc_id", sketch_from_hex(sketch_to_hex("sketch"))
        )
        == expected
    )


def test_merged_sketch_equals_sketch_of_shingle_union(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            generate_text(rng, rng.randint(0, 300)),
            "en",
            rng.choice(["web", "web", "news", None]),
        )
        for n in range(60)
    ]
    rows += [rows[0]] * 30 + [(99, None, "en", "blank")]
    sketches_df = fingerprint_documents(
        create_documents_df(spark, rows).repartition(5), ["source"]
    )
    merged_df = merge_sketches(sketches_df, ["source"])
    assert dict(collect_sorted_rows(merged_df, "source", "sketch")) == {
        source: bottom_k_hashes(
            set().union(
                *(
                    shingles(text)
                    for _, text, _, doc_source in rows
                    if doc_source == source
                )
            )
        )
        for *_, source in rows
    }


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [
        ("a b c d e f g h", "a b c d e f x"),
        ("a b", "a  b"),
        ("a b", "A b"),
        (None, ""),
        ("", "a"),
        ("a", None),
    ]
    assert estimate_similarities(spark, pairs) == [
        (0.4, 0.5, 4),
        (1, 1, 1),
        (0, 0, 1),
        (1, None, 0),
        (0, None, 0),
        (0, 0, 1),
    ]


def test_estimates_are_unbiased_for_long_texts(spark):
    rng, pairs = random.Random(3), []
    for _ in range(120):
        shared, left, right = (
            generate_text(rng, rng.randint(200, 2000)) for _ in range(3)
        )
        pairs.append((f"{shared} {left}", f"{right} {shared}"))
    errors = []
    for (resemblance, containment, count), pair in zip(
        estimate_similarities(spark, pairs), pairs, strict=True
    ):
        left, right = map(shingles, pair)
        overlap = len(left & right)
        errors.append(
            (
                resemblance - overlap / len(left | right),
                containment - overlap / len(left),
                count / len(left) - 1,
            )
        )
    for metric_errors, max_stdev in zip(zip(*errors), (0.05, 0.06, 0.11)):
        assert (
            abs(statistics.mean(metric_errors)) < max_stdev / 4
            and statistics.stdev(metric_errors) < max_stdev
        )


def test_plan_has_no_python_udfs_and_shuffles_only_to_merge(spark, sample_dir, capsys):
    sketches_df = fingerprint_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), ["source"]
    )
    sketches_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    merge_sketches(sketches_df, ["source"]).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Partial" in plan


def test_empty_input_returns_no_sketches(spark):
    assert merge_sketches(
        fingerprint_documents(create_documents_df(spark, [])), ["doc_id"]
    ).isEmpty()


def test_compare_pairs_uses_merged_sketches(spark, table, either_join):
    words = split_words(generate_text(random.Random(8), 100))
    parts = [(n, " ".join(words[n : 2 * n + 10])) for n in range(45)] + [
        (0, " ".join(words[30:70]))
    ] * 2
    shingle_sets = {
        doc_id: set().union(
            *(shingles(text) for part_doc_id, text in parts if part_doc_id == doc_id)
        )
        for doc_id, _ in parts
    }
    sketches_df = fingerprint_documents(
        create_documents_df(spark, [*parts, (50, None), (None, "no id")])
    )
    valid_pairs = [(0, n) for n in shingle_sets] + [(n, 7) for n in range(1, 45)]
    pairs_df = table(
        "one bigint, other bigint", [*valid_pairs, (0, 1), (0, 99), (None, 0), (50, 50)]
    )

    actual = collect_sorted_rows(fingerprints.compare_pairs(pairs_df, sketches_df), "*")

    def compute_exact_similarities(left, right):
        return tuple(
            len(left & right) / len(base_set)
            for base_set in (left | right, left, right)
        )

    edge_cases = {
        (0, 99): (None,) * 3,
        (None, 0): (None,) * 3,
        (50, 50): (1.0, None, None),
    }
    expected = {
        (left, right): compute_exact_similarities(
            shingle_sets[left], shingle_sets[right]
        )
        for left, right in valid_pairs
    } | edge_cases
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )
    assert fingerprints.compare_pairs(pairs_df.limit(0), sketches_df).isEmpty()
