import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverledger.llm import queries
from riverledger.llm.quality_rules import (
    max_allowed_rejections,
    certify_cutoffs,
    evaluate_quality,
    compute_text_metrics,
)
from tests import archives
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n\t",
        "a a a",
        "a a a a",
        "x\nx\nx \n\n\n \n \nx\r\nx\r",
        "😀é #|<a>\xa0b\x0bc",
        "a b c " * 100_000,
    ]
    texts += ["".join(rng.choices("ab \n", k=rng.randint(0, 300))) for _ in range(100)]
    texts += [
        " ".join([*map(str, range(15)), *map(str, range(45 - extra))])
        for extra in (0, 1)
    ]
    metrics_df = compute_text_metrics(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *reference_quality_counts(text)) for n, text in enumerate(texts)
    ]


def test_binomial_bound_is_exact(table):
    risk = Fraction(1, 80)
    alpha = Fraction(1, 320)
    sample_sizes = [0, 1, 458, 459, 700, 5000]
    expected = []
    for n in sample_sizes:
        pmf = (
            math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            for k in range(n // 50 + 1)
        )
        expected.append((n, sum(cdf <= alpha for cdf in accumulate(pmf)) - 1))
    bounds_df = table("n bigint", [(n,) for n in [*sample_sizes, 10**7]]).withColumn(
        "allowed", max_allowed_rejections(F.col("n"), float(risk), float(alpha))
    )
    *small_n_bounds, (_, large_n_bound) = collect_sorted_rows(bounds_df, "n", "allowed")
    assert small_n_bounds == expected
    assert large_n_bound == pytest.approx(
        125_000 - 2.734 * math.sqrt(125_000 * 79 / 80), abs=3
    )


def test_false_rejection_rate_is_bounded_per_stratum_even_if_stricter_cutoff_is_more_accurate(
    table,
):
    rng = np.random.default_rng(2)
    upper_bounds = {"narrow": 100, "wide": 800, None: 400}
    rows = (
        [
            (
                stratum,
                int(
                    rng.integers(0, upper)
                    if is_good
                    else rng.integers(upper // 2, upper + 50)
                ),
                is_good,
            )
            for stratum, upper in upper_bounds.items()
            for is_good in [1] * 3000 + [0] * 6000
        ]
        + [("tiny", 0, 1)] * 20
        + [("tiny", 900, 0)] * 20
    )
    constants = {
        "n_words": 1000,
        "word_chars": 1,
        "n_lines": 1,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
        "n_capitals": 0,
    }
    metrics_df = table(
        "doc_id bigint, stratum string, n_symbols bigint, quality int",
        [(n, *row) for n, row in enumerate(rows)],
    )
    metrics_df = metrics_df.withColumns(
        {
            name: F.lit(value)
            for name, value in {**constants, "base_failed": False}.items()
        }
    )

    cutoffs_df = certify_cutoffs(
        metrics_df.drop("quality"), metrics_df, max_false_rejection=0.2
    ).where("rule = 'symbols'")

    false_rejection_rates = {
        stratum: 1 - (cutoff + 1) / upper_bounds[stratum]
        for stratum, cutoff in collect_sorted_rows(cutoffs_df, "stratum", "cutoff")
    }
    assert false_rejection_rates.keys() == upper_bounds.keys() and all(
        0.02 < rate <= 0.05 for rate in false_rejection_rates.values()
    )


def test_selects_best_certified_cutoff_even_above_one_symbol_per_word(table):
    rng = random.Random(5)
    good_counts = [rng.randrange(3000) for _ in range(900)]
    bad_counts = [rng.randrange(2500, 50_000) for _ in range(4000)]
    rows = [
        (n, n_symbols, int(n < len(good_counts)))
        for n, n_symbols in enumerate(good_counts + bad_counts)
    ]
    constants = {
        "n_words": 1000,
        "word_chars": 1,
        "n_lines": 1,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
        "n_capitals": 0,
    }
    metrics_df = table(
        "doc_id bigint, n_symbols bigint, quality int", rows
    ).withColumns(
        {
            name: F.lit(value)
            for name, value in {
                **constants,
                "base_failed": False,
                "stratum": "all",
            }.items()
        }
    )

    def count_rejected(cutoff):
        return sum(n_symbols > cutoff for n_symbols in good_counts), sum(
            n_symbols > cutoff for n_symbols in bad_counts
        )

    binomial_cdf = list(
        accumulate(math.comb(900, k) * 0.05**k * 0.95 ** (900 - k) for k in range(901))
    )
    certified = [
        counts
        for counts in map(count_rejected, range(2000, 3100))
        if binomial_cdf[counts[0]] <= 0.05 / 4
    ]
    (selected,) = (
        certify_cutoffs(metrics_df.drop("quality"), metrics_df, 0.2)
        .where("rule = 'symbols'")
        .collect()
    )
    assert count_rejected(selected.cutoff) == max(
        reversed(certified), key=lambda counts: counts[1] - counts[0]
    )


def test_evaluates_edge_case_rows_without_python_udfs(
    spark, table, either_join, capsys
):
    rng = random.Random(3)
    good_text = generate_text(rng, 60)
    uppercase_text = generate_text(rng, 60).upper()
    rows = [
        (n, generate_text(rng, 60) if n % 10 else generate_text(rng, 60).upper(), None)
        for n in range(100, 700)
    ]
    labels = [(n, int(n % 10 > 0)) for n in range(100, 700)] + [
        (1, None),
        (None, 1),
        (101, 0),
        (102, 1),
        (9999, 0),
    ]
    rows += [
        (1, None, None),
        (2, good_text, None),
        (2, good_text, None),
        (3, uppercase_text, None),
        (4, uppercase_text, "fr"),
        (None, good_text, None),
    ]

    evaluated_df = evaluate_quality(
        create_documents_df(spark, rows), table(LABELS_SCHEMA, labels)
    )

    assert collect_sorted_rows(
        evaluated_df.where("doc_id < 100 OR doc_id IS NULL"),
        "doc_id",
        "kept",
        "certified",
        "broken_rules",
    ) == [
        (None, True, True, []),
        (1, False, True, []),
        *[(2, True, True, [])] * 2,
        (3, False, True, ["capitals"]),
        (4, True, False, []),
    ]
    evaluated_df.explain()
    compute_text_metrics(create_documents_df(spark, rows)).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_empty_labels_or_documents(spark, table):
    docs_df = create_documents_df(
        spark, [(1, generate_text(random.Random(4), 60).upper()), (2, "short")]
    )
    assert collect_sorted_rows(
        evaluate_quality(docs_df, table(LABELS_SCHEMA, [])), "doc_id", "kept"
    ) == [(1, True), (2, False)]
    assert evaluate_quality(
        create_documents_df(spark, []), table(LABELS_SCHEMA, [(1, 1)])
    ).isEmpty()


def test_quality_verdicts_match_reference_and_labels_on_sample_data(spark, data_root):
    tables = archives.read(data_root / "sf0.1", "documents", "labels")
    evaluated_df = queries.quality_verdicts(spark, str(data_root / "sf0.1"))
    assert collect_sorted_rows(evaluated_df, "doc_id", *COUNT_COLUMNS) == sorted(
        (n, *reference_quality_counts(text)) for n, text, *_ in tables["documents"]
    )
    predictions = dict(
        collect_sorted_rows(
            evaluated_df.where("certified AND NOT base_failed"), "doc_id", "kept"
        )
    )
    assert (
        np.mean(
            [
                predictions[n] == quality
                for n, quality, _ in tables["labels"]
                if n in predictions
            ]
        )
        > 0.99
    )
