"""Tests for language identification. The languages and hosts are synthetic."""

import math
import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverledger.llm import language, queries
from riverledger.llm.language import (
    TextModel,
    compute_host_odds,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)

EVIDENCE_SCHEMA = "doc_id bigint, text string, declared string, address string"

# This word is equally frequent in all three languages, so it carries no language signal.
NEUTRAL_TEXT = "xyx"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    hosts = {"en": "a.one.com", "de": "a.two.com", "fr": "a.three.org"}
    rows = [
        (
            f"{generate_text(rng, 40, lang)} {NEUTRAL_TEXT}",
            lang,
            f"https://{hosts[lang]}/p",
        )
        for lang in SYLLABLES
        for _ in range(60)
    ]
    return [(100 + n, *row) for n, row in enumerate(rows)]


def test_each_evidence_type_resolves_ambiguous_text(table, corpus, either_join):
    cases = [
        (NEUTRAL_TEXT, "DE-at", "http://new.net/", "de"),
        (NEUTRAL_TEXT, None, "http://user@A.two.com:80/x", "de"),
        (NEUTRAL_TEXT, None, "http://b.one.com/", "en"),
        (NEUTRAL_TEXT, None, "http://new.org/", "fr"),
        (NEUTRAL_TEXT, "?", "http://new.de/", "de"),
        (generate_text(random.Random(2), 40, "fr"), "de", "http://a.two.com/", "fr"),
    ]
    evidence_df = add_conflicting_columns(
        table(
            EVIDENCE_SCHEMA, corpus + [(n, *case[:3]) for n, case in enumerate(cases)]
        )
    )
    result_df = identify_languages(evidence_df, ["doc_id"]).filter("doc_id < 100")
    assert collect_sorted_rows(result_df, "doc_id", "language") == [
        (n, case[3]) for n, case in enumerate(cases)
    ]


def test_priors_are_smoothed_hierarchically_from_corpus_to_host(table):
    counts_by_host = {
        "a.x.co.uk": [3.0, 1.0],
        "b.x.co.uk": [0.0, 2.0],
        "y.co.uk": [1.0, 0.0],
        "z.org": [0.5, 4.5],
    }

    def smooth(suffix, parent):
        return (
            sum(
                np.array(counts)
                for host, counts in counts_by_host.items()
                if host.endswith(suffix)
            )
            + 2 * parent / parent.sum()
        )

    country_prior = (np.sum(list(counts_by_host.values()), axis=0) + 1) * [
        1,
        language.COUNTRY_ODDS,
    ]
    expected = smooth("a.x.co.uk", smooth("x.co.uk", smooth("uk", country_prior)))
    odds_df = compute_host_odds(
        table("host string, by_text array<double>", list(counts_by_host.items())),
        ["de", "en"],
        smoothing=2,
    )
    assert dict(collect_sorted_rows(odds_df, "host", "odds"))[
        "a.x.co.uk"
    ] == pytest.approx(expected)


def test_extracts_declared_language_and_visible_text_from_html(table):
    pages = [
        (
            1,
            None,
            "<HTML class=a LANG='pt-BR'><script>no</script><!-- no --><p>yes&nbsp;</p>",
        ),
        (2, None, '<meta content="de" http-equiv="Content-Language">yes'),
        (3, None, "<p lang=fr>yes"),
        (4, None, "&#1087;&#x440;&#1080; caf&eacute;s &lt;b&gt;&bogus;"),
        (5, None, "yes&#x7FFFFFFF;"),
    ]
    evidence_df = language.extract_page_evidence(
        table("page_id bigint, url string, html string", pages)
    )
    actual = collect_sorted_rows(
        evidence_df.withColumn("text", F.trim("text")), "page_id", "declared", "text"
    )
    assert actual[:3] == [(1, "pt-BR", "yes"), (2, "de", "yes"), (3, None, "yes")]
    assert actual[3:] == [(4, None, "при cafés <b>"), (5, None, "yes")]


def test_drops_unknown_low_confidence_and_unaccepted_languages(spark, corpus):
    rng = random.Random(3)
    english = generate_text(rng, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 — 😀"),
        (4, "совсем другой язык " * 5),
        (5, NEUTRAL_TEXT, None, "new"),
    ]
    rows += [
        (6, generate_text(rng, 30, "fr"), "fr"),
        (7, generate_text(rng, 200_000, "de"), None, None),
        (8, english),
        (8, english),
    ]
    docs_df = create_documents_df(spark, [*corpus, *rows, (None, english), (None, "")])

    filtered_df = filter_by_language(docs_df, accepted=["en", "de"])

    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(
        filtered_df.filter("doc_id < 100 OR doc_id IS NULL"), "doc_id"
    ) == [(None,), (7,), (8,), (8,)]


def test_keeps_language_with_few_short_texts(spark, corpus):
    italian = [
        "Il fiume scorre lento sotto il vecchio ponte della nostra città.",
        "Domani mattina andremo tutti insieme al mercato per comprare la frutta.",
        "La pioggia della notte ha gonfiato i torrenti che scendono dalla montagna.",
        "Questo libro racconta la storia di una famiglia di pescatori del nord.",
        "Quando arriva la primavera i campi della valle si coprono di fiori.",
        "Mia sorella lavora in una piccola scuola vicino alla stazione centrale.",
    ]
    rows = [(n, text, "it", "mixed") for n, text in enumerate(italian)]
    docs_df = create_documents_df(
        spark, [*corpus, *rows, (9, "совсем другой язык " * 5, None, "mixed")]
    )
    filtered_df = filter_by_language(docs_df, accepted=[*SYLLABLES, "it"])
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n, *_ in [*rows, *corpus]
    ]


def test_models_all_declared_languages_at_high_cardinality(spark):
    rng, rows = random.Random(4), []
    for lang in list(map("".join, product(ascii_lowercase, repeat=2)))[:150]:
        words = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(10)]
        rows += [
            (" ".join(rng.choices(words, k=40)), declared, lang)
            for declared in [lang] * 5 + [None]
        ]
    docs_df = create_documents_df(
        spark, [(n, text, declared) for n, (text, declared, _) in enumerate(rows)]
    ).coalesce(1)

    result_df = identify_languages(
        language.extract_document_evidence(docs_df), ["doc_id"]
    )

    correct_predictions = set(
        collect_sorted_rows(result_df.filter("kept"), "doc_id", "language")
    ) & set(enumerate(lang for *_, lang in rows))
    assert len(correct_predictions) == len(rows)


def test_keeps_valid_texts_when_no_language_is_declared(spark, caplog):
    docs_df = create_documents_df(
        spark,
        [
            (n, text, None)
            for n, text in enumerate(["some words", "слова", "12 + 34", "", None])
        ],
    )
    assert collect_sorted_rows(filter_by_language(docs_df), "doc_id") == [(0,), (1,)]
    assert "no document declares a language" in caplog.text


@pytest.mark.parametrize("declaring", ["en", "zz"])
def test_keeps_valid_texts_when_only_some_rows_declare_a_language(
    spark, corpus, declaring
):
    rows = [(1, "qqq www", "zz", "new"), *corpus]
    valid_rows = [
        (n, text, lang if lang == declaring else None, host)
        for n, text, lang, host in rows
    ]
    invalid_rows = [(2, "12 + 34", None), (3, "совсем другой язык " * 5, "en")][
        : 1 + (declaring == "en")
    ]
    assert collect_sorted_rows(
        filter_by_language(create_documents_df(spark, valid_rows + invalid_rows)),
        "doc_id",
    ) == [(n,) for n, *_ in rows]


def test_posterior_is_product_of_text_declaration_and_host_odds(table, corpus):
    model, rng = TextModel.fit(table(EVIDENCE_SCHEMA, corpus)), random.Random(5)
    model = TextModel(model.languages, model.log_ratios[:1] * 2)
    words = [rng.choice(["er", "on", "in", NEUTRAL_TEXT, "e"]) for _ in range(30)]
    rows = [
        (n, word, rng.choice([None, *SYLLABLES]), rng.choice("ab"))
        for n, word in enumerate(words)
    ]

    def compute_text_probs(word):
        trigrams = Counter(f" {word} "[i : i + 3].encode() for i in range(len(word)))
        buckets = [
            (int.from_bytes(trigram) * 0x9E3779B1) % 2**32 >> 16
            for trigram in trigrams.elements()
        ]
        lookups = [
            (dict(zip(ratios.buckets.tolist(), ratios.seen.tolist())), ratios.unseen)
            for ratios in model.log_ratios[0]
        ]
        odds = np.array(
            [
                math.exp(sum(seen.get(bucket, unseen) for bucket in buckets))
                for seen, unseen in lookups
            ]
        )
        return odds / odds.sum()

    text_probs = list(map(compute_text_probs, words))
    expected = []
    for (_, _, declared, host), doc_probs in zip(rows, text_probs):
        prior = sum(text_probs) + 1
        host_counts = sum(
            probs for probs, row in zip(text_probs, rows) if row[3] == host
        )
        for counts in (sum(text_probs), host_counts, host_counts):
            prior = counts + 10 * prior / prior.sum()
        odds = (
            doc_probs
            * (prior - doc_probs)
            * [27 if lang == declared else 1 for lang in model.languages]
        )
        expected.append(
            (
                model.languages[odds.argmax()],
                pytest.approx(odds.max() / odds.sum(), abs=2e-6),
            )
        )
    result_df = identify_languages(table(EVIDENCE_SCHEMA, rows), ["doc_id"], model)
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "language", "confidence")
    ] == expected


def test_fit_rejects_model_too_large_for_driver(table, corpus, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_COUNTS", 100)
    with pytest.raises(ValueError, match="too large"):
        TextModel.fit(table(EVIDENCE_SCHEMA, corpus))


def test_handles_ties_missing_declarations_and_empty_input(table):
    tied_rows = [(1, "same", "fr", "a"), (2, "same", "de", "a"), (3, "same", None, "a")]
    assert collect_sorted_rows(
        identify_languages(table(EVIDENCE_SCHEMA, tied_rows), ["doc_id"]),
        "doc_id",
        "language",
    )[2] == (3, "de")
    undeclared_df = identify_languages(
        table(EVIDENCE_SCHEMA, tied_rows[2:]), ["doc_id"]
    )
    assert collect_sorted_rows(undeclared_df, "language", "unmodelled", "kept") == [
        ("und", True, True)
    ]
    assert identify_languages(table(EVIDENCE_SCHEMA, []), ["doc_id"]).isEmpty()


def test_identifies_held_out_sample_texts_without_declared_language(spark, sample_dir):
    evidence_df = language.extract_document_evidence(
        queries.read_table(spark, sample_dir, "documents")
    )
    model = TextModel.fit(evidence_df.filter("doc_id % 2 = 0"))
    held_out_df = evidence_df.filter("doc_id % 2 = 1").withColumns(
        {"truth": F.col("declared"), "declared": F.lit("")}
    )
    assert (
        identify_languages(held_out_df, ["truth"], model)
        .selectExpr("avg(int(language = truth))")
        .first()[0]
        > 0.99
    )
    languages_df = queries.corpus_languages(spark, sample_dir)
    assert languages_df.selectExpr(
        "count(doc_id)", "count(page_id)", "avg(int(kept)) > 0.99"
    ).first() == (1000, 250, True)
