"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re

import pytest

from riverledger.llm import decontamination, queries
from riverledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    unmatchable_items,
)
from tests import archives
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)

QUESTION_TEMPLATE = "{} walks {} {} to the market and {} walks {} {} to the lake. How much further does {} walk than {} in {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "km", "Sara", 5, "km", "Sara", "Tom", "km"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "Which gas do plants absorb?"),
    (3, "What is 2 + 2?"),
    (4, None),
    (5, ""),
    (1, ORIGINAL_QUESTION),
]


@pytest.fixture
def benchmark(table):
    return lambda items=BENCHMARK_ITEMS: add_conflicting_columns(
        table("item_id bigint, text string", items)
    )


def test_flags_copies_regardless_of_slot_values(spark, benchmark, either_join):
    cases = [
        (f"Here is one for you. {ORIGINAL_QUESTION} Good luck!", 1, False),
        (ORIGINAL_QUESTION.upper(), 1, False),
        (ORIGINAL_QUESTION.lower().replace(" ", " —\n"), 1, False),
        (ORIGINAL_QUESTION.replace("lake", "big old sea"), 1, False),
        (
            QUESTION_TEMPLATE.format(
                "Mary Ann",
                "1,200.5",
                "miles",
                "Özil",
                "twenty-one",
                "miles",
                "Özil",
                "Mary Ann",
                "miles",
            ),
            1,
            True,
        ),
        # Same wording, but the names and units do not repeat in the same pattern as in the question.
        (
            QUESTION_TEMPLATE.format(
                "Al", 1, "km", "Bo", 2, "miles", "Cy", "Di", "feet"
            ),
            None,
            False,
        ),
        ("Tom walks 3 km to the market and back.", None, False),
        ("So which gas do plants absorb at night", 2, False),
        ("Which gas do animals absorb? What is 7 + 9?", None, False),
    ]
    flagged_df = flag_contaminated(
        create_documents_df(spark, [(n, text) for n, (text, *_) in enumerate(cases)]),
        benchmark(),
    )
    expected = [
        (n, item_id is not None, item_id, reparameterised)
        for n, (_, item_id, reparameterised) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(
            flagged_df, "doc_id", "contaminated", "item_id", "reparameterised"
        )
        == expected
    )


def test_slot_heavy_question_matches_with_full_coverage(spark, benchmark):
    race_template = (
        "{} ran {} {} in {} minutes and {} ran {} {} in {} minutes. Who is faster?"
    )
    list_templates = [
        "Find the mean of {}",
        "{} are sorted by size",
        "If from {} we take",
    ]
    old_numbers, new_numbers = (
        ", ".join(map(str, range(start, start + 30))) for start in (1, 101)
    )
    items = [
        race_template.format("Tom", 5, "km", 20, "Ann", 8, "km", 30),
        *(template.format(old_numbers) for template in list_templates),
    ]
    copies = [
        race_template.format("Joe", 7, "miles", 25, "Sue", 9, "miles", 40),
        *(template.format(new_numbers) for template in list_templates),
    ]
    texts = [
        *(f"try this: {copy} and so on" for copy in copies),
        "Find the mean of",
        new_numbers,
        f"Find the sum of {new_numbers}",
    ]

    flagged_df = flag_contaminated(
        create_documents_df(spark, list(enumerate(texts))).coalesce(1),
        benchmark(list(enumerate(items))),
    )

    expected = [
        (n, n, 1.0, True) if n < len(copies) else (n, None, 0.0, False)
        for n in range(len(texts))
    ]
    assert (
        collect_sorted_rows(
            flagged_df, "doc_id", "item_id", "coverage", "reparameterised"
        )
        == expected
    )


def test_flags_verbatim_copies_regardless_of_slot_detection(spark, benchmark):
    items = [
        (1, ORIGINAL_QUESTION),
        (2, "Work out 12 + 45 * 317 - 88 / 31 + 19 * 7."),
        (3, "Who Painted The Night Watch In Amsterdam?"),
    ]
    cases = [
        (ORIGINAL_QUESTION.title(), 1),
        (f"Practice Question {ORIGINAL_QUESTION}", 1),
        ("Homework: work out 12+45*317-88/31+19*7", 2),
        ("Quiz. Who painted the Night Watch in Amsterdam?", 3),
        (
            "Work out 3 * 4 + 5 / 6 - 7 * 8 + 9, or ask Who Built The Long Bridge In Lisbon?",
            None,
        ),
    ]
    flagged_df = flag_contaminated(
        create_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)]),
        benchmark(items),
    )
    expected = [(n, item_id, False) for n, (_, item_id) in enumerate(cases)]
    assert (
        collect_sorted_rows(flagged_df, "doc_id", "item_id", "reparameterised")
        == expected
    )


def test_matches_copies_with_changed_repeated_numbers_pronouns_and_formulas(
    spark, benchmark
):
    fruit_template = "{} has {} apples, {} pears and {} plums. How many pieces of fruit does {} have in {} basket?"
    formula_template = "Work out {} + {} * {} - {} / {} + {} * {}."
    dates_template = "{0}-01-02 {0}-03-04 {0}-05-06 {0}-07-08"
    items = [
        fruit_template.format("Tom", 2, 2, 2, "he", "his"),
        formula_template.format(*range(7)),
        f"Sort these {dates_template.format(1999)}",
    ]
    texts = [
        fruit_template.format("Sue", 4, 7, 9, "she", "her"),
        formula_template.format(*[31] * 7).replace(" * ", "*"),
    ]
    docs_df = create_documents_df(
        spark, list(enumerate([*texts, f"Open on {dates_template.format(2024)}"]))
    )
    leaks_df = find_leaks(docs_df, benchmark(list(enumerate(items))))
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "coverage", "reparameterised"
    ) == [(0, 0, 1, True), (1, 1, 1, True)]
    assert collect_sorted_rows(
        unmatchable_items(benchmark([*BENCHMARK_ITEMS, (6, "Too short")])), "item_id"
    ) == [(4,), (5,), (6,)]


def test_shared_instruction_alone_is_not_flagged(spark, benchmark, either_join):
    rng = random.Random(2)
    instruction = "Answer the following question step by step and put the final answer on a line of its own."
    questions = [generate_text(rng, rng.choice([6, 20])) for _ in range(300)]
    # Any number of questions that differ only in their slot values count as a single template.
    questions += [
        QUESTION_TEMPLATE.format("Al", n, "km", "Bo", 1, "km", "Bo", "Al", "km")
        for n in range(10)
    ]
    long_item_id = next(
        n for n, question in enumerate(questions) if len(question.split()) == 20
    )
    texts = [f"{instruction} {generate_text(rng, 50)}" for _ in range(200)] + [
        questions[long_item_id],
        ORIGINAL_QUESTION,
    ]
    texts += [
        f"{instruction} {question} {generate_text(rng, 9)}"
        for question in questions[:20]
    ]
    items_df = benchmark(
        [(n, f"{instruction} {question}") for n, question in enumerate(questions)]
    )

    leaks_df = find_leaks(create_documents_df(spark, list(enumerate(texts))), items_df)

    expected = [
        (200, long_item_id),
        *((201, n) for n in range(300, 310)),
        *((202 + n, n) for n in range(20)),
    ]
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == expected


def test_matched_token_counts_for_modified_copies_match_brute_force(spark, benchmark):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}x" for a in "bcdf" for b in "aeiou"]

    def fill_slots(template):
        name = rng.choice(["Ann", "Bob", "Cem"])
        return " ".join(
            {"#": str(rng.randint(1, 3)), "@": name}.get(token, token)
            for token in template
        )

    def count_matched_tokens(item, text):
        windows = {tuple(text[i : i + 8]) for i in range(len(text))}
        starts = [i for i in range(len(item) - 7) if tuple(item[i : i + 8]) in windows]
        return len({start + offset for start in starts for offset in range(8)})

    items = [
        [rng.choice(vocabulary if i % 3 else "#@") for i in range(rng.randint(9, 40))]
        for _ in range(30)
    ]
    texts = [
        [token if rng.random() > 0.08 else "other" for token in rng.choice(items)]
        for _ in range(150)
    ]
    counts = (
        (doc_id, item_id, count_matched_tokens(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = [
        (doc_id, item_id, count)
        for doc_id, item_id, count in counts
        if count >= 13 or count / len(items[item_id]) >= 0.7
    ]
    docs_df = create_documents_df(spark, list(enumerate(map(fill_slots, texts))))
    leaks_df = find_leaks(docs_df, benchmark(list(enumerate(map(fill_slots, items)))))
    assert (
        50 < len(expected) < 140
        and collect_sorted_rows(leaks_df, "doc_id", "item_id", "matched_tokens")
        == expected
    )


def test_edge_case_rows_are_flagged_independently(spark, benchmark, monkeypatch):
    # A tiny bitmap produces many false-positive windows, which the join must filter out.
    monkeypatch.setattr(decontamination, "MAX_BITMAP_POWER", 8)
    long_text = generate_text(random.Random(1), 200_000)
    midpoint = len(ORIGINAL_QUESTION) // 2
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} {ORIGINAL_QUESTION}"),
        (4, long_text),
        (5, ORIGINAL_QUESTION),
        (5, ORIGINAL_QUESTION),
        (5, "clean"),
    ]
    rows += [
        (None, ORIGINAL_QUESTION),
        (None, "clean", None, None),
        (6, ORIGINAL_QUESTION[:30]),
        (7, ORIGINAL_QUESTION[30:midpoint]),
    ]
    docs_df = create_documents_df(spark, rows)
    items_df = benchmark([*BENCHMARK_ITEMS, (0, ORIGINAL_QUESTION)])

    flagged_df = flag_contaminated(docs_df, items_df)

    assert flagged_df.count() == len(rows)
    assert collect_sorted_rows(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "item_id"
    ) == [(n, 2, 0) for n in (None, 3, 5, 5)]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(n,) for n in (None, 1, 2, 4, 5, 6, 7)]


def test_handles_empty_inputs(spark, benchmark):
    assert collect_sorted_rows(
        flag_contaminated(
            create_documents_df(spark, [(1, ORIGINAL_QUESTION)]), benchmark([])
        ),
        "contaminated",
    ) == [(False,)]
    assert collect_sorted_rows(
        flag_contaminated(create_documents_df(spark, [(1, "")]), benchmark()),
        "contaminated",
    ) == [(False,)]
    assert flag_contaminated(create_documents_df(spark, []), benchmark()).isEmpty()


def test_sample_corpus_matches_substring_search(spark, sample_dir):
    tables = archives.read(sample_dir, "documents", "benchmark")
    normalized = {
        name: [(n, " ".join(re.findall(r"\w+", text.lower()))) for n, text, *_ in rows]
        for name, rows in tables.items()
    }
    expected = [
        (n, any(item in text for _, item in normalized["benchmark"]))
        for n, text in sorted(normalized["documents"])
    ]
    assert any(contaminated for _, contaminated in expected)
    assert (
        collect_sorted_rows(
            queries.contaminated_documents(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
