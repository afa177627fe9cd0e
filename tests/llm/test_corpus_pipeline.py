import random
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from riverledger.execution import materialize
from tests.llm.corpora import create_documents_df, generate_text, collect_sorted_rows


@pytest.fixture
def item():
    return generate_text(random.Random(1), 24)


@pytest.fixture
def data_dir(table, item, tmp_path):
    table("item_id bigint, text string", [(1, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir, item):
    rng = random.Random(2)
    clean_rows = [
        (n, generate_text(rng, 150, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["en", "de", "fr", "en"] * 10)
    ]
    clean_rows += [
        (40, generate_text(rng, 50_000), None, None),
        (None, generate_text(rng, 150)),
    ]
    bad_rows = [
        (50, None),
        (51, ""),
        (52, "12345"),
        (60, clean_rows[0][1]),
        (61, f"{clean_rows[4][1]} more"),
        clean_rows[5],
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, *bad_rows, (70, f"{generate_text(rng, 200)} {item}")]
    )
    columns, ids_by_stage = docs_df.columns, {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        )

    assert ids_by_stage["decontamination"] == Counter(row[0] for row in clean_rows)
    assert ids_by_stage["near_dedup"] == ids_by_stage["decontamination"] + Counter([70])
    assert ids_by_stage["language_id"] == ids_by_stage["near_dedup"] + Counter(
        [5, 60, 61]
    )
    assert (
        set(ids_by_stage["source_mixing"]) <= set(ids_by_stage["decontamination"])
        and max(ids_by_stage["source_mixing"].values()) == 2
    )
    assert ids_by_stage["token_output"] == ids_by_stage["source_mixing"]
    starts, lengths = zip(*collect_sorted_rows(docs_df, "start", "n_tokens"))
    assert starts == tuple(accumulate(lengths[:-1], initial=0))


def test_downstream_stages_handle_null_and_empty_texts(spark, data_dir):
    docs_df = create_documents_df(
        spark, [(1, None, None, None), (2, ""), (3, "two words")]
    )
    ids_by_stage = {
        name: set(collect_sorted_rows(stage(spark, docs_df, data_dir), "doc_id"))
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert ids_by_stage == dict.fromkeys(ids_by_stage, {(1,), (2,), (3,)}) | {
        "source_mixing": {(3,)}
    }


def test_empty_input_returns_empty_result(spark, data_dir):
    create_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, data_dir)
    assert (
        tokens_df.columns == ["doc_id", "start", "n_tokens", "token_ids"]
        and tokens_df.isEmpty()
    )
