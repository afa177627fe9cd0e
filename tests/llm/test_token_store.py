import json
import os
import random
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from riverledger.llm import queries, token_store
from riverledger.llm.kernels import encoding
from riverledger.llm.token_store import (
    TokenStoreLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests import archives
from tests.llm.corpora import create_documents_df, generate_text, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "\x00",
    "'",
    "'s",
    "ll",
    "a",
    "Be",
]
EDGE_CASE_FRAGMENTS += ["é", "7", ".", "!!", "漢", "😀", "—", "<|", "<|endoftext|>"]


def get_tokenizer_path(name=token_store.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path()))


@pytest.fixture(scope="module")
def encoder():
    tokenizer_json = get_tokenizer_path().read_text("utf-8")
    assert encoding.is_word_separable_bpe(json.loads(tokenizer_json))
    return encoding.CachingEncoder(tokenizer_json, by_word=True)


def expected_rows(tokenizer, rows):
    sorted_docs = sorted(
        ((doc_id, text or "") for doc_id, text, *_ in rows),
        key=lambda row: (row[0] is not None, *row),
    )
    ids_per_doc = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for _, text in sorted_docs
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (start, doc_id, len(token_ids), token_ids)
        for (doc_id, _), token_ids, start in zip(sorted_docs, ids_per_doc, offsets)
    ]


def read_stored_rows(spark, store_dir):
    return collect_sorted_rows(
        read_tokens(spark, str(store_dir)), "start", "doc_id", "n_tokens", "token_ids"
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_trailing_whitespace_encoding_is_independent_of_next_text(library, encoder):
    texts = ["", "\n\n", "0", "a\n\n", "", "b ", "c"]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_full_cache_and_slot_collisions_do_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 9000)
    monkeypatch.setattr(encoding, "_MEMO_SLOTS", 16)
    small_cache_encoder = encoding.CachingEncoder(
        get_tokenizer_path().read_text("utf-8"), by_word=True
    )
    rng = random.Random(1)
    for text in (generate_text(rng, 100) for _ in range(20)):
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            library.encode(text).ids
        ]


@pytest.mark.usefixtures("several_shards")
def test_round_trips_edge_case_rows_and_rejects_overwrite(spark, library, tmp_path):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, 30)) for n in rng.sample(range(-50, 10**12), 40)]
    rows += [
        (1, None),
        (2, ""),
        (3, "b"),
        (3, "a"),
        (3, "a"),
        (None, "no id"),
        (4, generate_text(rng, 200_000, "fr")),
    ]
    write_tokens(create_documents_df(spark, rows), str(tmp_path / "store"))
    assert read_stored_rows(spark, tmp_path / "store") == expected_rows(library, rows)
    assert token_store.read_shards(spark, str(tmp_path / "store")).count() > 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(create_documents_df(spark, rows), str(tmp_path / "store"))


@pytest.mark.parametrize(
    ("id_encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_encoding_row_groups_and_page_indexes_follow_layout(
    spark, library, tmp_path, id_encoding, stored_as
):
    rng = random.Random(3)
    rows = [(n, generate_text(rng, 200)) for n in range(400)]
    layout = TokenStoreLayout(
        id_encoding, row_group_bytes=40_000, page_bytes=8000, page_rows=4
    )
    write_tokens(
        create_documents_df(spark, rows), str(tmp_path / "store"), layout=layout
    )

    (file,) = (tmp_path / "store/tokens").glob("*.parquet")
    row_groups = [
        pq.read_metadata(file).row_group(n)
        for n in range(pq.read_metadata(file).num_row_groups)
    ]
    assert (
        len(row_groups) > 3
        and max(group.column(4).total_compressed_size for group in row_groups) < 80_000
    )
    assert all(stored_as in group.column(4).encodings for group in row_groups)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    assert pq.read_table(file)["token_ids"].to_pylist() == [
        ids for *_, ids in expected_rows(library, rows)
    ]


@pytest.mark.usefixtures("several_shards")
def test_supports_range_reads_predicate_pushdown_and_column_pruning(
    spark, library, tmp_path, capsys
):
    rng = random.Random(4)
    store_dir = str(tmp_path / "store")
    rows = [(n, generate_text(rng, 20)) for n in range(60)]
    write_tokens(create_documents_df(spark, rows), store_dir)
    token_stream = list(
        chain.from_iterable(ids for *_, ids in expected_rows(library, rows))
    )

    for start, stop in [
        (0, 1),
        (70, 1900),
        (len(token_stream) - 5, len(token_stream) + 5),
        (9, 9),
    ]:
        slices = collect_sorted_rows(
            read_token_range(spark, store_dir, start, stop), "start", "token_ids"
        )
        assert (
            list(chain.from_iterable(ids for _, ids in slices))
            == token_stream[start:stop]
        )
    read_tokens(spark, store_dir).filter("doc_id = 7").select(
        "start", "n_tokens"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_shard_count_scales_to_keep_shard_size_bounded(spark, library, tmp_path):
    rng = random.Random(5)
    store_dir = str(tmp_path / "store")
    rows = [(n, generate_text(rng, 20)) for n in range(600)]
    expected_shard_count = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout = TokenStoreLayout(
        shard_text_bytes=sum(len(text.encode()) for _, text in rows)
        // expected_shard_count
        + 1
    )
    write_tokens(create_documents_df(spark, rows), store_dir, layout=layout)

    shard_sizes = [
        shard.n_docs for shard in token_store.read_shards(spark, store_dir).collect()
    ]
    assert (
        len(shard_sizes) == expected_shard_count
        and max(shard_sizes) < 2 * len(rows) / expected_shard_count
    )
    assert read_stored_rows(spark, store_dir) == expected_rows(library, rows)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tmp_path):
    tokenizer_path = str(get_tokenizer_path("word_bpe_49k.json"))
    rows = [(1, "Some  Words, and\nmore"), (2, None)]
    write_tokens(
        create_documents_df(spark, rows), str(tmp_path / "store"), tokenizer_path
    )
    assert read_stored_rows(spark, tmp_path / "store") == expected_rows(
        Tokenizer.from_file(tokenizer_path), rows
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.round_trip_token_store(create_documents_df(spark, [])).isEmpty()


def test_token_digests_match_reference_on_sample_data(spark, library, sample_dir):
    rows = expected_rows(library, archives.read(sample_dir, "documents")["documents"])
    expected = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in rows]
    assert (
        collect_sorted_rows(
            queries.token_digests(spark, sample_dir),
            "start",
            "doc_id",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
