"""Count phrases within chunks in two stages: partial counts per batch of the chunk dictionary, then a global merge.

Most phrases are short and occur once, so one row per phrase would be mostly overhead. Partial counts are shuffled
in blocks instead, each holding the compressed phrases and counts for one language, phrase length and bucket.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from riverledger.llm.kernels.chunks import BOUNDARY_MARKERS, STOP, append_suffix
from riverledger.llm.kernels.texts import (
    strings_from_buffer,
    find_run_bounds,
    hash_strings,
    to_utf8_buffer,
    hash_windows,
)

BLOCK_SCHEMA = (
    "lang string, n_words bigint, bucket bigint, phrases binary, counts binary"
)

# Approximate batch size for counting chunks, and the number of partial counts to buffer before aggregating.
SHARE_BYTES = 2**22
WAITING_COUNTS = 2**21


def _rebatch_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into single-language batches of about `SHARE_BYTES`. The input must be sorted by `lang`."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start, end in pairwise(
            find_run_bounds(batch["lang"].dictionary_encode().indices.to_numpy())
        ):
            if buffer and (
                buffer[0]["lang"][0] != batch["lang"][start]
                or sum(b.nbytes for b in buffer) > SHARE_BYTES
            ):
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
    if buffer:
        yield pa.concat_batches(buffer)


def _count_distinct_phrases(
    ids: np.ndarray,
    is_last: np.ndarray,
    starts: np.ndarray,
    weights: np.ndarray,
    longest: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with one start index and the total weight of every distinct phrase of that length.

    Phrases never extend past a word flagged in `is_last`. Each phrase is keyed by the rank of its prefix and the id
    of its last word, so keys cannot collide.
    """
    ranks = np.zeros(len(starts), np.int64)
    for length in range(1, longest + 1):
        if not len(starts):
            return
        keys = ranks * len(ids) + ids[starts + length - 1]
        order = np.argsort(keys)
        starts = starts[order]
        weights = weights[order]
        group_bounds = find_run_bounds(keys[order])
        yield length, starts[group_bounds[:-1]], np.add.reduceat(
            weights, group_bounds[:-1]
        )
        can_extend = ~is_last[starts + length - 1]
        ranks = np.repeat(np.arange(len(group_bounds) - 1), np.diff(group_bounds))[
            can_extend
        ]
        starts = starts[can_extend]
        weights = weights[can_extend]


def _iter_count_blocks(
    batch: pa.RecordBatch, longest: int, buckets: int
) -> Iterator[tuple[int, int, bytes, bytes]]:
    data, chunk_bounds = to_utf8_buffer(batch["chunk"])
    is_marker = BOUNDARY_MARKERS[data] != 0
    markers = np.flatnonzero(is_marker)
    words = strings_from_buffer(
        data[~is_marker], np.append(0, markers - np.arange(len(markers)))
    ).dictionary_encode()
    ids = words.indices.to_numpy()
    vocabulary = words.dictionary
    hashes = hash_strings(vocabulary)[ids]
    delimited_words = pa.concat_arrays(
        [append_suffix(vocabulary, " "), append_suffix(vocabulary, "\n")]
    )

    n_owned = batch["owns"].to_numpy()
    starts = np.arange(n_owned.sum()) + np.repeat(
        np.searchsorted(markers, chunk_bounds[:-1]) - np.cumsum(n_owned) + n_owned,
        n_owned,
    )
    weights = np.repeat(batch["frequency"].to_numpy(), n_owned)
    compress = zstandard.ZstdCompressor().compress
    yield 0, 0, compress(b"\n"), compress(weights.sum().tobytes())
    for length, phrase_starts, counts in _count_distinct_phrases(
        ids, data[markers] == STOP, starts, weights, longest
    ):
        bucket = (hash_windows(hashes, length)[phrase_starts] >> 32) % buckets
        order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
        bucket = bucket[order]
        counts = counts[order]
        word_ids = ids[phrase_starts[order, None] + np.arange(length)]
        word_ids[:, -1] += len(vocabulary)
        lines, bounds = to_utf8_buffer(delimited_words.take(word_ids.ravel()))
        for start, end in pairwise(find_run_bounds(bucket)):
            bucket_lines = lines[bounds[start * length] : bounds[end * length]]
            yield length, int(bucket[start]), compress(bucket_lines), compress(
                counts[start:end].tobytes()
            )


def count_in_chunks(
    batches: Iterable[pa.RecordBatch], longest: int, buckets: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    """Yield count blocks for phrases starting in the first `owns` words of each `chunk`, weighted by `frequency`.

    The empty phrase is counted once per word. Languages missing from `buckets` use its smallest bucket count.
    """
    min_buckets = min(buckets.values(), default=1)
    for batch in _rebatch_by_language(batches):
        columns = list(
            zip(
                *_iter_count_blocks(
                    batch, longest, buckets.get(batch["lang"][0].as_py(), min_buckets)
                )
            )
        )
        lang = pa.repeat(batch["lang"][0], len(columns[0]))
        yield pa.record_batch(
            [lang, *map(pa.array, columns)],
            ["lang", "n_words", "bucket", "phrases", "counts"],
        )
    pa.default_memory_pool().release_unused()


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(tables)
        .group_by("phrase", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"})


def merge_phrase_counts(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Merge the blocks of one language, length and bucket, keeping each `phrase` with `count` >= `min_count`."""
    tables = []
    n_buffered = 0
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        lines, counts = (
            b"".join(map(decompress, batch[name].to_pylist()))
            for name in ("phrases", "counts")
        )
        data = np.frombuffer(lines, np.uint8)
        phrases = strings_from_buffer(
            data, np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        ).cast(pa.string())
        tables.append(
            pa.table({"phrase": phrases, "count": np.frombuffer(counts, np.int64)})
        )
        if (n_buffered := n_buffered + len(phrases)) > WAITING_COUNTS:
            tables, n_buffered = [_sum_counts(tables)], 0
    for frequent in (
        _sum_counts(tables).filter(pc.field("count") >= min_count).to_batches()
    ):
        group_keys = batch.select(["lang", "n_words"]).take(
            np.zeros(frequent.num_rows, np.int64)
        )
        with_phrase = group_keys.append_column(
            "phrase", pc.ascii_rtrim(frequent["phrase"], "\n")
        )
        yield with_phrase.append_column("count", frequent["count"])
