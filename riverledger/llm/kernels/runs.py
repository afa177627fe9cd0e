"""Detect periodic runs (tandem repeats) in texts encoded as sequences of word ids."""

import re
from collections.abc import Iterable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riverledger.llm.kernels.texts import find_run_bounds, slice_batches, span_hashes

Run = tuple[int, int, int]

_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

_WHITESPACE = " \t\n\v\f\r"
_WORD_AFTER_SPACE_PATTERN = re.compile(f"[{_WHITESPACE}]*[^{_WHITESPACE}]+")


def find_candidate_segments(
    ids: np.ndarray, row_indices: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[slice]:
    """Yield segments of at least `min_length` words in which every word occurs at least `min_repeats` times.

    Every word in a run occurs that often within the run, so a rarer word cannot belong to one and splits its segment.
    Splitting can make other words rare, so the process repeats. Each iteration handles all rows at once and revisits
    only the segments split by the previous one.
    """
    positions = np.arange(len(ids))
    segments = row_indices.astype(np.int64)
    while len(positions):
        _, inverse, counts = np.unique(
            segments * len(ids) + ids[positions],
            return_inverse=True,
            return_counts=True,
        )
        is_frequent = counts[inverse] >= min_repeats
        sizes = np.bincount(segments)
        positions = positions[is_frequent]
        segments = segments[is_frequent]
        bounds = find_run_bounds(segments, positions - np.arange(len(positions)))
        starts, lengths = bounds[:-1], np.diff(bounds)
        is_long = lengths >= min_length
        is_unsplit = lengths == sizes[segments[starts]]
        for start, length in zip(
            positions[starts[is_long & is_unsplit]], lengths[is_long & is_unsplit]
        ):
            yield slice(int(start), int(start + length))
        is_pending = np.repeat(is_long & ~is_unsplit, lengths)
        positions = positions[is_pending]
        segments = np.repeat(np.arange(len(lengths)), lengths)[is_pending]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    offset, end = 0, min(len(left), len(right))
    while offset < end:
        window_end = min(4 * offset + 64, end)
        if len(
            mismatches := np.flatnonzero(
                left[offset:window_end] != right[offset:window_end]
            )
        ):
            return offset + int(mismatches[0])
        offset = window_end
    return end


def find_runs_by_lag(
    ids: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[Run]:
    """Yield the start, length and period of each run in a segment, in ascending order of period.

    At a lag equal to its period, a run matches itself over a span that covers at least one aligned block of half the
    minimum span length. A segment of m words therefore needs about m log m block hash comparisons, and each hit is
    then extended word by word. A hit inside a known run has that run's shorter period (Fine and Wilf, 1965) and is
    skipped.
    """
    covered_until = np.zeros(len(ids), np.int64)
    max_period = len(ids) // min_repeats
    # Batch the lags between consecutive powers of 16; each batch has fewer than three blocks per word in total.
    for min_lag in (16**power for power in range((max_period.bit_length() + 3) // 4)):
        lags = np.arange(min_lag, min(16 * min_lag, max_period + 1))
        widths = (np.maximum(min_length, min_repeats * lags) - lags) // 2
        n_blocks = (len(ids) - lags) // widths
        lags = np.repeat(lags, n_blocks)
        widths = np.repeat(widths, n_blocks)
        starts = (
            np.arange(len(lags)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        ) * widths
        pair_starts = np.stack([starts, starts + lags])
        block_hashes, lagged_hashes = span_hashes(
            ids.astype(np.uint64), pair_starts, pair_starts + widths, pair_starts
        )
        hits = (block_hashes == lagged_hashes) & (
            covered_until[starts] < starts + 2 * lags
        )
        for pos, lag in zip(starts[hits].tolist(), lags[hits].tolist()):
            if covered_until[pos] < pos + 2 * lag:
                start = pos - _common_prefix_length(
                    ids[:pos][::-1], ids[: pos + lag][::-1]
                )
                end = pos + lag + _common_prefix_length(ids[pos:], ids[pos + lag :])
                if (
                    end - start >= max(min_length, min_repeats * lag)
                    and covered_until[start] < end
                ):
                    np.maximum(
                        covered_until[start:end], end, out=covered_until[start:end]
                    )
                    yield start, end - start, lag


def find(
    batches: Iterable[pa.RecordBatch], min_length: int, min_repeats: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `n_words`, `runs` sorted by start and period, and the `collapsed` words without repeats."""
    for batch in slice_batches(batches):
        tokens = pc.ascii_split_whitespace(batch["text"].cast(pa.string()))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word)
        row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        ids, bounds = words.dictionary_encode().indices.to_numpy(), np.searchsorted(
            row_indices, range(batch.num_rows + 1)
        )

        runs: list[list[Run]] = [[] for _ in pairwise(bounds)]
        keep_mask = np.ones(len(ids), bool)
        for segment in find_candidate_segments(
            ids, row_indices, min_length, min_repeats
        ):
            row_index = row_indices[segment.start]
            for start, length, period in find_runs_by_lag(
                ids[segment], min_length, min_repeats
            ):
                runs[row_index].append(
                    (segment.start - int(bounds[row_index]) + start, length, period)
                )
                keep_mask[segment][start + period : start + length] = False

        remaining_words = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(keep_mask))[bounds].astype(np.int32),
            words.filter(keep_mask),
        )
        sorted_runs = [
            sorted(row_runs, key=lambda run: (run[0], run[2])) for row_runs in runs
        ]
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(np.diff(bounds)))
            .append_column("runs", pa.array(sorted_runs, pa.list_(_RUN_TYPE)))
            .append_column("collapsed", pc.binary_join(remaining_words, " "))
        )


def collapse_repeats(texts: pa.Array, min_length: int, min_repeats: int) -> pa.Array:
    """Remove each run's repeated words and the whitespace before them. Texts without a run become null."""

    def collapse_text(text: str, runs: list[dict]) -> str:
        body = text.rstrip(_WHITESPACE)
        words = _WORD_AFTER_SPACE_PATTERN.findall(body)
        keep_mask = np.ones(len(words), bool)
        for run in runs:
            keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = (
                False
            )
        return "".join(compress(words, keep_mask)) + text[len(body) :]

    run_batches = find([pa.record_batch({"text": texts})], min_length, min_repeats)
    runs = (row_runs for batch in run_batches for row_runs in batch["runs"].to_pylist())
    collapsed = [
        collapse_text(text.as_py(), row_runs) if row_runs else None
        for text, row_runs in zip(texts, runs, strict=True)
    ]
    return pa.array(collapsed, pa.string())
