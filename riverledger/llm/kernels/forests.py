"""Reduce the similarity edges within a tile of documents to a spanning forest, with at most one edge per document."""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riverledger.llm.kernels.texts import find_run_bounds, to_utf8_buffer

TILE_KEYS = ("group", "left", "right")


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no tile spans two batches, and yield each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = find_run_bounds(*(rows[name].to_numpy() for name in TILE_KEYS))[:-1]
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
        remainder = rows.slice(bounds[-1]) if len(rows) else None
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _make_jaccard_filter(
    shingles: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a predicate for which candidates have an exact Jaccard similarity of at least `threshold` to a member."""
    _, codes, doc_freqs = np.unique(
        shingles[bounds[0] : bounds[-1]], return_inverse=True, return_counts=True
    )
    shingle_sets = np.split(codes, bounds[1:-1] - bounds[0])
    sizes = np.diff(bounds)
    shared_counts = np.add.reduceat(
        doc_freqs[codes] > 1, bounds[:-1] - bounds[0], dtype=np.int64
    )

    def is_similar(member: int, candidates: np.ndarray) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (sizes[member] + sizes[candidates] - overlap) * threshold.numerator
            )

        # Overlap with the rest of the tile is an upper bound. Count the exact overlap only where the bound passes.
        overlap = np.minimum(shared_counts[member], shared_counts[candidates])
        if (may_match := meets_threshold(overlap)).any():
            in_member = np.zeros(len(doc_freqs), bool)
            in_member[shingle_sets[member]] = True
            overlap[may_match] = [
                np.count_nonzero(in_member[shingle_sets[i]])
                for i in candidates[may_match].tolist()
            ]
        return meets_threshold(overlap)

    return is_similar


def _find_tile_roots(
    signatures: np.ndarray, n_left: int, max_distance: int, verify_fn: Callable | None
) -> np.ndarray:
    """Return the root of each tile member: the lowest index in its connected component.

    The first `n_left` members are compared with the remaining members, or with each other if none remain.
    Pairs that are already connected are skipped.
    """
    roots = np.arange(len(signatures))
    for member in range(min(n_left, len(roots) - 1)):
        start = n_left if n_left < len(roots) else member + 1
        candidates = start + np.flatnonzero(roots[start:] != roots[member])
        candidates = candidates[
            (signatures[candidates] != signatures[member]).sum(axis=1) <= max_distance
        ]
        if verify_fn and len(candidates):
            candidates = candidates[verify_fn(member, candidates)]
        if len(candidates):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[candidates]] = merge_mask[roots[member]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots


def link_tiles(
    batches: Iterable[pa.RecordBatch],
    max_distance: int,
    min_similarity: Fraction | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile as (`group`, `node`, `root`) edges.

    Two members are linked if their signatures differ in at most `max_distance` symbols and, when
    `min_similarity` is given, their `shingles` have at least that Jaccard similarity.
    """
    for rows, tile_bounds in _rebatch_by_tile(batches):
        signatures = (
            to_utf8_buffer(rows["signature"])[0].view(np.uint16).reshape(len(rows), -1)
        )
        on_left = rows["on_left"].to_numpy(zero_copy_only=False)
        if min_similarity is not None:
            data, offsets = to_utf8_buffer(rows["shingles"])
            shingles = data.view(np.uint64)
            bounds = offsets // 8
        roots = np.empty(len(rows), np.int64)
        verify_fn = None
        for start, end in pairwise(tile_bounds.tolist()):
            if min_similarity is not None:
                verify_fn = _make_jaccard_filter(
                    shingles, bounds[start : end + 1], min_similarity
                )
            n_left = np.count_nonzero(on_left[start:end])
            roots[start:end] = start + _find_tile_roots(
                signatures[start:end], n_left, max_distance, verify_fn
            )
        edges = rows.select(["group", "node"]).append_column(
            "root", rows["node"].take(roots)
        )
        yield edges.filter(roots != np.arange(len(rows)))
