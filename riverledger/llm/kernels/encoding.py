"""Encode texts as token ids with the `tokenizers` library, and compute their checksums."""

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from riverledger.llm.kernels.texts import (
    strings_from_buffer,
    slice_batches,
    hash_strings,
    to_utf8_buffer,
)

# A worker clears its cache once the cached pieces and their ids exceed this many bytes.
MEMO_BYTES = 2**25
_MEMO_SLOTS = 2**22

# Uncached pieces are concatenated in groups of this size per tokenizer call, which halves the time per piece.
_PIECES_PER_CALL = 32

_BYTES = np.arange(256)
_IS_LETTER = (ord("a") <= (_BYTES | 32)) & ((_BYTES | 32) <= ord("z"))
# Covers ASCII whitespace and the UTF-8 lead bytes of Unicode whitespace.
_MAY_BE_WHITESPACE = (_BYTES <= 32) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def is_word_separable_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, which encodes each word independently of its context."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and line feeds followed by non-whitespace, with one extra entry for the end offset."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = ((data[:-1] == 32) | (data[:-1] == 10)) & ~_MAY_BE_WHITESPACE.take(
        data[1:]
    )
    return is_start


class CachingEncoder:
    """A tokenizer wrapper that caches ids per word and produces the same ids as encoding each full text."""

    def __init__(self, definition: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = by_word
        self.special = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        if not self.by_word or any(
            pc.any(pc.match_substring(texts, token)).as_py() for token in self.special
        ):
            return pa.array(self._ids(texts), pa.list_(pa.int32()))
        # The byte-level pre-tokenizer always splits before a word's leading whitespace and after a run of letters.
        data, bounds = to_utf8_buffer(texts)
        is_boundary = _find_word_starts(data)
        is_letter = _IS_LETTER.take(data)
        # Trailing whitespace in one text must not start the first word of the next.
        is_boundary[bounds[bounds > 0] - 1] = False
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        is_boundary[bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        ids = self._remembered(strings_from_buffer(data, piece_bounds))
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(piece_bounds, bounds)), ids.values
        )

    def _ids(self, texts: pa.Array) -> Iterator[list[int]]:
        return (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )

    def _forget(self) -> None:
        self.pieces, self.piece_ids = pa.array([""], pa.large_string()), pa.array(
            [[]], pa.list_(pa.int32())
        )
        self.slots = np.zeros(_MEMO_SLOTS, np.int32)

    def _remembered(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's ids, encoding cache misses. Each hash slot points to the last piece encoded for it."""
        if self.pieces.nbytes + self.piece_ids.nbytes > MEMO_BYTES:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        slots = hash_strings(dict_encoded.dictionary).view(np.int64) % _MEMO_SLOTS
        cache_indices = self.slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self.pieces.take(cache_indices), dict_encoded.dictionary)
        )
        cache_indices[misses] = self.slots[slots[misses]] = len(
            self.pieces
        ) + np.arange(len(misses))
        uncached_pieces = dict_encoded.dictionary.take(misses)
        self.pieces = pa.concat_arrays([self.pieces, uncached_pieces])
        self.piece_ids = pa.concat_arrays(
            [self.piece_ids, self._encode_pieces(uncached_pieces)]
        )
        return self.piece_ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Concatenate word-initial pieces for encoding, then split the ids back per piece using token byte lengths."""
        data, bounds = to_utf8_buffer(pieces)
        joins_previous = _find_word_starts(data)[bounds] & (
            np.diff(bounds, append=0) > 1
        )
        joins_previous[::_PIECES_PER_CALL] = False
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(strings_from_buffer(data, bounds[~joins_previous]))
            ),
            np.int32,
        )
        offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), bounds, side="right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def encode_shard(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its `offset` in the task's token stream, `n_tokens`, and `token_ids` ending in `end_id`.

    `tokenizer` holds the `CachingEncoder` constructor arguments. A worker reuses its copy of a broadcast value
    across tasks, so the encoder is cached there.
    """
    worker_state, tokens_written = tokenizer.value, 0
    for batch in slice_batches(batches):
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(**worker_state)
        ids = worker_state["encoder"].encode(batch["text"])
        id_offsets = ids.offsets.to_numpy()
        values = np.insert(ids.flatten().to_numpy(), id_offsets[1:], end_id)
        bounds = id_offsets + np.arange(len(id_offsets))
        yield (
            batch.drop_columns("text")
            .append_column("offset", pa.array(tokens_written + bounds[:-1]))
            .append_column("n_tokens", pa.array(np.diff(bounds)))
            .append_column(
                "token_ids", pa.ListArray.from_arrays(bounds.astype(np.int32), values)
            )
        )
        tokens_written += len(values)


def checksums(token_ids: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list of ids, serialized as little-endian unsigned 32-bit integers."""
    values = token_ids.values.to_numpy().astype("<u4")
    bounds = token_ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in pairwise(bounds)], pa.int64()
    )
