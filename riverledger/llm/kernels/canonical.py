"""Normalize texts to templates: lowercase words with typed placeholders for numbers, names, units and pronouns."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast

from riverledger.llm.kernels.texts import (
    strings_from_buffer,
    slice_batches,
    span_hashes,
    hash_strings,
    to_utf8_buffer,
    hash_windows,
)

# English number words, common units, gendered pronouns, and common sentence starters that are not names.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNITS = """% ° percent degree degrees cent cents dollar dollars euro euros pound pounds yen
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
    mile miles mph kph mg g kg gram grams kilogram kilograms lb lbs oz ounce ounces ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years""".split()
PRONOUNS = "he him his himself she her hers herself".split()
SENTENCE_STARTERS = """after an and as at before but by each find for from how if in is it of on so that the then
    there they this to we what when where which while who why with you""".split()

# Windows are widened to include this many literal words. Otherwise any table of numbers would match any other.
MIN_LITERALS = 4

# Token types. A slot value stores its type in the low bits. Minus signs and slashes must match exactly, like
# literals, but don't count toward MIN_LITERALS because they are so frequent in dates and ranges.
_LITERAL, _NUMBER, UNIT, NAME, _PRONOUN, _DIVIDER = range(6)
TYPE_MASK = 7

_GAP, _LETTER, _DIGIT, _SIGN = range(4)
_BYTE_TYPES = np.full(256, _GAP, np.uint8)
_BYTE_TYPES[[*f"{string.ascii_letters}$%".encode(), *range(128, 256)]] = _LETTER
_BYTE_TYPES[[*string.digits.encode()]] = _DIGIT
_BYTE_TYPES[[*b"+-*/^="]] = _SIGN

_SINGLE_CHAR_TOKEN_PATTERN = r"[\p{Sc}%°\p{Han}\p{Hiragana}\p{Katakana}]"
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM\p{Sc}°]"


class Tokens(NamedTuple):
    """A tokenized batch of texts: template hashes for windowing, slot values (0 for literals), and text offsets."""

    template: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    filled: bool


def _classify_tokens(words: pa.Array, lowered: pa.Array) -> np.ndarray:
    def matches_any(vocabulary: list[str], pattern: str | None = None) -> pa.Array:
        in_vocabulary = pc.is_in(lowered, pa.array(vocabulary, lowered.type))
        return (
            pc.or_(in_vocabulary, pc.match_substring_regex(words, pattern))
            if pattern
            else in_vocabulary
        )

    is_name = pc.and_not(
        pc.match_substring_regex(words, r"^\p{Lu}\p{Ll}"),
        matches_any(SENTENCE_STARTERS),
    )
    type_masks = {
        _NUMBER: matches_any(NUMBER_WORDS, r"^\pN"),
        UNIT: matches_any(UNITS, r"^\p{Sc}"),
        _PRONOUN: matches_any(PRONOUNS),
        _DIVIDER: matches_any(["-", "/"]),
        NAME: is_name,
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in type_masks.values()],
        list(type_masks),
        _LITERAL,
    )


def tokenize_variants(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Tokenize texts into two variants: one with placeholders and one with the original slot values.

    A token is a run of letters, a run of digits, or a sign between two numbers. Consecutive placeholders
    of the same type, as in a full name, are merged into one slot.
    """
    spaced = pc.replace_substring_regex(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " "),
        _SINGLE_CHAR_TOKEN_PATTERN,
        r" \0 ",
    )
    data, text_bounds = to_utf8_buffer(spaced)
    byte_types = _BYTE_TYPES[data]
    between_digits = 1 + np.flatnonzero(
        (byte_types[:-2] == _DIGIT) & (byte_types[2:] == _DIGIT)
    )
    byte_types[between_digits[np.isin(data[between_digits], list(b".,"))]] = _DIGIT
    is_run_boundary = np.ones(len(data) + 1, bool)
    is_run_boundary[1:-1] = byte_types[1:] != byte_types[:-1]
    is_run_boundary[text_bounds] = True
    run_bounds = np.flatnonzero(is_run_boundary)
    token_runs = np.flatnonzero(byte_types[run_bounds[:-1]])
    padded_types = np.pad(byte_types[run_bounds[token_runs]], 1)
    is_text_boundary = np.zeros(len(token_runs) + 1, bool)
    is_text_boundary[np.searchsorted(run_bounds[token_runs], text_bounds)] = True
    between_numbers = (
        (padded_types[:-2] == _DIGIT)
        & (padded_types[2:] == _DIGIT)
        & ~is_text_boundary[:-1]
        & ~is_text_boundary[1:]
    )
    token_runs = token_runs[(padded_types[1:-1] != _SIGN) | between_numbers]
    starts = run_bounds[token_runs]
    ends = run_bounds[token_runs + 1]

    words = strings_from_buffer(data, run_bounds).take(token_runs).dictionary_encode()
    lowered = pc.utf8_lower(words.dictionary)
    codes = words.indices.to_numpy()
    types = _classify_tokens(words.dictionary, lowered).astype(np.uint8)[codes]
    hashes = hash_strings(lowered)[codes]
    filled = Tokens(
        hashes, np.zeros_like(hashes), np.searchsorted(starts, text_bounds), filled=True
    )
    is_group_start = np.ones(len(codes) + 1, bool)
    is_group_start[1:-1] = (
        (types[1:] == _LITERAL)
        | (types[1:] != types[:-1])
        | (starts[1:] - ends[:-1] > 1)
    )
    is_group_start[filled.bounds] = True
    group_starts = np.flatnonzero(is_group_start[:-1])
    types = types[group_starts]
    hashes = np.add.reduceat(hashes, group_starts)
    is_slot = types != _LITERAL
    bounds = np.searchsorted(starts[group_starts], text_bounds)
    template = np.where(is_slot & (types != _DIVIDER), types, hashes)
    return (
        Tokens(
            template,
            (hashes & ~np.uint64(TYPE_MASK) | types) * is_slot,
            bounds,
            filled=False,
        ),
        filled,
    )


def with_families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a `family` column containing the hash of each text's full template."""
    for batch in slice_batches(batches):
        tokens, _ = tokenize_variants(batch["text"])
        hashes = (
            xxhash.xxh3_64_intdigest(tokens.template[start:end]) >> 1
            for start, end in pairwise(tokens.bounds)
        )
        yield batch.append_column("family", pa.array(hashes, pa.int64()))


def _iter_window_keys(
    tokens: Tokens, width: int, widen: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hashed join keys of the windows of `width` tokens.

    If `widen` is set, a window with too few literals is hashed with enough context to reach `MIN_LITERALS`.
    A copy may end on either side, so each left/right split of the missing literals produces its own key.
    """
    hashes = hash_windows(tokens.template, width)
    is_literal = tokens.values == 0
    if is_literal.all():
        yield np.arange(len(hashes)), hashes
        return
    literals_before = np.concatenate([[0], np.cumsum(is_literal)])
    n_missing = MIN_LITERALS - (
        literals_before[width:] - literals_before[: len(hashes)]
    )
    yield np.flatnonzero(n_missing <= 0), hashes[n_missing <= 0]
    if not widen:
        return
    sparse_starts = np.flatnonzero(n_missing > 0)
    literal_positions = np.flatnonzero(is_literal)
    sparse_indices, n_left = np.nonzero(
        np.arange(MIN_LITERALS + 1) <= n_missing[sparse_starts, None]
    )
    starts = sparse_starts[sparse_indices]
    first_literal = literals_before[starts] - n_left
    in_range = (first_literal >= 0) & (
        first_literal + MIN_LITERALS <= len(literal_positions)
    )
    starts = starts[in_range]
    first_literal = first_literal[in_range]
    span_starts = np.minimum(starts, literal_positions[first_literal])
    span_ends = np.maximum(
        starts + width, literal_positions[first_literal + MIN_LITERALS - 1] + 1
    )
    in_one_text = (
        span_ends
        <= tokens.bounds[np.searchsorted(tokens.bounds, span_starts, side="right")]
    )
    yield starts[in_one_text], span_hashes(
        tokens.template, span_starts, span_ends, starts
    )[in_one_text]


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: Tokens,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build one row per window from `hashes` and `starts`, dropping windows that cross a text boundary."""
    row_indices = np.searchsorted(tokens.bounds, starts, side="right") - 1
    slots = tokens.values[starts[:, None] + np.arange(width)].view(np.int64)
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    return (
        batch.drop_columns("text")
        .take(row_indices)
        .append_column("filled", pa.array(np.full(len(starts), tokens.filled)))
        .append_column("n_tokens", pa.array(np.diff(tokens.bounds)[row_indices]))
        .append_column("position", pa.array(starts - tokens.bounds[row_indices]))
        .append_column("window", pa.array(hashes.view(np.int64)))
        .append_column("slots", pa.ListArray.from_arrays(offsets, slots.ravel()))
        .filter(starts + width <= tokens.bounds[row_indices + 1])
    )


def item_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Explode `text` into one row per variant, window of `width` tokens and join key. A shorter text is one window."""
    for batch in slice_batches(batches):
        for tokens, length in product(
            tokenize_variants(batch["text"]), range(MIN_LITERALS, width + 1)
        ):
            for starts, hashes in _iter_window_keys(
                tokens, length, widen=length == width
            ):
                keep_mask = (length == width) | np.isin(
                    starts, tokens.bounds[:-1][np.diff(tokens.bounds) == length]
                )
                yield _build_window_batch(
                    batch, tokens, hashes[keep_mask], starts[keep_mask], length
                )


def suspect_windows(
    batches: Iterable[pa.RecordBatch], widths: list[int], bitmap: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Explode `text` into one row per variant and candidate window, meaning one whose hash prefix is set in `bitmap`."""
    bitmap_bytes = bitmap.value
    shift = np.uint64(64 - (8 * len(bitmap_bytes) - 1).bit_length())
    for batch in slice_batches(batches):
        for tokens, width in product(tokenize_variants(batch["text"]), widths):
            # Narrower windows represent entire items, which have no context to widen into.
            for starts, hashes in _iter_window_keys(
                tokens, width, widen=width == max(widths)
            ):
                prefixes = (hashes >> shift).view(np.int64)
                hits = np.flatnonzero(bitmap_bytes[prefixes >> 3] >> (prefixes & 7) & 1)
                yield _build_window_batch(
                    batch, tokens, hashes[hits], starts[hits], width
                )
