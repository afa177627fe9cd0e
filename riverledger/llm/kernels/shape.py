"""Extract language-independent surface features from text."""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riverledger.llm.kernels.texts import slice_batches

# Character classes. The fraction of a text's bytes in each class is a feature.
_CHAR_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "other_signs": b"\"'()+-/=@[\\]^_`{}~",
    "non_ascii": bytes(range(128, 256)),
}
_CHAR_CLASS_MASKS = np.array(
    [[byte in chars for byte in range(256)] for chars in _CHAR_CLASSES.values()], float
)

FEATURE_NAMES = (
    *_CHAR_CLASSES,
    "short_words",
    "long_words",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
    "unfinished_lines",
    "log_words",
    "log_word_length",
    "log_line_length",
    "log_pair_uses",
    "log_line_uses",
)


def _extract_features(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_unique_bigrams = len(set(pairwise(words))) + 1
    n_unique_lines = len(set(lines))
    fractions = [
        *(
            _CHAR_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        np.count_nonzero(lengths <= 3) / len(words),
        np.count_nonzero(lengths >= 20) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        1 - len(word_counts) / len(words),
        1 - n_unique_bigrams / len(words),
        1 - n_unique_lines / len(lines),
        sum(line[-1] not in b".!?\"'" for line in lines) / len(lines),
    ]
    ratios = [
        len(words),
        lengths.sum() / len(words),
        len(words) / len(lines),
        len(words) / n_unique_bigrams,
        len(lines) / n_unique_lines,
    ]
    # Square-root and log transforms stabilize the variance, so small fractions of rare characters still matter.
    return [*map(math.sqrt, fractions), *map(math.log, ratios)]


def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `text` with a `features` vector in `FEATURE_NAMES` order, or null if the text has no words."""
    for batch in slice_batches(batches):
        features = map(
            _extract_features, batch["text"].cast(pa.large_binary()).to_pylist()
        )
        yield batch.drop_columns("text").append_column(
            "features", pa.array(features, pa.list_(pa.float32()))
        )
