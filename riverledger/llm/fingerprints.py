"""Document fingerprints: bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007).

A sketch is the k smallest hashes of a text's distinct shingles, in ascending order. This is a uniform sample that is
consistent across texts, so sketches can be compared and merged without the texts. A sketch with fewer than k hashes
holds the complete set, so estimates from such sketches are exact. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import materialize
from riverledger.llm.columns import WORD_PATTERN, bind_once
from riverledger.operators.salting import salted_join

# Hashes are uniform in [0, _HASH_RANGE) and are serialized as fixed-width hexadecimal.
_HASH_RANGE = 2.0**63
_HEX_DIGITS_PER_HASH = 16

# Texts are sketched in parts of this many shingles, to limit how many hashes are held and sorted at once.
PART_SHINGLES = 4096


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")


@dataclass(frozen=True)
class BottomK:
    """Column expressions for sketches of `size` hashes. Only sketches built with the same settings are compatible.

    Words are not normalized. A text with fewer than `shingle_words` words is one shingle; one with no words has none.
    """

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs room for two hashes, and a shingle needs a word."
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text. A null text produces an empty sketch."""

        def sketch_words(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))

            def merge_part(acc: Column, part_start: Column) -> Column:
                starts = F.sequence(
                    part_start, F.least(part_start + (PART_SHINGLES - 1), last_start)
                )
                hashes = F.transform(
                    starts,
                    lambda start: F.shiftrightunsigned(
                        F.xxhash64(F.slice(words, start, self.shingle_words)), 1
                    ),
                )
                return self.merge(acc, hashes)

            part_starts = F.sequence(F.lit(1), last_start, F.lit(PART_SHINGLES))
            return F.when(
                F.size(words) > 0, F.aggregate(part_starts, _empty_sketch(), merge_part)
            ).otherwise(_empty_sketch())

        return bind_once(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), sketch_words
        )

    def merge(self, *sketches: Column | str) -> Column:
        """Return the sketch of the union of the underlying shingle sets. Merging is commutative and associative."""
        return F.slice(
            F.sort_array(F.array_distinct(F.concat(*sketches))), 1, self.size
        )

    def distinct_shingles(self, sketch: Column | str) -> Column:
        """Return an unbiased estimate of the distinct shingle count, with relative error of about 1 / sqrt(size - 2)."""
        estimate = F.try_divide(
            F.lit((self.size - 1) * _HASH_RANGE), self._ceiling(sketch)
        )
        return F.coalesce(estimate, F.size(sketch).cast("double"))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Two empty sets have similarity 1."""
        intersection_size = F.size(F.array_intersect(left, right))
        union_size = (
            self._comparable(left, right)
            + self._comparable(right, left)
            - intersection_size
        )
        return F.when(F.size(F.concat(left, right)) == 0, 1.0).otherwise(
            F.try_divide(intersection_size, union_size)
        )

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """Estimate the fraction of the shingles of `part` that also occur in `whole`.

        Returns null if `part` has no shingles, or is so much smaller that none fall in the range sampled by `whole`.
        """
        return F.try_divide(
            F.size(F.array_intersect(part, whole)), self._comparable(part, whole)
        )

    def _ceiling(self, sketch: Column | str) -> Column:
        """Return the k-th smallest hash, up to which the sketch is complete, or null if it holds the full set."""
        return F.get(sketch, self.size - 1)

    def _comparable(self, sketch: Column | str, other: Column | str) -> Column:
        """Count the hashes of `sketch` low enough that `other` would contain them if its text had the shingle."""
        return bind_once(
            self._ceiling(other),
            lambda limit: F.size(
                F.filter(sketch, lambda x: limit.isNull() | (x <= limit))
            ),
        )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch as a fingerprint string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(
            sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS_PER_HASH, "0")
        ),
        "",
    )


def sketch_from_hex(fingerprint: Column | str) -> Column:
    """Parse a fingerprint produced by `sketch_to_hex` back into a sketch."""
    hex_hashes = F.regexp_extract_all(
        fingerprint, F.lit(f".{{{_HEX_DIGITS_PER_HASH}}}"), 0
    )
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), scheme: BottomK = BottomK()
) -> DataFrame:
    """Return each row's `keys`, the `sketch` of its full `text`, and its estimated `distinct_shingles`.

    Equal texts have equal sketches; null, empty and blank texts have an empty sketch. The output has exactly one row
    per input row, including duplicates and rows with null keys. Other columns are ignored. No shuffle is needed.
    """
    sketches = docs.select(*keys, scheme.sketch("text").alias("sketch"))
    return sketches.withColumn("distinct_shingles", scheme.distinct_shingles("sketch"))


def merge_sketches(
    parts: DataFrame, keys: Sequence[str], scheme: BottomK = BottomK()
) -> DataFrame:
    """Merge into one `sketch` per value of `keys`, such as pages into a book or documents into a source.

    The result is exactly the sketch of all the parts' shingles, so duplicate parts have no effect. Null keys form a
    group, and null sketches count as empty. For sizes up to Spark's window group limit threshold (1,000 by default),
    each task keeps only its smallest hashes before the shuffle, regardless of group size.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    merged = (
        parts.select(
            F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
        )
        .withColumn("rank", rank)
        .filter(F.col("rank") <= scheme.size)
        .groupBy("group")
        .agg(F.sort_array(F.collect_set("hash")).alias("sketch"))
    )
    return merged.select(
        "group.*",
        "sketch",
        scheme.distinct_shingles("sketch").alias("distinct_shingles"),
    )


def compare_pairs(
    pairs: DataFrame,
    sketches: DataFrame,
    key: str = "doc_id",
    scheme: BottomK = BottomK(),
) -> DataFrame:
    """Estimate `resemblance` and containment in both directions for each distinct (`one`, `other`) pair.

    Both columns reference a `key` of `sketches`, such as a page and its next crawl, or two sources. Sketches with the
    same key are merged first. No text is read, and a key may appear in any number of pairs. A pair with a null or
    unknown key gets null estimates. Empty `pairs` produces empty output, and other columns are ignored.
    """
    merged = materialize(
        merge_sketches(
            sketches.select(F.col(key).alias("key"), "sketch"), ["key"], scheme
        )
    )
    distinct_pairs = joined = materialize(pairs.select("one", "other").distinct())
    for side, opposite_side in (("one", "other"), ("other", "one")):
        side_sketches = merged.selectExpr(f"key AS {side}", f"sketch AS {side}_sketch")
        joined = salted_join(
            joined,
            side_sketches,
            side,
            "left",
            spread=opposite_side,
            counts=distinct_pairs.groupBy(side).count(),
        )
    left = F.col("one_sketch")
    right = F.col("other_sketch")
    estimates = {
        "resemblance": scheme.resemblance(left, right),
        "one_in_other": scheme.containment(left, right),
        "other_in_one": scheme.containment(right, left),
    }
    has_both = left.isNotNull() & right.isNotNull()
    return joined.select(
        "one",
        "other",
        *(F.when(has_both, value).alias(name) for name, value in estimates.items()),
    )
