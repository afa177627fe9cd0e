"""Near-duplicate detection using a Hamming join on b-bit MinHash signatures, verified on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative, so exact copies add no further cost.
2. A multi-index join clusters the representatives into candidate groups with similar signatures.
3. Only candidate documents are shingled again. Pairs with close signatures are verified on their shingle sets.
4. Large groups connected only by boilerplate are first split by rare shingles, which does not reduce recall.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, materialize
from riverledger.llm.batches import in_small_batches
from riverledger.llm.columns import sanitize_text
from riverledger.llm.documents import deduplicate_by_id, exclude_doc_ids
from riverledger.llm.hamming import HammingIndex, cluster_signatures
from riverledger.llm.kernels import forests, minhash
from riverledger.llm.prefix_filter import split_by_rare_shingles
from riverledger.llm.tiling import build_spanning_edges
from riverledger.operators.components import connected_components
from riverledger.operators.salting import lookup_join

# Approximate number of shingles per block when verifying a candidate group.
BLOCK_SHINGLES = 250_000

# Fixed overhead added to each document's shingle count, which caps the number of documents per block.
_DOCUMENT_WEIGHT = 250


def max_distance_for_similarity(
    similarity: float, symbols: int, bits: int, miss_rate: float
) -> int:
    """Return the smallest Hamming distance that a pair at `similarity` exceeds with probability <= `miss_rate`."""
    mismatch_prob = (1 - similarity) * (1 - 2.0**-bits)
    tail_prob = 0.0
    for distance in range(symbols, 0, -1):
        tail_prob += (
            math.comb(symbols, distance)
            * mismatch_prob**distance
            * (1 - mismatch_prob) ** (symbols - distance)
        )
        if tail_prob > miss_rate:
            return distance
    return 0


@in_small_batches
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    symbols: int = 96,
    bits: int = 16,
    chunk_errors: int = 1,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and `kept`.

    A document's shingles are the distinct n-grams of `shingle_words` words in its `text`, with ASCII letters
    lowercased; a shorter text yields a single shingle. Documents with a Jaccard similarity of at least
    `similarity` share an edge, and groups are the connected components. Every edge is verified. A pair exactly
    at the threshold is missed with probability `miss_rate`, and more similar pairs far less often.

    Texts that are null or contain no words have no shingles and match nothing. Texts are never truncated.
    Rows with the same id are deduplicated, keeping the maximum text. Rows with a null id are not compared
    and are kept with a null `component_id`. Empty input produces empty output. Other columns are ignored,
    regardless of their names.
    """
    if not 0 < similarity <= 1 or not 1 <= bits <= 16 or shingle_words < 1:
        raise ValueError(
            "similarity must be in (0, 1], bits from 1 to 16, and shingle_words at least 1."
        )
    index = HammingIndex(
        symbols,
        max_distance_for_similarity(similarity, symbols, bits, miss_rate),
        chunk_errors,
    )
    sketch_fn = partial(minhash.sketch, width=shingle_words, symbols=symbols, bits=bits)
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text())
    ).toDF("node", "text")

    signatures = materialize(
        texts.mapInArrow(
            partial(sketch_fn, with_sets=False),
            "node long, n_shingles long, signature binary, fingerprint binary",
        )
    )
    representatives = materialize(
        signatures.filter("node IS NOT NULL AND n_shingles > 0")
        .groupBy("fingerprint", "signature")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    )

    clusters = cluster_signatures(representatives.select("node", "signature"), index)
    candidates = LookupTable(
        clusters.selectExpr(
            "explode(array(node, root)) AS node", "root AS group"
        ).distinct()
    )
    members = (
        texts.join(candidates.for_join(), "node")
        .mapInArrow(
            partial(sketch_fn, with_sets=True),
            "node long, group long, n_shingles long, signature binary, shingles binary",
        )
        .withColumn("weight", F.col("n_shingles") + _DOCUMENT_WEIGHT)
    )
    threshold = Fraction(similarity).limit_denominator()
    verify_fn = partial(
        forests.link_tiles, max_distance=index.max_distance, min_similarity=threshold
    )
    split_fn = partial(split_by_rare_shingles, similarity=threshold)
    edges = build_spanning_edges(
        members,
        ["signature", "n_shingles", "shingles"],
        verify_fn,
        BLOCK_SHINGLES,
        split_fn,
    )
    components = connected_components(edges)

    root_lookup = LookupTable(
        representatives.join(components, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(root, node) AS root")
    )
    return lookup_join(
        signatures, root_lookup, "fingerprint", "left", "node"
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "if(root < node, root, node) AS component_id",
        "(root < node) IS NOT TRUE AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return one row of `docs`, with all columns, for each document that `near_duplicate_groups` marks as `kept`."""
    groups = near_duplicate_groups(docs, shingle_words, similarity)
    return exclude_doc_ids(deduplicate_by_id(docs), groups.filter("NOT kept"))
