"""A multi-index Hamming self-join of b-bit signatures (Norouzi, Punjani and Fleet, 2012).

The distance between two signatures is the number of b-bit symbols in which they differ. Split them into
`m` chunks. If they are within distance `d`, then by the pigeonhole principle some chunk differs in at
most `d // m` symbols. Each signature is therefore indexed once per chunk and per combination of that many
masked symbols, which guarantees that every pair within the distance shares a bucket.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import materialize
from riverledger.llm.kernels import forests
from riverledger.llm.tiling import build_spanning_edges
from riverledger.operators.components import connected_components
from riverledger.operators.salting import salted_join

# Approximate number of signatures per block when comparing bucket members.
BLOCK_SIGNATURES = 1024

_SYMBOL_BYTES = 2


@dataclass(frozen=True)
class HammingIndex:
    """An indexing scheme for signatures of length `symbols` in which all pairs within `max_distance` share a bucket.

    A higher `chunk_errors` gives longer chunks and smaller buckets, at the cost of more keys per signature.
    """

    symbols: int
    max_distance: int
    chunk_errors: int = 1

    def __post_init__(self):
        if min(map(len, self.chunks)) <= self.chunk_errors:
            raise ValueError(
                f"A distance of {self.max_distance} leaves too little of {self.symbols} symbols to index."
            )

    @property
    def chunks(self) -> list[range]:
        """The smallest set of chunks that guarantees one has at most `chunk_errors` mismatches."""
        n_chunks = math.ceil((self.max_distance + 1) / (self.chunk_errors + 1))
        return [
            range(*bounds)
            for bounds in pairwise(
                self.symbols * i // n_chunks for i in range(n_chunks + 1)
            )
        ]

    @property
    def probes(self) -> list[tuple[range, tuple[int, ...]]]:
        """Each chunk paired with each combination of symbol positions to mask in it."""
        return [
            (chunk, masked)
            for chunk in self.chunks
            for masked in combinations(chunk, self.chunk_errors)
        ]

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Return one row per `node` and probe, where `bucket` is a hash of the probe number and the masked chunk."""
        symbol_probes = [
            (chunk.start, len(chunk), *(pos - chunk.start for pos in masked))
            for chunk, masked in self.probes
        ]
        byte_probes_sql = ", ".join(
            f"array{tuple(_SYMBOL_BYTES * value for value in probe)}"
            for probe in symbol_probes
        )
        masked_chunk_sql = "substring(signature, probe[0] + 1, probe[1])"
        for mask_index in range(self.chunk_errors):
            masked_chunk_sql = f"overlay({masked_chunk_sql}, X'{'00' * _SYMBOL_BYTES}', probe[{2 + mask_index}] + 1)"
        return signatures.selectExpr(
            "*", f"posexplode(array({byte_probes_sql})) AS (number, probe)"
        ).selectExpr(f"xxhash64(number, {masked_chunk_sql}) AS bucket", "node")


def cluster_signatures(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the `connected_components` of the graph that links all pairs within the index's distance.

    `signatures` has one row per `node`, with its `signature`. Bucket sizes are counted before signatures are
    joined in, and singleton buckets are dropped. Similar signatures share dozens of buckets, so all buckets
    with the same minimum node are searched as one group, which receives each signature only once.
    """
    n_partitions = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = index.keys(signatures.repartition(n_partitions, "node"))
    buckets = keys.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min("node").alias("group")
    )
    shared_buckets = materialize(buckets.filter("count > 1"))
    group_nodes = (
        salted_join(
            keys, shared_buckets, "bucket", spread="node", counts=shared_buckets
        )
        .select("group", "node")
        .distinct()
    )
    members = group_nodes.join(signatures, "node").withColumn("weight", F.lit(1))
    link_fn = partial(forests.link_tiles, max_distance=index.max_distance)
    return connected_components(
        build_spanning_edges(members, ["signature"], link_fn, BLOCK_SIGNATURES)
    )
