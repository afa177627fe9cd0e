"""Path aggregation by pointer jumping, for graphs in which every `node` has at most one `next` node.

Following one link per join would take as many joins as the longest river has reaches. Instead, each
pass self-joins the previous pass's table, which multiplies the distance covered by the stride. The
table keeps one row per node throughout.

In a highly branched tree, many nodes point to the same node, which skews the join. Large tables therefore
use a stride of 2: a single join whose hot keys are counted and salted. Small tables use fewer, longer passes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import materialize, run_with_metrics
from riverledger.operators.salting import salted_join

# Stride for tables of at most SMALL_NODES nodes, which are small enough that skew cannot overload a task.
STRIDE = 6
SMALL_NODES = 1_000_000


class _TraversalPlan:
    """Stride and join strategy for a traversal, chosen from the graph's node count."""

    def __init__(self, nodes: DataFrame):
        self.is_salted = nodes.count() > SMALL_NODES
        self.stride = 2 if self.is_salted else STRIDE

    def look_ahead(
        self, frontier: DataFrame, table: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Join each `frontier` row to its `next` node in `table`, adding that node's `columns` as `ahead_<column>`.

        Rows whose path has ended join on their own node. The joined values are meaningless, but this
        avoids the skew of a null join key, which would send all such rows to one task.
        """
        lookup = table.selectExpr(
            *(f"{name} AS ahead_{name}" for name in ("node", *columns))
        )
        frontier = frontier.withColumn("ahead_node", F.coalesce("next", "node"))
        if self.is_salted:
            return salted_join(frontier, lookup, "ahead_node", spread="node")
        return frontier.join(lookup, "ahead_node")


def _extend_path_sql(name: str, value: str) -> str:
    return f"if(next IS NULL, {name}, {value}) AS {name}"


def _checkpoint_pass(table: DataFrame, covered_distance: int) -> tuple[DataFrame, bool]:
    """Materialize a pass's table and return it with a flag indicating whether all acyclic paths are complete.

    Any longer acyclic path would have a suffix of `covered_distance` nodes that is already complete.
    This distinguishes cycles from long paths without traversing them further.
    """
    materialized, metrics = run_with_metrics(
        materialize, table, longest=F.expr("max(if(next IS NULL, length, 0))")
    )
    return materialized, metrics["longest"] != covered_distance


def follow_paths(nodes: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
    """Follow every node's path to its end.

    Returns the path's `last` node, its `length` in nodes, and the totals of `sum_columns` along it,
    which are null if any term is null. `next` becomes null unless the path leads into a cycle, in
    which case it is a later node on the path and the other columns are meaningless.
    """
    table = nodes.selectExpr(
        "node", "next", "node AS last", "1L AS length", *sum_columns
    )
    plan, covered_distance = _TraversalPlan(nodes), 1
    while True:
        frontier = table.filter("next IS NOT NULL")
        for _ in range(plan.stride - 1):
            frontier = plan.look_ahead(
                frontier, table, ["next", "last", "length", *sum_columns]
            ).selectExpr(
                "node",
                *(_extend_path_sql(name, f"ahead_{name}") for name in ("next", "last")),
                *(
                    _extend_path_sql(name, f"{name} + ahead_{name}")
                    for name in ("length", *sum_columns)
                ),
            )
        covered_distance *= plan.stride
        table, converged = _checkpoint_pass(
            frontier.unionByName(table.filter("next IS NULL")), covered_distance
        )
        if converged:
            return table


def accumulate_along_paths(nodes: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Sum `sum_columns` over each node and all nodes whose paths lead to it.

    Nodes whose paths lead into a cycle are excluded. After each pass, a node holds the totals of the nodes
    fewer than `covered_distance` hops upstream, and `next` is the node that many hops downstream.
    """
    table = nodes.selectExpr("node", "next", "1L AS length", *sum_columns)
    plan, covered_distance = _TraversalPlan(nodes), 1
    while True:
        frontier = table.selectExpr("*", "array(node) AS stops")
        for _ in range(plan.stride - 1):
            frontier = plan.look_ahead(frontier, table, ["next"]).selectExpr(
                "node",
                _extend_path_sql("next", "ahead_next"),
                _extend_path_sql("stops", "array_append(stops, next)"),
                "length",
                *sum_columns,
            )
        totals = (
            frontier.selectExpr(
                "posexplode(stops) AS (stop, node)", "next", "length", *sum_columns
            )
            .groupBy("node")
            .agg(
                F.expr("max(if(stop = 0, next, null)) AS next"),
                F.expr(f"max(length + stop * {covered_distance}L) AS length"),
                *(F.sum(name).alias(name) for name in sum_columns),
            )
        )
        covered_distance *= plan.stride
        table, converged = _checkpoint_pass(totals, covered_distance)
        if converged:
            return table.filter("next IS NULL").select("node", *sum_columns)


def find_cycle_nodes(traced_paths: DataFrame) -> DataFrame:
    """Find the nodes that lie on a cycle, given the output of `follow_paths`.

    Equal-length jumps permute the nodes of a cycle, while nodes that only lead into it drop out of the
    set of jump targets, farthest first. The jump length is increased until that set stops shrinking.
    """
    table = traced_paths.filter("next IS NOT NULL").select("node", "next")
    previous_count = None
    plan = _TraversalPlan(table)
    while True:
        frontier = table.join(table.selectExpr("next AS node").distinct(), "node")
        for _ in range(plan.stride - 1):
            frontier = plan.look_ahead(frontier, table, ["next"]).selectExpr(
                "node", "ahead_next AS next"
            )
        table, metrics = run_with_metrics(materialize, frontier, size=F.count("*"))
        if metrics["size"] in (0, previous_count):
            return table.select("node")
        previous_count = metrics["size"]
