"""Graph operators whose iteration count is logarithmic in the length of the longest path.

Each iteration is checkpointed. The operators run to convergence, so results are exact.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gridsheaf.operators import shortcuts
from gridsheaf.plans.joins import prepare_for_skew_join
from gridsheaf.plans.projections import named
from gridsheaf.plans.scratch import checkpoint

# Pickle the executor-side code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(shortcuts)


def connected_components(
    edges_df: DataFrame, slab_rows: int = shortcuts.LOCAL_BATCH_ROWS
) -> DataFrame:
    """Label each node with its component's minimum node, given a non-null two-column edge list.

    Returns ``node`` and ``component`` for every node, including those with only a self-loop.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each step is a min aggregation and a join, so no task has to hold
    all neighbours of a high-degree node.
    """
    edges_df = checkpoint(edges_df.toDF("node", "lower"))
    nodes_df = edges_df.selectExpr("explode(array(node, lower)) AS node").distinct()
    contract_partition = partial(shortcuts.contract_links, slab_rows=slab_rows)
    while True:
        edges_df = checkpoint(
            edges_df.mapInArrow(contract_partition, edges_df.schema).distinct()
        )
        if _is_star_forest(edges_df):
            labelled_df = nodes_df.join(edges_df.hint("merge"), "node", "left")
            return labelled_df.selectExpr("node", "coalesce(lower, node) AS component")
        edges_df = _small_star(_large_star(edges_df))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges_df.groupBy("node").agg(*named(least="min(lower)"))
    ).hint("merge")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "lower")
    return edges_df.join(min_neighbours_df, "lower", "left").selectExpr(
        "node", "coalesce(least, lower) AS lower"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        edges_df.join(_min_neighbours(edges_df), "node")
        .selectExpr("IF(lower = least, node, lower) AS node", "least AS lower")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "posexplode(array(lower, node)) AS (is_greater, node)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *named(n_links="count(*)", n_lesser="sum(is_greater)")
    )
    return degrees_df.where("n_lesser > 0 AND n_links > 1").isEmpty()


def find_roots(
    parents_df: DataFrame, slab_rows: int = shortcuts.LOCAL_BATCH_ROWS
) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` using pointer doubling.

    ``parents_df`` has two bigint columns: a unique node ID and its parent ID. A parent is valid
    only if it exists and has a smaller ID, which rules out cycles. Nodes without one are roots.
    """
    parents_df = checkpoint(parents_df.toDF("node", "parent"))
    known_nodes_df = parents_df.selectExpr("node AS parent", "true AS known").hint(
        "merge"
    )
    ancestors_df = parents_df.join(known_nodes_df, "parent", "left").selectExpr(
        "node", "IF(known AND parent < node, parent, node) AS ancestor"
    )
    # Paths mostly consist of nearby IDs, so co-locate those in the same local batch.
    colocated_df = (
        ancestors_df.selectExpr(
            "*", "IF(ancestor = node, 0L, 1L) AS depth", "ancestor = node AS at_root"
        )
        .repartition(*named(stretch="shiftright(node, 16)"))
        .sortWithinPartitions("node")
    )
    paths_df = colocated_df.mapInArrow(
        partial(shortcuts.climb_chains, slab_rows=slab_rows), colocated_df.schema
    )
    while True:
        paths_df = checkpoint(paths_df)
        if paths_df.where("NOT at_root").isEmpty():
            return paths_df.selectExpr("node", "ancestor AS root", "depth")
        paths_df = paths_df.where("at_root").unionByName(_jump_pointers(paths_df))


def _jump_pointers(paths_df: DataFrame) -> DataFrame:
    """Point each node whose root is still unresolved at its ancestor's ancestor."""
    ancestors_df = paths_df.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, at_root) AS above"
    )
    return (
        paths_df.where("NOT at_root")
        .join(ancestors_df.hint("merge"), "ancestor")
        .selectExpr(
            "node", "above.ancestor", "depth + above.depth AS depth", "above.at_root"
        )
    )
