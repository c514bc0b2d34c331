"""Connected components by hooking, pointer jumping and contraction, in a logarithmic number of iterations.

Neighbours are aggregated rather than collected into adjacency lists, and labels use a broadcast or salted join, so
high-degree nodes do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from tillsight.operators.joins import Lookup
from tillsight.sources.scratch import materialize_to_storage


def relabel(df: DataFrame, column: str, components: Lookup) -> DataFrame:
    """Replace the node IDs in a column with their component IDs; nodes missing from the lookup are unchanged."""
    joined_df = components.add_to(
        df.select(struct("*").alias("row"), col(column).alias("node"))
    )
    return joined_df.select(
        col("row").withField(column, coalesce("component", "node")).alias("row")
    ).select("row.*")


def _compress_paths(pointers_df: DataFrame) -> Lookup:
    """Point every node of a forest at its root by pointer jumping, halving the depth in each iteration."""
    while True:
        parents = Lookup.of(pointers_df, "node")
        jumped_df = materialize_to_storage(
            relabel(
                parents.rows.withColumn("parent", col("component")),
                "component",
                parents,
            )
        )
        if jumped_df.filter("parent != component").isEmpty():
            return parents
        pointers_df = jumped_df.drop("parent")


def connected_components(pairs_df: DataFrame, existing: Lookup | None = None) -> Lookup:
    """Map each non-root ``node`` in the edges ``a``-``b`` to its ``component``, labelled by its smallest node ID.

    To update an earlier result incrementally, pass it as `existing` and express the new edges in its component IDs.
    """
    edges_df = materialize_to_storage(pairs_df.select("a", "b").filter("a != b"))
    labels_df = (
        edges_df.toDF("node", "component").limit(0)
        if existing is None
        else existing.rows
    )
    while not edges_df.isEmpty():
        pointers_df = edges_df.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("component")
        )
        roots = _compress_paths(pointers_df)
        labels_df = relabel(labels_df, "component", roots).unionByName(roots.rows)
        edges_df = materialize_to_storage(
            relabel(relabel(edges_df, "a", roots), "b", roots)
            .filter("a != b")
            .distinct()
        )
    return Lookup.of(labels_df, "node")
