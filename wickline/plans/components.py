"""Connected components by local contraction.

The method follows Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions" (2018). In each iteration, every node merges into the lowest-ranked node of its
neighbourhood under a random ordering. The graph shrinks geometrically regardless of its diameter,
and a fully contracted component costs nothing in later iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wickline.plans.joins import join_lookup
from wickline.plans.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Convert edges ``(node, other)`` to ``(node, root)``, using each component's minimum as root.

    Root nodes have no row of their own.
    """
    members = component_members(links)
    min_nodes = members.groupBy("root").agg(F.min("node").alias("least"))
    relabeled = join_lookup(members, min_nodes, ["root"]).select(
        "node", col("least").alias("root")
    )
    return relabeled.filter("node != root")


def component_members(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node linked to another; the root is an arbitrary member."""
    edges = materialize(_distinct_edges(links))
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        # Use each seed twice: a hub merges into its lowest-ranked neighbour, then the rest do too.
        contractions.append(
            materialize(_first_neighbours(edges, seed=len(contractions) // 2))
        )
        edges = materialize(
            _distinct_edges(_map_links_to_roots(edges, contractions[-1]))
        )
    if not contractions:
        return edges.toDF("node", "root")
    return materialize(
        reduce(
            lambda acc, mapping: _replace_with_roots(mapping, "root", acc),
            reversed(contractions),
        )
    )


def update_components(members: DataFrame, new_links: DataFrame) -> DataFrame:
    """Update ``component_members`` with new edges, contracting only the roots they connect."""
    merged_roots = component_members(_map_links_to_roots(new_links, members))
    new_members = merged_roots.join(members, "node", "anti")
    return materialize(
        _replace_with_roots(members, "root", merged_roots).unionByName(new_members)
    )


def _distinct_edges(links: DataFrame) -> DataFrame:
    endpoints = ("node", "other")
    normalized = links.filter("node != other").select(
        greatest(*endpoints), least(*endpoints)
    )
    return normalized.toDF(*endpoints).distinct()


def _first_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, root)``, where root is the node or neighbour with the lowest seeded hash."""
    hashes = {name: xxhash64(lit(seed), name) for name in ("node", "other", "first")}
    min_endpoint = when(hashes["node"] < hashes["other"], col("node")).otherwise(
        col("other")
    )
    return (
        edges.select(
            min_endpoint.alias("first"), explode(array("node", "other")).alias("end")
        )
        .groupBy(col("end").alias("node"))
        .agg(min_by("first", hashes["first"]).alias("root"))
    )


def _map_links_to_roots(links: DataFrame, members: DataFrame) -> DataFrame:
    return _replace_with_roots(
        _replace_with_roots(links, "node", members), "other", members
    )


def _replace_with_roots(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``members``, keeping unmatched nodes."""
    joined = df.join(members.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)
