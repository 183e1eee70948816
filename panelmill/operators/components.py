"""Connected components by iterative graph contraction.

Each pass maps every node to the minimum of itself and its neighbours and relabels the edges, until none remain.
Passes alternate between two orderings. Ordering by value lets a large component keep its smallest node as the
representative and merge all its neighbours at once. Ordering by a reseeded hash shrinks any graph, including long
chains, by a constant factor on average, so the number of passes is logarithmic. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.execution import materialize, materialize_to_parquet, with_join_hint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another in a two-column edge list.

    Each component is labelled deterministically with one of its nodes.
    """
    edges_df = _deduplicate_edges(edges_df.toDF("a", "b"))
    labels_df = edges_df.toDF("node", "component").limit(0)
    contractions = []
    while edge_count := edges_df.count():
        mapping_df = materialize(
            _find_min_neighbours(edges_df, pass_no=len(contractions))
        )
        max_nodes = 2 * edge_count
        contractions.append((mapping_df, max_nodes))
        lookup_df = with_join_hint(mapping_df, max_nodes)
        relabelled_df = edges_df.join(lookup_df.toDF("a", "new_a"), "a").join(
            lookup_df.toDF("b", "new_b"), "b"
        )
        edges_df = _deduplicate_edges(
            relabelled_df.select("new_a", "new_b").toDF("a", "b")
        )
    for mapping_df, max_nodes in reversed(contractions):
        joined_df = mapping_df.join(
            with_join_hint(labels_df.toDF("into", "component"), max_nodes),
            "into",
            "left",
        )
        labels_df = joined_df.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_df = edges_df.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_to_parquet(canonical_df.distinct(), "links")


def _find_min_neighbours(edges_df: DataFrame, pass_no: int) -> DataFrame:
    """Map each ``node`` to its representative, ``into``: the minimum of itself and its neighbours in this pass."""

    def build_sort_key(endpoint: str) -> Column:
        priority = F.xxhash64(F.lit(pass_no), endpoint) if pass_no % 2 else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(endpoint).alias("node"))

    min_endpoint = F.least(build_sort_key("a"), build_sort_key("b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("into"))
