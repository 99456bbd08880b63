"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.llm.groups import with_group_min
from rentframe.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    `edges` must have two node columns. The number of iterations is logarithmic in the component size, and the
    neighbours of a high-degree node are distributed across tasks to avoid skew.
    """
    current_edges = _canonicalize_edges(edges)
    while not _is_star_forest(current_edges):
        current_edges = _canonicalize_edges(
            _small_star(_canonicalize_edges(_large_star(current_edges)))
        )
    return current_edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return checkpoint(oriented.where("node != root").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_min(
        _symmetrize_edges(edges), "node", "other", spread_by="other"
    )
    return neighbours.where("other > node").select(
        "other", F.least("node", "least").alias("least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours = with_group_min(edges, "node", "root", spread_by="root")
    return neighbours.selectExpr("IF(root = least, node, root) AS other", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return not degrees.where("least < node AND degree > 1").count()
