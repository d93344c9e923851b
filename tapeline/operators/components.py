"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of iterations grows
with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tapeline.storage import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum id in its component.

    Root nodes have no row of their own in the result.
    """
    src, dst = edges.columns
    links = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    links = materialize(links.filter("node != root").distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = links.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = links.join(min_neighbours, "node")
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = links.select(posexplode(array("root", "node")).alias("has_root", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter("has_root = 1 AND links > 1").isEmpty()
