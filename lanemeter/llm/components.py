"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from lanemeter.operators.joins import join_totals
from lanemeter.session import staged


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum ID, given edges from `high` to a smaller `low`.

    Every node except the component root appears once as `high`. Each step is a map-side minimum
    and a join that Spark can split on skew, so adjacency lists are never materialized.
    """
    edges = staged(input_edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_totals(edges, _smallest_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_totals(edges, _smallest_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").isEmpty()
