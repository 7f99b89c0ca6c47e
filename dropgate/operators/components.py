"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
step rewires edges toward smaller nodes without adding any, and a chain of n nodes converges to a
star in about log n iterations, whereas label propagation would take n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from dropgate.operators.skew import join_salted
from dropgate.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of a graph given as a two-column edge list.

    Returns ``node``, ``component`` (its smallest node) and ``size``, excluding isolated nodes.
    """
    return _label_stars(_contract_to_stars(edges_df))


def component_labels(edges_df: DataFrame) -> DataFrame:
    """Return materialized ``connected_components`` labels, skipping the final join for ``size``."""
    return _contract_to_stars(edges_df).select(
        "node", col("smallest").alias("component")
    )


def _contract_to_stars(input_edges_df: DataFrame) -> DataFrame:
    """Iterate until every component is a star centered on its smallest node.

    Returns the final output of ``_aggregate_neighborhoods``.
    """
    src, dst = map(col, input_edges_df.columns)
    canonical_edges_df = input_edges_df.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges_df = materialize(canonical_edges_df.distinct(), "edges")
    while True:
        nodes_df = materialize(_aggregate_neighborhoods(edges_df), "nodes")
        unconverged_df = nodes_df.filter(
            (col("smallest") < col("node")) & (col("n_rows") > 1)
        )
        if unconverged_df.isEmpty():
            return nodes_df
        edges_df = materialize(_large_star(edges_df, nodes_df), "edges")
        edges_df = materialize(_small_star(edges_df, nodes_df), "edges")


def _aggregate_neighborhoods(edges_df: DataFrame) -> DataFrame:
    """Return each node's neighborhood minimum, degree and number of smaller neighbors.

    The minimum includes the node itself.
    """
    endpoints_df = edges_df.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("smallest"),
        count("*").alias("n_rows"),
        count_if(col("low") < col("node")).alias("n_down"),
    )


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the smallest node in its neighborhood."""
    low_nodes_df = nodes_df.withColumnRenamed("node", "low")
    joined_df = join_salted(
        edges_df, low_nodes_df, ["low"], spread_by="high", sizes=low_nodes_df
    )
    return joined_df.select("high", col("smallest").alias("low")).distinct()


def _small_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbors to the smallest of them.

    A large-star step never increases a node's number of smaller neighbors, so the counts computed
    before that step are still valid upper bounds.
    """
    sizes_df = nodes_df.select(col("node").alias("high"), col("n_down").alias("n_rows"))
    min_neighbors_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    joined_df = join_salted(
        edges_df, min_neighbors_df, ["high"], spread_by="low", sizes=sizes_df
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _label_stars(nodes_df: DataFrame) -> DataFrame:
    members_df = nodes_df.select("node", col("smallest").alias("component"))
    centers_df = nodes_df.filter(col("node") == col("smallest")).select(
        col("node").alias("component"), "n_rows"
    )
    labeled_df = join_salted(
        members_df, centers_df, ["component"], spread_by="node", sizes=centers_df
    )
    return labeled_df.select("node", "component", (col("n_rows") + 1).alias("size"))
