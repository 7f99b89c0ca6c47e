"""Spatial reports: listing density, fuzzy address matching and address clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from dropgate.feeds import listings
from dropgate.functions.arrays import evaluate_once
from dropgate.operators.components import connected_components
from dropgate.operators.near_texts import find_near_text_pairs
from dropgate.operators.skew import join_salted
from dropgate.sources.scratch import materialize


def _with_point(raw_df: DataFrame) -> DataFrame:
    """Keep rows with an address and add their parsed grid ``point``; its coordinates may be null."""
    point = struct(
        listings.parse_easting().alias("x"), listings.parse_northing().alias("y")
    )
    return listings.with_address_key(raw_df).withColumn("point", evaluate_once(point))


def _is_on_grid() -> Column:
    """Check that both coordinates are positive. Senders use zero or negative values for unknown."""
    return (col("point.x") > 0) & (col("point.y") > 0)


def listing_density(raw_df: DataFrame, cell_size: int = 1_000) -> DataFrame:
    """Count distinct addresses per grid cell and in the 3x3 neighborhood centered on it.

    Uses each address's latest reported point. Defaults are excluded to avoid an artificial hotspot.
    """
    valid_df = _with_point(raw_df.filter(listings.LISTINGS_FEED.is_valid()))
    located_df = valid_df.filter(isnotnull("point.x") & isnotnull("point.y"))
    addresses_df = located_df.groupBy("address_key").agg(
        *[
            max_by(f"point.{axis}", struct("batch_date", "row_id")).alias(axis)
            for axis in "xy"
        ]
    )
    cell_indices = [
        floor(col(axis) / cell_size).cast("int").alias(axis) for axis in "xy"
    ]
    cell_counts_df = addresses_df.groupBy(*cell_indices).count()
    offsets = explode(lit([-1, 0, 1]))
    neighbors_df = cell_counts_df.withColumn("step_x", offsets).withColumn(
        "step_y", offsets
    )
    is_center = (col("step_x") == 0) & (col("step_y") == 0)
    neighbor_indices = [
        (col(axis) + col(f"step_{axis}")).alias(f"cell_{axis}") for axis in "xy"
    ]
    density_df = neighbors_df.groupBy(*neighbor_indices).agg(
        F.sum(when(is_center, col("count"))).alias("n_addresses"),
        F.sum("count").alias("n_around"),
    )
    return density_df.filter(isnotnull("n_addresses"))


def similar_addresses(
    raw_df: DataFrame, radius: int = 25, max_edits: int = 2
) -> DataFrame:
    """Find likely typos: pairs of near-duplicate addresses whose latest points are close together.

    Addresses are trimmed and lowercased for comparison. A pair matches if its Levenshtein distance
    is at most ``max_edits`` and its Euclidean distance is at most ``radius`` grid units. All
    matching pairs are returned.
    """
    addresses_df = (
        _with_point(raw_df)
        .filter(_is_on_grid())
        .groupBy(col("address_key").alias("text"))
        .agg(*[max_by(f"point.{axis}", "row_id").alias(axis) for axis in "xy"])
    )
    pairs_df = find_near_text_pairs(addresses_df, radius, max_edits)
    return pairs_df.withColumnsRenamed({"text_a": "address_a", "text_b": "address_b"})


def property_clusters(raw_df: DataFrame) -> DataFrame:
    """Cluster addresses connected by shared points, keyed by each cluster's minimum address key.

    Each address is linked to the minimum address key at its point rather than to every other
    address, so a point shared by n addresses produces only n edges.
    """
    point = when(_is_on_grid(), col("point")).alias("point")
    address_points_df = materialize(
        _with_point(raw_df).select("address_key", point).distinct(), "sightings"
    )
    located_df = address_points_df.filter(isnotnull("point"))
    points_df = located_df.groupBy("point").agg(
        F.min("address_key").alias("smallest_key"), count("*").alias("n_rows")
    )
    shared_points_df = points_df.filter(col("n_rows") > 1)
    edges_df = join_salted(
        located_df, shared_points_df, ["point"], "address_key", sizes=shared_points_df
    )
    clusters_df = connected_components(edges_df.select("address_key", "smallest_key"))
    addresses_df = address_points_df.select("address_key").distinct()
    return addresses_df.join(
        clusters_df, col("address_key") == col("node"), "left"
    ).select(
        "address_key",
        coalesce("component", "address_key").alias("cluster_key"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
