"""Connected components from candidate pairs, verifying only pairs that could merge components."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from dropgate.llm.documents import stored
from dropgate.operators.components import component_labels
from dropgate.operators.skew import join_salted

PairVerifier = Callable[[DataFrame], DataFrame]


def find_verified_components(candidates: DataFrame, verify: PairVerifier) -> DataFrame:
    """Return ``node`` and ``component`` for the graph of candidate pairs that pass verification.

    Each node is first verified against only its smallest neighbor, which connects a cluster of
    near-duplicates in linear work. Remaining pairs are verified only if they span two components.

    Args:
        candidates: Materialized candidate pairs with ``node`` > ``other``.
        verify: Filters pairs to the true matches, preserving all columns.
    """
    initial_pairs = stored(
        candidates.groupBy("node").agg(F.min("other").alias("other")), "first-pairs"
    )
    components = component_labels(verify(initial_pairs))
    return merge_components(
        components,
        candidates.join(initial_pairs, ["node", "other"], "left_anti"),
        verify,
    )


def merge_components(
    components: DataFrame, candidates: DataFrame, verify: PairVerifier
) -> DataFrame:
    """Merge the components connected by candidate pairs that pass verification."""
    labelled_pairs = with_component(
        with_component(candidates, components), components, "other", "other_group"
    )
    cross_component_pairs = stored(
        labelled_pairs.filter("group != other_group"), "open-pairs"
    )
    if cross_component_pairs.isEmpty():
        return components
    # These edges connect whole components, and that graph is much smaller than the node graph.
    merged = component_labels(
        verify(cross_component_pairs).select("group", "other_group")
    )
    old_labels = components.toDF("node", "group")
    joined = join_salted(
        old_labels, merged.toDF("group", "component"), ["group"], "node", "left"
    )
    new_labels = joined.select(
        "node", coalesce("component", "group").alias("component")
    )
    return stored(new_labels.union(merged).distinct(), "groups")


def with_component(
    df: DataFrame,
    components: DataFrame,
    node_column: str = "node",
    output_column: str = "group",
) -> DataFrame:
    """Add the component label for ``node_column``. Isolated nodes use their own id."""
    joined = df.join(components.toDF(node_column, output_column), node_column, "left")
    return joined.withColumn(output_column, coalesce(output_column, node_column))
