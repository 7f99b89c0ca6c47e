"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, every document is included once, and a second time with
probability 0.4. The cube method samples these extra copies so that the source's word count and
document count both match their expected totals, avoiding the variance of independent sampling.

The flight phase runs on size-bounded groups within each source. Undecided documents are merged
sixteen groups at a time until each source has one small group left for the landing phase.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from dropgate.llm import cube
from dropgate.llm.batches import map_groups
from dropgate.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    deduplicate_documents,
    document_key,
    stored,
)
from dropgate.operators.ordered import with_running_total

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FAN_IN = 16


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key None applies to documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = [
            when(col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*weight_cases, lit(default)).cast("double")
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", isnull("source"))
        ranked = with_running_total(
            with_null_flag, [], ["unnamed", "source"], lit(1), "rank"
        )
        weight = get(lit([float(w) for w in cycle]), (col("rank") - 1) % len(cycle))
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    total_share: float = 1.0,
    max_repeats: int = 2,
    group_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include. Documents are never split.

    Sizes are word counts, delimited by ASCII whitespace. A budget of ``total_share`` of all words
    is allocated to the sources by weight. Each target is capped at ``max_repeats`` times its
    source's size, and the excess is redistributed to the other sources. A source's sampled word
    count deviates from its target by at most half a document.

    Null is treated as a separate source. A null or empty text has size 0 and is sampled like any
    other, unless its whole source is empty, in which case nothing is sampled. Duplicate rows are
    separate documents, and null ids stay null. Empty input returns no rows. The sample depends on
    the rows and the seed, not on partitioning. Very long texts are counted and included in full,
    which increases the possible deviation. Other columns are ignored, regardless of name.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies``, ``taken`` (size times copies), and the join key used by ``apply_mix``.
    """
    word_count = (
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = stored(
        docs.select(*document_key("source"), "doc_id", "source", word_count), "sizes"
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    sources = stored(weights(stored(source_totals, "sources")), "weights")
    budget, max_doc_count = sources.agg(
        F.sum("source_size") * total_share, F.max("n")
    ).first()
    word_cap = col("source_size").cast("double") * max_repeats
    targets = sources.select(
        col("source").alias("name"),
        "source_size",
        _allocate_word_budget(sources, budget or 0.0, word_cap).alias("target"),
        ceil(col("n") / group_size).alias("n_groups"),
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    pending = (
        doc_sizes.join(targets, col("source").eqNullSafe(col("name")))
        .withColumns({"copies": floor(rate), "chance": rate - floor(rate)})
        .withColumn(
            "group", pmod(xxhash64(lit(seed), *DOCUMENT_KEY_COLUMNS), "n_groups")
        )
        .drop("name")
    )
    decided_dfs = []
    n_groups = -(-(max_doc_count or 0) // group_size)
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    while n_groups > 1:
        flight_result = stored(
            _sample_groups(pending, group_size // _FAN_IN, seed), "flight"
        )
        decided_dfs.append(flight_result.filter(~is_undecided))
        pending = flight_result.filter(is_undecided).withColumns(
            {
                "group": floor(col("group") / _FAN_IN),
                "n_groups": ceil(col("n_groups") / _FAN_IN),
            }
        )
        n_groups = -(-n_groups // _FAN_IN)
    sampled = _sample_groups(pending, group_size // _FAN_IN, seed)
    for decided_df in decided_dfs:
        sampled = sampled.unionByName(decided_df)

    copies = col("copies") + col("chance").cast("long")
    sampled_words = (copies * col("size")).alias("taken")
    return sampled.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words,
        *DOCUMENT_KEY_COLUMNS,
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` as many times as ``plan`` specifies, keeping all columns."""
    copy_counts = (
        plan.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    selected_docs = deduplicate_documents(docs, "source").join(
        copy_counts.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS
    )
    return selected_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _allocate_word_budget(
    sources: DataFrame, budget: float, word_cap: Column
) -> Column:
    """Compute targets by raising the words per unit of weight until no more sources hit the cap."""
    weight = col("weight")
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= word_cap)
        capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return least(weight * words_per_weight, word_cap)
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _sample_groups(docs: DataFrame, max_undecided: int, seed: int) -> DataFrame:
    """Run the flight phase on each group until at most ``max_undecided`` documents are undecided.

    Also run the landing phase if the group is the only one left for its source.
    """

    def sample_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in [*DOCUMENT_KEY_COLUMNS, "chance"]]
        )
        sizes = group["size"].to_numpy()
        probabilities = group["chance"].to_numpy()
        n_groups = group["n_groups"][0].as_py()
        rng = np.random.default_rng(
            [seed % 2**64, group["digest"][0].as_py() % 2**64, n_groups]
        )
        probabilities = cube.run_flight_phase(sizes, probabilities, max_undecided, rng)
        if n_groups == 1:
            probabilities = cube.run_landing_phase(sizes, probabilities, rng)
        return group.set_column(
            group.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in docs.dtypes)
    return map_groups(docs, ["source", "group"], sample_group, schema)
