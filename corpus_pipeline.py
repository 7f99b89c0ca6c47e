"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory.
``run`` materializes each stage's output to shared cluster storage, so losing an executor only
reruns its tasks in the current stage. Each intermediate result is deleted once the next is written.

All stages but the last return only the columns of ``documents``. The first stage drops null texts,
and the second deduplicates rows with the same id and text. Empty input produces empty output.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from dropgate.llm import recipe
from dropgate.llm.documents import PLAIN_PARQUET_OPTIONS, materialize_job_result
from dropgate.llm.language_id import UNDETERMINED, identify_languages
from dropgate.llm.line_dedup import dedup_lines
from dropgate.llm.mixing import apply_mix
from dropgate.llm.simhash import drop_near_duplicates
from dropgate.session import releasing_shuffles
from dropgate.sources.scratch import staged_result_of
from dropgate.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@releasing_shuffles
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no recognized language, and fill in missing labels.

    The language model is trained on the labelled input documents. If there is no training data,
    language filtering is skipped and only documents with no letters are dropped.
    """
    docs = docs.select(*COLUMNS)
    model = recipe.fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= recipe.MIN_LANGUAGE_SCORE
    )
    known_df = identify_languages(docs, model).filter(is_known)
    return known_df.withColumn("lang", coalesce("lang", "lang_pred")).select(*COLUMNS)


@releasing_shuffles
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents left with no words as a result."""
    deduped_df = dedup_lines(docs.select(*COLUMNS))
    is_changed = size("removed_lines") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    filtered_df = deduped_df.filter(~is_changed | _has_alphanumeric("text"))
    return filtered_df.withColumn("n_chars", n_chars).select(*COLUMNS)


@releasing_shuffles
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(
        docs.select(*COLUMNS), recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )


@releasing_shuffles
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance the sources, returning each document at most twice.

    Texts that are null or have no words have zero weight, and long texts are never truncated. A
    null source is treated as a separate source and ordered last. Sampling depends on row content,
    not row order.
    """
    docs = docs.select(*COLUMNS)
    return apply_mix(docs, recipe.plan_source_mix(docs))


@releasing_shuffles
def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields only the end token, and a very long text fills entire sequences.
    Duplicate rows are all packed and distinguished by ``copy``. Chunks of equal length are ordered
    by row hash.
    """
    return recipe.pack_sequences(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_into_sequences),
]


@releasing_shuffles
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = PIPELINE_STAGES
    with ExitStack() as stack:
        for name, stage in upstream_stages:
            job = partial(stage, spark, docs, sf_dir)
            with stack.pop_all():
                docs = stack.enter_context(
                    staged_result_of(spark, job, name, **PLAIN_PARQUET_OPTIONS)
                )
        return materialize_job_result(
            spark, partial(last_stage, spark, docs, sf_dir), last_name
        )


def _has_alphanumeric(column: str) -> Column:
    return col(column).rlike(r"[\p{L}\p{N}]")
