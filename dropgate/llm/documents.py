"""Document keys, deduplication and materialization of intermediate results.

Ids may be null or duplicated, so a document's key combines its id with a digest of its text.
Operators work on narrow tables with that key, then join their results back to the texts once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from dropgate.sources.scratch import materialize, materialize_job

DOCUMENT_KEY_COLUMNS = ["order_id", "digest"]
# Hashes and texts are mostly unique, so Parquet would build a dictionary only to discard it.
PLAIN_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}

_NULL_ID_SENTINEL = 2**63 - 1


def document_key(*extra_columns: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS``, which are never null and sort by id, null ids last.

    Args:
        extra_columns: Additional columns that must match for rows to be the same document.
    """
    content_columns = [col(name) for name in ("text", *extra_columns)]
    null_flags = [column.isNull() for column in (col("doc_id"), *content_columns)]
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("order_id"),
        xxhash64(*content_columns, *null_flags).alias("digest"),
    ]


def deduplicate_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document key, with the input columns in the struct ``row``.

    The result is partitioned by ``DOCUMENT_KEY_COLUMNS``. If duplicates differ in their non-key
    columns, the row to keep is chosen deterministically.
    """
    non_text_columns = [_quoted_column(name) for name in docs.columns if name != "text"]
    keyed = docs.select(
        *document_key(*extra_columns),
        xxhash64(to_json(struct(*non_text_columns))).alias("variant"),
        struct(*map(_quoted_column, docs.columns)).alias("row"),
    )
    row_num = row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("variant")
    )
    return (
        keyed.withColumn("place", row_num)
        .filter("place = 1")
        .select(*DOCUMENT_KEY_COLUMNS, "row")
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, without dictionary encoding."""
    return materialize(df, label, **PLAIN_PARQUET_OPTIONS)


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``job`` as ``stored`` does, and drop its intermediate tables."""
    return materialize_job(spark, job, label, **PLAIN_PARQUET_OPTIONS)


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
