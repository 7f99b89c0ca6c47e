"""Queries that run each operator on its full input table, using the settings in ``recipe``.

Each query takes a SparkSession and a directory containing ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from dropgate.llm import importance, language_id, minhash, recipe
from dropgate.llm.multi_index import MultiIndex
from dropgate.llm.no_random_access import top_inner_products
from dropgate.llm.pii import replace_personal_data
from dropgate.llm.simhash import find_near_duplicates
from dropgate.llm.target_resampling import TargetModel, resample_to_target
from dropgate.llm.token_files import read_token_files, write_token_files
from dropgate.session import releasing_shuffles
from dropgate.sources.scratch import new_scratch_path
from dropgate.sources.tables import read_table


@releasing_shuffles
def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = recipe.plan_source_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


@releasing_shuffles
def hashed_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 cosine neighbors of every 50th vector using multi-index hashing."""
    vectors = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


@releasing_shuffles
def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labeled high quality and flag the sampled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    high_quality_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    model = importance.fit_importance(
        importance.label_target_documents(docs, high_quality_ids)
    )
    return importance.resample(docs, model, recipe.SELECTED_SHARE)


@releasing_shuffles
def simple8b_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return their offsets and checksums."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, recipe.vocabulary()
    )
    reloaded = read_token_files(spark, output_dir)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


@releasing_shuffles
def hypervector_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.fit_language_model(docs)
    predictions = language_id.identify_languages(
        docs.select("doc_id", "text"), model, keep_text=False
    )
    held_out = language_id.held_out(col("doc_id")).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


@releasing_shuffles
def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 integer inner products for every 100th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


@releasing_shuffles
def first_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return recipe.pack_sequences(read_table(spark, data_dir, "documents")).drop("ids")


@releasing_shuffles
def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


@releasing_shuffles
def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = replace_personal_data(docs, recipe.get_surrogate_key(spark))
    return pseudonymized.withColumn("n_replaced", size("replacements"))


@releasing_shuffles
def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to the benchmark texts and rank the sampled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = TargetModel.fit(read_table(spark, data_dir, "benchmark"), docs)
    return resample_to_target(docs, model, percent=25, min_words=20, seed=7)


@releasing_shuffles
def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the ones to keep."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.near_duplicates(docs, shingle_words=4, min_percent=80)
