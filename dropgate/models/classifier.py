"""Naive Bayes classifier over text tokens, for a small, predefined set of classes.

Training only sums counts, so it is deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    lit,
    posexplode,
)

from dropgate.sources.scratch import staged

# Feature hashing fixes the model at this many weights per class, regardless of vocabulary size.
_N_FEATURES = 2**15
_SMOOTHING = 0.1


def token(feature_name: str, *values: Column) -> Column:
    """Build a token such as ``beds=3``, or null if any value is null."""
    parts = [part for value in values for part in (lit("="), value.cast("string"))]
    return concat(lit(feature_name), *parts)


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(numFeatures=_N_FEATURES, binary=True)
    hasher.setParams(inputCol="tokens", outputCol="features")
    return hasher.transform(df)


def _build_placeholder_examples(examples: DataFrame, weights: list[int]) -> DataFrame:
    """Build one example per class index, since the estimator only indexes the classes it sees."""
    one_row = examples.sparkSession.range(1, numPartitions=1)
    placeholders = one_row.select(
        posexplode(lit(weights)).alias("class_index", "weight")
    )
    return placeholders.withColumn("tokens", array().cast("array<string>"))


@dataclass(frozen=True)
class TokenClassifier:
    classes: Sequence[str]
    model: NaiveBayesModel

    @classmethod
    def fit(
        cls, examples: DataFrame, classes: Sequence[str], fallback: str | None = None
    ) -> "TokenClassifier":
        """Train on ``label``, ``tokens`` and integer ``weight``, ignoring labels not in ``classes``.

        ``fallback`` adds a class with an average prior and uniform token likelihoods, so it is
        predicted when the tokens are unlikely under every other class.
        """
        class_index = array_position(lit(list(classes)), col("label")).cast("int") - 1
        indexed = examples.select(class_index.alias("class_index"), "tokens", "weight")
        estimator = NaiveBayes(
            labelCol="class_index", weightCol="weight", smoothing=_SMOOTHING
        )
        estimator.setParams(rawPredictionCol="", probabilityCol="")
        # Stage the input because the estimator reads it more than once.
        with staged(indexed.filter(col("class_index") >= 0), "examples") as train_df:
            weights = [1] * len(classes)
            if fallback:
                total_weight = train_df.agg(F.sum("weight")).first()[0] or 0
                weights.append(total_weight // len(classes) + 2)
            model = estimator.fit(
                _hash_features(
                    train_df.unionByName(_build_placeholder_examples(train_df, weights))
                )
            )
        return cls([*classes, fallback] if fallback else classes, model)

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the most likely class as ``output_column`` and drop ``tokens``."""
        predictions = self.model.transform(_hash_features(df))
        label = get(lit(list(self.classes)), col("prediction").cast("int"))
        return predictions.withColumn(output_column, label).drop(
            "tokens", "features", "prediction"
        )
