"""Regression models on categorical features, fitted with Spark ML.

Features are one-hot encoded: each value in the training data gets its own coefficient, and null
or unseen values contribute nothing. Training rows with identical features are aggregated into
weighted rows before fitting, so the optimiser iterates over distinct feature combinations
rather than the full history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    exp,
    floor,
    greatest,
    lit,
    log2,
    zeroifnull,
)

from marginloom.functions.columns import ColumnOrName, column
from marginloom.sources.scratch import checkpoint

Features = Mapping[str, ColumnOrName]

# L2 penalty, expressed as the precision of a normal prior on each coefficient. It does not scale with
# the data, so rare campaigns or products shrink towards the mean while common ones are barely affected.
_PRIOR_PRECISION = 4.0

# Negative-to-positive weight ratio used to approximate Poisson regression with logistic regression.
_FAILURES_PER_SUCCESS = 100


def log_bucket(value: ColumnOrName, buckets_per_doubling: int = 1) -> Column:
    """Bucket a non-negative value on a log scale for use as a categorical feature."""
    return floor(log2(1 + greatest(column(value), lit(0))) * buckets_per_doubling)


def predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, features: Features, label: str
) -> DataFrame:
    """Fit a logistic regression for `label` on `train_df` and add `probability` to `scoring_df`.

    If the training data is empty or has only one class, every row gets the Laplace-smoothed base rate.
    """
    weighted_df = checkpoint(
        train_df.groupBy(
            *_cast_features_to_string(features),
            col(label).cast("double").alias("label"),
        ).agg(F.count("*").alias("weight"))
    )
    count, positives = _totals(weighted_df)
    if positives in (0, count):
        return scoring_df.withColumn("probability", lit((positives + 1) / (count + 2)))
    scored = _fit_and_score(weighted_df, count, scoring_df, features)
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def predict_mean(
    train_df: DataFrame, scoring_df: DataFrame, features: Features, label: Column
) -> DataFrame:
    """Fit a Poisson regression for a non-negative `label` and add `prediction` to `scoring_df`.

    Spark's Poisson solver is limited to 4,096 features, so labels are fitted as rare successes in a
    logistic regression, which has no such limit and whose scaled odds converge to the same means
    (Fithian and Hastie, 2013). If no training label is positive, every prediction is zero.
    """
    weighted_df = checkpoint(
        train_df.groupBy(_cast_features_to_string(features)).agg(
            avg(label).alias("label"), F.count("*").alias("weight")
        )
    )
    count, label_sum = _totals(weighted_df)
    if not label_sum:
        return scoring_df.withColumn("prediction", lit(0.0))
    exposure = _FAILURES_PER_SUCCESS * label_sum / count
    successes = weighted_df.withColumns(
        {"weight": col("weight") * col("label"), "label": lit(1.0)}
    )
    failures = weighted_df.withColumns(
        {"weight": col("weight") * exposure, "label": lit(0.0)}
    )
    scored = _fit_and_score(
        successes.union(failures), label_sum + exposure * count, scoring_df, features
    )
    odds = exp(vector_to_array("rawPrediction")[1])
    return scored.select(*scoring_df.columns, (exposure * odds).alias("prediction"))


def _cast_features_to_string(features: Features) -> list[Column]:
    return [
        column(value).cast("string").alias(f"trait_{name}")
        for name, value in features.items()
    ]


def _fit_and_score(
    train_df: DataFrame, total_weight: float, scoring_df: DataFrame, features: Features
) -> DataFrame:
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=50,
    )
    tokens = [concat(lit(f"{name}="), f"trait_{name}") for name in features]
    token_cols = {"trait_values": array_compact(array(tokens))}
    train_df = train_df.withColumns(token_cols)
    scoring_df = scoring_df.select(
        "*", *_cast_features_to_string(features)
    ).withColumns(token_cols)
    vectorizer = CountVectorizer(
        inputCol="trait_values", outputCol="features", vocabSize=2**31 - 1
    )
    encoder = vectorizer.fit(train_df)
    return regression.fit(encoder.transform(train_df)).transform(
        encoder.transform(scoring_df)
    )


def _totals(weighted_df: DataFrame) -> tuple[int, float]:
    """Return the number of training examples and the sum of their labels."""
    weight = col("weight")
    return weighted_df.agg(
        zeroifnull(F.sum(weight)), zeroifnull(F.sum(weight * col("label")))
    ).first()
