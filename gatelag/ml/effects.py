"""Decompose delay into additive airport and airline effects."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.functions.frames import create_literal_df
from gatelag.ml.linear import fit_linear_regression
from gatelag.operators.reports import PAIR_KEY

RIDGE_PENALTY = 10.0
_RESULT_SCHEMA = "kind string, code string, n_flights bigint, avg_delay double, adjusted_delay double"


def airport_airline_effects(
    pair_stats: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Compute each airport's and airline's mean delay, both raw and adjusted for its airline or airport mix.

    Fits a ridge regression on the pair means weighted by flight count, which is equivalent to fitting all fact rows.
    The penalty is applied as one zero-label pseudo-observation per effect, because Spark ML scales its built-in
    penalty by the standard deviation of the labels. `pair_stats` is scanned several times, so materialize it first.
    """
    total_delay = F.sum(F.col("avg_delay") * F.col("nb_vols"))
    global_mean = pair_stats.agg(total_delay / F.sum("nb_vols")).first()[0]
    if global_mean is None:
        return create_literal_df(pair_stats.sparkSession, [], _RESULT_SCHEMA)

    entities = (
        pair_stats.unpivot(["nb_vols", "avg_delay"], PAIR_KEY, "kind", "code")
        .groupBy("kind", "code")
        .agg(
            F.sum("nb_vols").alias("n_flights"),
            (total_delay / F.sum("nb_vols")).alias("avg_delay"),
        )
        .withColumn("terms", F.array(F.concat_ws(":", "kind", "code")))
    )
    pair_terms = F.array(*(F.concat_ws(":", F.lit(kind), kind) for kind in PAIR_KEY))
    observations = (
        pair_stats.select(
            pair_terms,
            F.col("avg_delay") - global_mean,
            F.col("nb_vols").cast("double"),
        )
        .union(entities.select("terms", F.lit(0.0), F.lit(penalty)))
        .toDF("terms", "label", "weight")
    )
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=entities.count()
    ).fit(entities)
    model = fit_linear_regression(
        encoder.transform(observations), weightCol="weight", tol=1e-12
    )
    predictions = model.transform(encoder.transform(entities))
    adjusted_delay = (F.col("prediction") + global_mean).alias("adjusted_delay")
    return predictions.select("kind", "code", "n_flights", "avg_delay", adjusted_delay)
