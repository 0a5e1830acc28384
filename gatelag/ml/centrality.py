"""Airport delay centrality: PageRank over the route network, weighted by minutes of departure delay."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag import schemas
from gatelag.functions.frames import union_all
from gatelag.ml.linear import fit_linear_regression

DAMPING = 0.85


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in for this, but a JSON round trip does it within the JVM."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(column.alias(name) for name, column in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector.alias("vector"))), schemas.struct(vector=VectorUDT())
    )["vector"]


def airport_delay_centrality(routes: DataFrame) -> DataFrame:
    """Compute each airport's outbound and inbound delay minutes and PageRank `score`. Materialize `routes` first.

    Teleportation is uniform across airports, so the scores are proportional to the solution of
    `x[a] - DAMPING * sum(share of b's minutes that go to a * x[b]) = 1`, one equation per airport. Spark ML
    solves this system in one pass for up to 4096 airports, and iteratively above that. Power iteration would
    take over a hundred joins.
    """
    endpoints = [
        routes.select(
            F.col("origin").alias("airport"), F.col("minutes").alias("minutes_out")
        ),
        routes.select(
            F.col("destination").alias("airport"), F.col("minutes").alias("minutes_in")
        ),
    ]
    airports = (
        union_all(endpoints)
        .groupBy("airport")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("minutes_out", "minutes_in")
            )
        )
        .withColumn("unknown", F.row_number().over(Window.orderBy("airport")) - 1)
    )
    n_airports = airports.count()
    if not n_airports:
        return airports.drop("unknown").withColumn("score", F.lit(0.0))

    inbound_terms = routes.join(airports, F.col("origin") == F.col("airport")).select(
        "destination", "unknown", -DAMPING * F.col("minutes") / F.col("minutes_out")
    )
    equations = (
        airports.select("airport", "unknown", F.lit(1.0).alias("factor"))
        .union(inbound_terms)
        .groupBy("airport")
        .agg(F.sort_array(F.collect_list(F.struct("unknown", "factor"))).alias("terms"))
        .select(
            _sparse_vector(n_airports, F.col("terms.unknown"), F.col("terms.factor")),
            F.lit(1.0),
        )
        .toDF("features", "label")
    )
    model = fit_linear_regression(equations, tol=1e-15)
    one_hot_airports = airports.withColumn(
        "features", _sparse_vector(n_airports, F.array("unknown"), F.lit([1.0]))
    )
    score = F.col("prediction") / float(model.coefficients.toArray().sum())
    return model.transform(one_hot_airports).select(
        "airport", "minutes_out", "minutes_in", score.alias("score")
    )
