"""Feature engineering for the delay model: seven features, the label, train/test split and categorical encoding."""

from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.times import utc_date, utc_hour, utc_month, utc_weekday
from gatelag.operators import star
from gatelag.schemas import Warehouse

CATEGORICAL_FEATURES = ("airline", "origin_airport", "destination_airport")
NUMERIC_FEATURES = ("scheduled_dep_hour", "day_of_week", "month", "duration")
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
TARGET = "dep_delay"
CATEGORY_INDEX_COLUMNS = [f"{name}_index" for name in CATEGORICAL_FEATURES]

TEST_SHARE = 0.2
SEED = 42


def build_training_set(warehouse: Warehouse) -> DataFrame:
    """Select `delay_id`, the features, the label and `dep_month` from complete facts. Dimension names are optional."""
    flights = star.flights_with_dimensions(
        warehouse, "origin_airport", arrival="destination_airport", airline="airline"
    )
    facts = warehouse.flight_delays.filter(
        F.col(TARGET).isNotNull() & F.col("duration").isNotNull()
    )
    return facts.join(flights, "flight_id").select(
        "delay_id",
        *CATEGORICAL_FEATURES,
        utc_hour("dep_time_utc").alias("scheduled_dep_hour"),
        utc_weekday("dep_time_utc").alias("day_of_week"),
        F.month(utc_date("dep_time_utc")).alias("month"),
        "duration",
        F.col(TARGET).cast("double"),
        utc_month("dep_time_utc").alias("dep_month"),
    )


def deterministic_rand(salt: str, seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on `delay_id`, `salt` and `seed`."""
    return F.pmod(F.xxhash64(F.lit(f"{salt} {seed}"), "delay_id"), F.lit(2**32)) / 2**32


def split_train_test(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a `subset` column, 'train' or 'test'. The split is stable across reruns, repartitioning and new data."""
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    return df.withColumn(
        "subset",
        F.when(deterministic_rand("holdout", seed) < test_share, "test").otherwise(
            "train"
        ),
    )


def is_test() -> Column:
    return F.col("subset") == "test"


def build_category_indexer() -> StringIndexer:
    """Build an indexer that orders each feature's categories alphabetically. Unseen categories get the next index."""
    return StringIndexer(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCols=CATEGORY_INDEX_COLUMNS,
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )


def fit_one_hot_encoder(df: DataFrame) -> PipelineModel:
    """Fit a pipeline that builds `features`: three one-hot encoded categoricals, then four unscaled numeric features.

    The encoder drops the slot for unseen categories, so they are encoded as all zeros.
    """
    indexer = build_category_indexer().fit(df)
    one_hot_cols = (
        [f"{name}_block" for name in CATEGORICAL_FEATURES]
        if all(indexer.labelsArray)
        else []
    )
    # Strip the label metadata from the index columns, because the encoder rejects an empty string as a category name.
    raw_index_cols = [f"{name}_number" for name in CATEGORICAL_FEATURES]
    strip_metadata_sql = ", ".join(
        f"{index_col} + 0 AS {raw_col}"
        for index_col, raw_col in zip(CATEGORY_INDEX_COLUMNS, raw_index_cols)
    )
    encoder_stages = [
        SQLTransformer(statement=f"SELECT *, {strip_metadata_sql} FROM __THIS__"),
        OneHotEncoder(
            inputCols=raw_index_cols,
            outputCols=one_hot_cols,
            handleInvalid="keep",
            dropLast=True,
        ),
    ]
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, *NUMERIC_FEATURES], outputCol="features"
    )
    return Pipeline(
        stages=[indexer, *(encoder_stages if one_hot_cols else []), assembler]
    ).fit(df)


def encode_features(df: DataFrame, encoder: PipelineModel) -> DataFrame:
    """Add the `features` vector, its size `n_slots`, and each category's position as `*_slot` (null if unseen)."""
    sizes = [len(vocabulary) for vocabulary in encoder.stages[0].labelsArray]
    slots = [
        F.when(F.col(index_col) < size, F.col(index_col).cast("int") + offset).alias(
            f"{name}_slot"
        )
        for name, index_col, size, offset in zip(
            CATEGORICAL_FEATURES,
            CATEGORY_INDEX_COLUMNS,
            sizes,
            accumulate(sizes, initial=0),
        )
    ]
    n_slots = F.lit(sum(sizes) + len(NUMERIC_FEATURES)).alias("n_slots")
    return encoder.transform(df).select(*df.columns, n_slots, *slots, "features")
