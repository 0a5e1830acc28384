"""Queries for the departure-delay model. Training queries fit the same random forest as the daily job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.frames import create_literal_df, union_all
from gatelag.ml import diagnostics, features, forest, metrics, scoring, validation
from gatelag.ml.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, TARGET
from gatelag.ml.forest import DEFAULT_FOREST, ForestSettings
from gatelag.ml.registry import describe_model, load_metadata, load_model, save_model
from gatelag.plans import predict
from gatelag.plans.backfill import PAST_ANSWERS, run_backfill
from gatelag.plans.cycle import TRAINING_RETRIES, Site, run_load_and_retrain
from gatelag.plans.train import run_training, run_tuning, split_rows
from gatelag.queries import BULK_PERIOD
from gatelag.sources.datasets import read_table
from gatelag.sources.scratch import Scratch, materialize
from gatelag.sources.store import Store, Table
from gatelag.sources.warehouse import read_warehouse

FEATURE_VECTORS = Table("feature_vectors")
ERROR_METRICS = ("mae", "rmse", "r2", "baseline_mae")


def _build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_training_set(read_warehouse(spark, data_dir))


def _split_training_set(
    spark: SparkSession, data_dir: str, settings: ForestSettings
) -> DataFrame:
    return split_rows(
        read_warehouse(spark, data_dir), Scratch(spark), seed=settings.seed
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_requests")


def _read_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.accepted(
        scoring.prepare_scoring_rows(_read_requests(spark, data_dir))
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's seven features and label for every fact row that has them all."""
    return _build_training_set(spark, data_dir).select("delay_id", *FEATURES, TARGET)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to the training set or a deterministic 20% holdout set."""
    return features.split_train_test(_build_training_set(spark, data_dir)).select(
        "delay_id", "subset"
    )


def prepare_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned prediction requests and read back the accepted and rejected rows, with rejection reasons."""
    store = Store(spark, Scratch(spark).path("requests"))
    predict.sort_requests(_read_requests(spark, data_dir), store)
    store.commit()
    return union_all(map(store.read, (predict.ACCEPTED, predict.REJECTED))).select(
        "request_id", *FEATURES, "reason"
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted request's one-hot feature vector and return the vector layout."""
    encoder = features.fit_one_hot_encoder(_build_training_set(spark, data_dir))
    store = Store(spark, Scratch(spark).path("vectors"))
    store.replace(
        FEATURE_VECTORS,
        features.encode_features(_read_accepted_requests(spark, data_dir), encoder),
    )
    slot_cols = (
        F.col(f"{name}_slot").alias(f"{name.removesuffix('_airport')}_slot")
        for name in CATEGORICAL_FEATURES
    )
    numeric_cols = (F.col(name).cast("double") for name in NUMERIC_FEATURES)
    return (
        store.commit()
        .read(FEATURE_VECTORS)
        .select("request_id", "n_slots", *slot_cols, *numeric_cols)
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate simple mean predictors on the latest month, as baselines for a trained model."""
    return metrics.baseline_metrics(_build_training_set(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and accepted prediction requests."""
    return diagnostics.feature_drift(
        _build_training_set(spark, data_dir), _read_accepted_requests(spark, data_dir)
    )


def train_delay_model(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Run the daily training job and return one row with the saved model's row counts, hyperparameters and metrics."""
    model = run_training(spark, data_dir, Scratch(spark).path("model"), settings)
    schema = (
        "target string, n_rows bigint, n_train bigint, n_test bigint, n_trees int, max_depth int, "
        "mae double, rmse double, r2 double, baseline_mae double"
    )
    row_counts = (model.metrics[name] for name in ("n_rows", "n_train", "n_test"))
    error_metrics = (model.metrics[name] for name in ERROR_METRICS)
    return create_literal_df(
        spark,
        [
            (
                model.target,
                *row_counts,
                settings.n_trees,
                settings.max_depth,
                *error_metrics,
            )
        ],
        schema,
    )


def describe_saved_model(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train and save a model, then return its target, features and metrics using only the saved artifacts."""
    model_dir = Scratch(spark).path("model")
    run_training(spark, data_dir, model_dir, settings)
    return describe_model(spark, model_dir)


def predict_delays(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train and save a model, run the scoring job and return a prediction for every valid request."""
    scratch = Scratch(spark)
    run_training(spark, data_dir, scratch.path("model"), settings)
    store = predict.run_prediction(
        scratch.path("model"),
        _read_requests(spark, data_dir),
        scratch.path("predictions"),
    )
    return store.read(predict.PREDICTIONS).select(
        "request_id", *CATEGORICAL_FEATURES, "predicted_dep_delay"
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return each holdout flight's actual delay and its predictions before and after a model save/load round trip."""
    split_df = _split_training_set(spark, data_dir, settings)
    model_dir = Scratch(spark).path("model")
    model = forest.train_delay_model(split_df, settings)
    save_model(spark, model, model_dir)
    scored_df = materialize(
        diagnostics.with_holdout_predictions(model, split_df, "predicted")
    )
    scored_df = diagnostics.with_holdout_predictions(
        load_model(spark, model_dir), scored_df, "reloaded"
    )
    return scored_df.select("delay_id", TARGET, "subset", "predicted", "reloaded")


def model_error_by_segment(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return the model's holdout error and bias per airline, origin airport and hour."""
    split_df = _split_training_set(spark, data_dir, settings)
    return diagnostics.model_error_by_segment(
        forest.train_delay_model(split_df, settings), split_df
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Rank the model's seven features by importance."""
    split_df = _split_training_set(spark, data_dir, settings)
    return diagnostics.feature_importance(
        forest.train_delay_model(split_df, settings), split_df
    )


def tune_delay_model(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Cross-validate tree depths and leaf sizes, save the best model and return each candidate's RMSE."""
    rmse_by_candidate, model = run_tuning(
        spark, data_dir, Scratch(spark).path("model"), validation.candidates(settings)
    )
    best = validation.best_candidate(rmse_by_candidate)
    n_rows = model.metrics["n_rows"]
    test_rmse = model.metrics["rmse"]
    rows = [
        (
            candidate.max_depth,
            candidate.min_leaf,
            n_rows,
            cv_rmse,
            candidate == best,
            test_rmse if candidate == best else None,
        )
        for candidate, cv_rmse in rmse_by_candidate.items()
    ]
    schema = "max_depth int, min_leaf int, n_rows bigint, cv_rmse double, is_best boolean, test_rmse double"
    return create_literal_df(spark, rows, schema)


def backtest_delay_model(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Backtest the model on each of the last three months, training only on earlier data."""
    return validation.backtest(
        materialize(_build_training_set(spark, data_dir)), settings
    )


def load_and_retrain(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train, load pending documents and retrain. Return one row of dataset and saved model metrics per stage."""
    site = Site.under(
        Scratch(spark).path("site"),
        period=BULK_PERIOD,
        raw_seed=data_dir,
        warehouse_seed=data_dir,
    )

    def summarize_stage(stage: str, warehouse_dir: str) -> DataFrame:
        saved_metrics = load_metadata(spark, site.model_dir)["metrics"]
        return _build_training_set(spark, warehouse_dir).agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.count_distinct("airline").alias("n_airlines"),
            F.avg(TARGET).alias("mean_label"),
            *(
                F.lit(saved_metrics[name]).cast("double").alias(name)
                for name in ERROR_METRICS
            ),
        )

    run_training(spark, data_dir, site.model_dir, settings)
    before_df = summarize_stage("before", data_dir)
    run_load_and_retrain(spark, site, settings, TRAINING_RETRIES.at_once())
    return before_df.unionByName(summarize_stage("after", site.warehouse_dir))


def run_scheduled_cycle(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Backfill half-hourly loads and daily training runs, scoring each request with the model current at that time."""
    scratch = Scratch(spark)
    site = Site.under(
        scratch.path("site"),
        period=BULK_PERIOD,
        raw_seed=data_dir,
        warehouse_seed=data_dir,
    )
    responses_df = read_table(spark, data_dir, "api_responses")
    prediction_store = run_backfill(
        responses_df,
        _read_requests(spark, data_dir),
        site,
        scratch.path("answers"),
        settings,
    )
    return prediction_store.read(PAST_ANSWERS).drop(*FEATURES)
