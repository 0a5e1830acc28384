"""Toxicity classification: train a recurrent network on a bounded labelled sample and score every text in full.

Scoring takes a single pass with no shuffle. See `toxicity_model` for the network and its inputs.
"""

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.toxicity_model import NetworkSettings, ToxicityModel, fit
from gatelag.sources.scratch import Scratch

TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the labelled text held in memory for training. Texts are never truncated."""

    documents: int = 4000
    text_bytes: int = 8 * 2**20


def is_held_out() -> Column:
    """Flag a deterministic 20% of IDs as the holdout set, whose labels are for evaluation only."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _select_sample_hashes(labelled: DataFrame, limit: SampleLimit) -> list[int]:
    """Select text hashes in ascending order up to `limit`, skipping texts larger than 10% of its byte budget."""
    candidates = (
        labelled.filter(F.col("size").between(1, limit.text_bytes // 10))
        .orderBy("ticket")
        .take(limit.documents)
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    return [
        row.ticket
        for row, total in zip(candidates, cumulative_bytes)
        if total <= limit.text_bytes
    ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` (0 or 1, joined on `doc_id`) from text alone.

    Sampling is by text hash, so the same rows produce the same model regardless of partitioning. Selecting the
    sample shuffles only hashes and sizes. Null labels and null or empty texts are excluded. Identical texts are
    deduplicated and treated as toxic if any of their labels is. If either class is missing, the model always scores 0.
    """
    hashed_docs = docs.select(
        "doc_id", "text", F.xxhash64("text", F.lit(settings.seed)).alias("ticket")
    )
    with Scratch(docs.sparkSession) as scratch:
        labelled = scratch.keep(
            hashed_docs.select("doc_id", "ticket", F.octet_length("text").alias("size"))
            .join(labels.select("doc_id", F.col("toxic").cast("boolean")), "doc_id")
            .groupBy("ticket", "size")
            .agg(F.max("toxic").alias("toxic"))
        )
        label_by_hash = {
            text_hash: label
            for label in (False, True)
            for text_hash in _select_sample_hashes(
                labelled.filter(F.col("toxic") == label), limit
            )
        }
    sample_hashes = docs.sparkSession.createDataFrame(
        pa.table({"ticket": pa.array(label_by_hash, pa.int64())})
    )
    sample = (
        hashed_docs.join(F.broadcast(sample_hashes), "ticket")
        .groupBy("ticket")
        .agg(F.min("text").alias("text"))
    )
    sample = sample.toArrow().sort_by("ticket")
    return fit(
        sample["text"].to_pylist(),
        [label_by_hash[text_hash] for text_hash in sample["ticket"].to_pylist()],
        settings,
    )


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, model_dir: str
) -> None:
    """Save the model to a new directory so that later crawls can be scored consistently without labels."""
    spark.createDataFrame(pa.table({"model": [model.to_bytes()]})).write.parquet(
        str(model_dir)
    )


def load_toxicity_model(spark: SparkSession, model_dir: str) -> ToxicityModel:
    return ToxicityModel.from_bytes(spark.read.parquet(str(model_dir)).first().model)


def toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return a text's toxicity score from 0 to 1, taken as the maximum over its overlapping windows."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least 0.5) for each input row.

    Scores depend only on the text, so duplicate rows and rows with a null ID are scored normally. Null or empty
    texts score 0. Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    scored = docs.select("doc_id", toxicity(model).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows of `docs` that `score_toxicity` predicts to be toxic, keeping all columns."""
    return docs.filter(toxicity(model) < TOXICITY_THRESHOLD)
