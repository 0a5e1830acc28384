"""Turn raw documents into training shards by running the `gatelag.llm` corpus operators in sequence.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

`DATA` holds the tables `documents`, `labels` and `benchmark`. Each stage consumes the full output of the previous
one and is materialized as Parquet, so losing an executor never forces an earlier stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gatelag import build_session
from gatelag.llm.corpus import read_corpus_table
from gatelag.llm.decontamination import decontaminate
from gatelag.llm.mixing import mix_sources, round_robin_weights
from gatelag.llm.near_duplicates import drop_near_duplicates
from gatelag.llm.sharding import shard_documents
from gatelag.llm.toxicity import drop_toxic, is_held_out, train_toxicity
from gatelag.sources.scratch import Scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels outside the 20% holdout set and drop the documents it flags."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to round-robin source weights of 1, 2 and 3, preserving the total word count."""
    return mix_sources(docs, round_robin_weights())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of eight balanced shards, adding its `shard` and its position there, `slot`."""
    return shard_documents(docs, n_shards=8)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the dataset's documents and return the result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and shard a corpus."
    )
    parser.add_argument("data", help="the dataset with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder, which gets a folder per shard")
    args = parser.parse_args()
    run(build_session(), args.data).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
