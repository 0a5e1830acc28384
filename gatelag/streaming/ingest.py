"""Streaming jobs that update the raw collections, warehouse and reports as data arrives.

Like a batch job, a micro-batch fails if another run holds the lock on its output directory. The stream then stops
and retries that micro-batch on restart.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gatelag.functions.frames import (
    create_literal_df,
    repartition_small_scan,
    union_all,
)
from gatelag.operators.replies import REPLY_KEY
from gatelag.plans.collect import collect
from gatelag.plans.cycle import Site, run_site_load
from gatelag.plans.report import run_reports
from gatelag.running import only_run
from gatelag.streaming.batches import for_each_batch


def start_collecting(
    replies: DataFrame,
    site: Site,
    checkpoint_dir: str,
    *,
    load_warehouse: bool = False,
    refresh_reports: bool = False,
    watch_list: DataFrame | None = None,
    filters: DataFrame | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of replies into the collections, optionally loading the warehouse and refreshing reports."""

    def process_batch(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        with only_run(spark, site.raw_dir):
            repartitioned_df = repartition_small_scan(batch_df, *REPLY_KEY)
            collect(
                repartitioned_df,
                site.raw(spark),
                site.collections,
                watch_list,
                site.refresh_period,
            ).commit()
        if load_warehouse:
            run_site_load(spark, site)
        if refresh_reports:
            run_reports(spark, site.warehouse_dir, site.report_dir, filters)

    return for_each_batch(replies, process_batch, checkpoint_dir, every)


def start_refreshing_reports(
    documents: DataFrame,
    site: Site,
    checkpoint_dir: str,
    *,
    filters: DataFrame | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of delay documents into the collection, load the warehouse and refresh the reports.

    Documents are persisted because an earlier batch may contain a newer version of the same fact. Reports are
    recomputed from the facts, since accumulating them across batches would double-count corrected facts.
    """
    table = site.collections.table("delays")

    def process_batch(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        with only_run(spark, site.raw_dir):
            raw_store = site.raw(spark)
            raw_store.upsert(
                table,
                union_all(
                    [
                        create_literal_df(spark, [], table.schema),
                        table.from_seed(batch_df),
                    ]
                ),
            )
            raw_store.commit()
        run_site_load(spark, site)
        run_reports(spark, site.warehouse_dir, site.report_dir, filters)

    return for_each_batch(documents, process_batch, checkpoint_dir, every)
