"""Predefined queries over a dataset. Each takes `(spark, data_dir)` and returns a DataFrame.

A dataset is a directory with one `<table>.parquet` per table in `schemas.BY_TABLE`, and is never modified. A query
that runs a full job writes to a new directory under `spark.checkpoint.dir` and returns the job's output. That
directory only exists for the lifetime of the process; call the job directly to persist its output.

Each module has a companion `_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "collection",
    "loading",
    "dashboard",
    "analysis",
    "forecast",
)

# Queries bulk-load the full history with no incremental batches afterwards, so daily partitions offer no benefit.
BULK_PERIOD = "month"


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in `QUERY_MODULES`, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
