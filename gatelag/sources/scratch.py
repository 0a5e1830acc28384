"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gatelag.sources.files import OwnedTempDir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`. Only a local session can do without one."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


class Scratch:
    """A temporary directory for intermediate results, deleted after a `with` block or otherwise at process exit."""

    def __init__(self, spark: SparkSession):
        self._folder = OwnedTempDir(spark, get_checkpoint_dir(spark), "gatelag")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        return f"{self._folder.uri}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back.

        Unlike a cache, the files survive executor loss, and downstream joins are planned using their actual size.
        """
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` with `Scratch.keep`, retaining it until process exit so it can be returned to callers."""
    return Scratch(df.sparkSession).keep(df)
