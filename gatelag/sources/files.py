"""Helpers for small metadata files on any Hadoop-compatible file system. Not used to read or write table data."""

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def parent(self) -> "Location":
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        statuses = self._fs.globStatus((self / pattern)._path)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def modification_times(self) -> dict[str, float]:
        """Return each directory entry's modification time in epoch seconds, per the file system's clock."""
        statuses = self._fs.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Create this JSON file atomically. Raise `FileExistsError` if it already exists."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.uri} was written by another run")


class OwnedTempDir(Location):
    """A uniquely named temporary directory created by this process. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def touch(self, now: float) -> None:
        self._fs.setTimes(self._path, int(now * 1000), -1)

    def move(self, name: str, target: Location) -> None:
        """Move a staged file or directory to `target`. Raise `FileExistsError` if `target` already exists."""
        if target.exists():
            raise FileExistsError(f"{target.uri} already exists")
        if not self._fs.rename((self / name)._path, target._path):
            raise OSError(f"could not create {target.uri}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class CommitLog:
    """Versioned JSON manifests in `<base_dir>/_commits`. The latest one defines the directory's current state."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = Location(spark, f"{base_dir}/_commits")

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        name = self._folder.last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, version: int) -> dict:
        return self._note(version).read_json()

    def write(self, version: int, manifest: dict) -> None:
        self._note(version).create_json(manifest)

    def _note(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"
