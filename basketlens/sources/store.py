"""Versioned Parquet tables with an explicit commit marker.

A job that replaces a table writes the new content to a fresh version folder
``<root>/<name>/v=<n>/`` (several parts may share one version, such as a
table and the feed positions it absorbed) and only then creates the
``_COMMITTED`` marker.  Readers take the highest committed version, so a run
stopped part-way leaves an uncommitted folder that nobody reads, and the
rerun commits a complete new version: no partial, mixed or doubled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            base = status.getPath().getName()
            if status.isDirectory() and base.startswith("v="):
                n = int(base[2:])
                found.append((n, self._fs.exists(self._Path(f"{self.root}/{name}/{base}/{MARKER}"))))
        return sorted(found)

    def current_version(self, name: str) -> int | None:
        committed = [n for n, ok in self._versions(name) if ok]
        return committed[-1] if committed else None

    def path(self, name: str, version: int, part: str = "data") -> str:
        return f"{self.root}/{name}/v={version}/{part}"

    def read(self, name: str, part: str = "data") -> DataFrame | None:
        version = self.current_version(name)
        if version is None:
            return None
        return self.spark.read.parquet(self.path(name, version, part))

    def read_all(self, name: str, part: str = "data") -> DataFrame | None:
        """The rows of every committed version together: a table that grows by additions."""
        paths = [self.path(name, n, part) for n, committed in self._versions(name) if committed]
        return self.spark.read.parquet(*paths) if paths else None

    def start(self, name: str) -> int:
        """The number of a new version, which readers pass over until it is published."""
        existing = self._versions(name)
        return existing[-1][0] + 1 if existing else 0

    def write(self, name: str, version: int, part: str, df: DataFrame) -> DataFrame:
        """Write a part of an unpublished version; the part as stored."""
        df.write.mode("errorifexists").option("compression", "zstd").parquet(self.path(name, version, part))
        return self.spark.read.parquet(self.path(name, version, part))

    def publish(self, name: str, version: int) -> None:
        self._fs.create(self._Path(f"{self.root}/{name}/v={version}/{MARKER}"), False).close()

    def commit(self, name: str, parts: dict[str, DataFrame]) -> int:
        """Write every part to a new version and publish it."""
        version = self.start(name)
        for part, df in parts.items():
            self.write(name, version, part, df)
        self.publish(name, version)
        return version
