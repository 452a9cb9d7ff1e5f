"""A table stored as numbered, immutable Parquet versions.

Each commit writes a complete new version folder; Spark's job committer writes
``_SUCCESS`` last, and that marker is the commit point. Readers take the highest
committed version, so a failed or half-written commit is never seen and no
folder is ever rewritten in place or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="
_MARKER = "_SUCCESS"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, committed: bool) -> list[int]:
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)
                if not committed or fs.exists(marker):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def committed_versions(self) -> list[int]:
        return self._versions(committed=True)

    def path_of(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:08d}"

    def current_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def current(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path_of(version))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version; it becomes current once fully written."""
        # Number past every folder, committed or not, so a failed attempt's
        # leftovers are skipped rather than overwritten.
        version = max(self._versions(committed=False), default=0) + 1
        df.write.mode("error").parquet(self.path_of(version))
        return version
