"""Tables that are replaced as a whole, version by version.

Each version is a dataset of its own.  Readers take the latest complete one, so a new version comes
into use at the moment it is finished, and a job that is stopped while writing leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petaline.sources.datasets import is_complete, path_exists, read_dataset, write_dataset


class VersionedTable:
    """A table kept as versions ``1, 2, ...`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        """Numbers of all versions that were begun, latest first."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path_exists(self.spark, self.path):
            return []
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def read(self) -> DataFrame | None:
        """The latest complete version, or None."""
        for version in self._versions():
            if is_complete(self.spark, f"{self.path}/{version}"):
                return read_dataset(self.spark, f"{self.path}/{version}")
        return None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version and return it; they may be made from the present one.

        Of two jobs that replace a table at once, the later fails.
        """
        version = max(self._versions(), default=0) + 1
        write_dataset(rows, f"{self.path}/{version}")
        return read_dataset(self.spark, f"{self.path}/{version}")
