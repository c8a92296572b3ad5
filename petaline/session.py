"""Where jobs put the files they make.

Jobs that write intermediate or output datasets without an explicit path
write under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``.  Each call takes a fresh sub-folder, so one run never
touches another's files.  Only a local session without that setting gets a
private temporary folder, since a machine-local folder is useless to
executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on a file system shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="petaline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared root for one job run."""
    return f"{shared_root(spark)}/petaline/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once and read it back from the shared folder.

    What is read does not depend on the executors that computed it, and Spark knows its size.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
