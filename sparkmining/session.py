"""Session helpers: where jobs keep checkpoints and the folders they write.

Jobs that cut lineage or save intermediate tables need a folder that every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; jobs read
that setting from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent: a job must not silently write to a
    folder only one machine can see.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` and ALS checkpoints use the shared folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/sparkmining/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return it read back.

    Used where a job's result is also written elsewhere: the stored table is
    computed once and later reads start from it rather than the lineage.
    """
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)
