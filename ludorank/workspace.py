"""Where intermediate tables live.

Jobs cut long lineages by writing a table and reading it back.  Such tables go
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
a machine-local temporary folder, so a lost executor can always be replaced
by re-reading them.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session without one
    (a laptop or a unit test) gets a fresh folder of its own, which is safe
    there because driver and executors share one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ludorank-local-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique location under the shared folder."""
    return f"{shared_root(spark)}/ludorank-scratch/{label}-{uuid.uuid4().hex}"


def job_path(spark: SparkSession, *parts: str) -> str:
    """A fresh location for the results of one run of a job, so that those of other
    runs and other data sets stay readable."""
    return "/".join([shared_root(spark), "ludorank-jobs", *parts, uuid.uuid4().hex])


def data_set_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The location of what a job stores for the tables in ``data_dir``.

    It is the same on every run, so that a rerun replaces the earlier output, and another
    one for other tables.
    """
    return "/".join([shared_root(spark), "ludorank-jobs", name, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]])


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once to a fresh shared location and return the read-back
    table, cutting its lineage.  The plan runs exactly once, so values from
    nondeterministic expressions are fixed from then on."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
