"""Session settings the jobs rely on, and the shared folder for written state.

All dates and hours in the reports are UTC, so every job pins the session time
zone to UTC.  Jobs that persist tables or streaming checkpoints write under the
shared folder named by ``spark.checkpoint.dir``; on a cluster that setting is
required, and only a single-machine session may fall back to a temporary one.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and make sure adaptive execution is on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    On a cluster the setting is required.  A session with a local master
    (one machine, as in tests) that has no setting gets a fresh temporary
    folder, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables or checkpoints "
                "need a shared folder visible to every executor"
            )
        root = tempfile.mkdtemp(prefix="comanda-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def materialize(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where one computed frame feeds several outputs or later stages: it
    is computed once, its lineage is cut, and a lost executor re-reads the
    written copy instead of recomputing.  (A reliable ``checkpoint()`` would
    compute the frame twice, once to count it and once to write it.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/comanda/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if _SCOPES:
        _SCOPES[-1].append(path)
    return spark.read.parquet(path)


_SCOPES: list[list[str]] = []


def cleans_intermediates(job):
    """Delete, when ``job`` returns, the intermediate copies it materialized.

    For jobs whose result is read from tables they published: those do not
    depend on the intermediates, which are removed -- only folders written by
    this run of the job.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        _SCOPES.append([])
        try:
            result = job(spark, *args, **kwargs)
        finally:
            made = _SCOPES.pop()
        if made:
            jvm = spark.sparkContext._jvm
            conf = spark.sparkContext._jsc.hadoopConfiguration()
            for path in made:
                hpath = jvm.org.apache.hadoop.fs.Path(path)
                hpath.getFileSystem(conf).delete(hpath, True)
        return result

    return run


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/comanda/{job}/{uuid.uuid4().hex}"
