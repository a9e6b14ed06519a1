"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and Arrow for the two page-reading table functions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Whole pages are long: default batches of thousands can hold hundreds of
    # megabytes of HTML.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "courtflow", conf: dict | None = None) -> SparkSession:
    """A session with the default settings, plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in DEFAULT_CONF.items():
        if not k.startswith("spark.ui"):
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor and the driver
    see).  Only a local session without it gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, which also cuts its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed input table, stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (once per context).

    The package folder is zipped next to the driver and handed to
    ``addPyFile``, which copies it to every executor.  Set
    ``courtflow.shipPackage=false`` where the package is installed on the
    executors.
    """
    sc = spark.sparkContext
    if getattr(sc, "_courtflow_shipped", False):
        return
    if spark.conf.get("courtflow.shipPackage", "true").lower() == "false":
        # The package is installed on the executors already.
        sc._courtflow_shipped = True
        return
    import shutil

    pkg = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="courtflow-pkg-")
    archive = shutil.make_archive(os.path.join(out, "courtflow"), "zip", os.path.dirname(pkg), "courtflow")
    sc.addPyFile(archive)
    sc._courtflow_shipped = True
