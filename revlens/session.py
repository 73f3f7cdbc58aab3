"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at run time, skewed join partitions are split, and all
# times are read as UTC wall-clock values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "revlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Review and message times are wall-clock values read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own, so that tests can run anywhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the jobs need a shared folder for "
            "checkpoints and tables")
    folder = tempfile.mkdtemp(prefix="revlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _input_key(tables_dir: str) -> str:
    """A name for the tables built from one input folder."""
    place = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return uuid.uuid5(uuid.NAMESPACE_URL, place).hex[:16]


def store_dir(spark: SparkSession, tables_dir: str) -> str | None:
    """Folder of the stored tables built from one input folder, if one is configured.

    ``revlens.store.dir`` names a stable root; below it each input folder gets
    its own subfolder. Without it, tables go below the shared folder.
    """
    explicit = spark.conf.get("revlens.store.dir", None)
    return f"{explicit.rstrip('/')}/{_input_key(tables_dir)}" if explicit else None


def table_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder that holds all versions of table ``name`` built from one input folder."""
    root = store_dir(spark, tables_dir) or f"{shared_dir(spark)}/{_input_key(tables_dir)}"
    return f"{root}/{name}"


def table_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A new folder for the next version of table ``name``, below the configured store or the
    shared folder.

    Versions never replace each other's files, so a result that still reads an
    earlier one stays valid, and a job can read the table it writes anew. Names
    sort by time.
    """
    return f"{table_root(spark, tables_dir, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
