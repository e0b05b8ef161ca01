"""Session helpers: UTC pinning, output folders, lineage cuts.

Every job in this library works on UTC wall-clock timestamps, so the session time zone is
pinned to UTC before any timestamp is parsed or compared.

Jobs that must persist something (quarantine tables, control tables, snapshots) write below
the shared folder that the cluster names in ``spark.checkpoint.dir``.  Only when the session
names none and runs in one process (a laptop or a test) does the library create a folder of its own and register it
as the checkpoint folder, so that every later write lands in the same place.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all business times in the landing tables are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for persisted tables: ``spark.checkpoint.dir`` of the session.

    When the session names none, a folder is created once and set as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="sieve-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/sieve/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "materialised") -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder below the shared checkpoint
    folder and continue from the written files, so that later stages and lost executors do
    not recompute its lineage.  The plan runs once (a reliable RDD checkpoint of an
    unpersisted frame would run it twice)."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_session(app: str = "sieve", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for command-line use and tests (UI off, AQE on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
