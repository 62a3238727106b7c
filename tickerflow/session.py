"""Session settings the jobs rely on, and where jobs keep what they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Jobs read and write instants; calendar days and parsed text times are UTC.
SESSION_TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so day boundaries and parsed times are stable."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def build_session(master: str = "local[*]", app: str = "tickerflow", **conf) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Jobs that store tables or streaming progress write below it, so every
    executor can read what another wrote and a lost executor loses nothing.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
            )
        # A single-machine session has no shared storage to name; its own
        # scratch folder is what every task can see.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerflow-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_store_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tickerflow/{name}/{uuid.uuid4().hex}"
