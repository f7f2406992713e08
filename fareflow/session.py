"""Session helpers: the settings every job relies on, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written against. Times are interpreted in UTC, and AQE
# re-plans joins (broadcasting aggregates that turn out small) and splits skewed
# shuffle partitions at run time. The runtime broadcast limit applies to sizes
# AQE has measured; it is set above the fare baseline's worst case (licences x
# zones x 24 hours x 7 weekdays, about 7 MB), which does not grow with the
# number of trips, while per-bucket tables stay far above it.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fareflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip times are wall-clock times of one city; every hour, weekday, month and
    15-minute bucket in this library is defined on the UTC reading of them, so
    the session must not shift them into the machine's local zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the SparkContext checkpoint folder.
    On a cluster it must be set to storage every executor can reach; the
    library never falls back to a machine-local folder there. Only a
    single-machine ``local`` master without the setting gets a fresh
    temporary folder, since there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all "
                "executors before running jobs that write intermediate tables")
        root = tempfile.mkdtemp(prefix="fareflow-checkpoints-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/fareflow/{name}-{uuid.uuid4().hex[:12]}"
