"""Spark session defaults and the shared working folder.

Jobs that write intermediate or published data need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never invented there.  Only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution with skew-join
# splitting (one account can hold a large share of all ledger rows), UTC
# session time, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerwatch",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local-mode
    session without it gets a new private folder, which is also registered as
    the checkpoint folder so that ``DataFrame.checkpoint`` works.  A cluster
    session without it is an error: a machine-local folder would not be
    visible to the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            base = current
        elif sc.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="ledgerwatch-")
            spark.conf.set("spark.checkpoint.dir", base)
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the working folder for one run."""
    return f"{work_dir(spark)}/ledgerwatch/{label}/{uuid.uuid4().hex}"

