"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every tripmart job relies on.  Calendar logic is written so that it
#: does not depend on the session time zone, but UTC keeps printed times and
#: any zone-aware function honest.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # A task keeps a file open for each month it meets, so it need not sort its trips by
    # month; it sorts only what is left when it meets more months than this.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # In memory trips take up to seventeen times their size in Parquet.
    "spark.sql.files.maxPartitionBytes": "32m",
}

#: Trips whose keys one task groups at most, about.
TRIPS_PER_TASK = 1_000_000


def build_session(master: str | None = None, app_name: str = "tripmart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with tripmart's settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (roughly input bytes / 128 MiB); AQE coalesces small partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session created elsewhere."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def shuffles_for(spark: SparkSession, trips: int) -> Iterator[None]:
    """While this lasts, the session's shuffles deal ``trips`` to as many tasks as they need.

    Otherwise Spark joins partitions by their compressed size, which says little about the
    memory that grouping takes, and has no more of them for larger tables.  If one task per
    core is enough, nothing changes.
    """
    tasks = -(-trips // TRIPS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    wanted = {"spark.sql.shuffle.partitions": str(tasks),
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this application.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh private folder, so a cluster job never writes to
    a machine-local path.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir appends a per-application folder; use its parent
        return current.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach")
    local_dir = tempfile.mkdtemp(prefix="tripmart-")
    spark.sparkContext.setCheckpointDir(local_dir)
    spark.conf.set("spark.checkpoint.dir", local_dir)
    return local_dir


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path under the shared root for one run of a job; the first write makes the folder."""
    return f"{shared_root(spark)}/tripmart/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Spark then knows its size and plans joins with it by that, and a lost
    executor does not send the work back to the start.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
