"""Session helpers: recommended settings, shared scratch space, checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Largest row count a side may have to be broadcast by `broadcast_checked`.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Intermediate tables written by this process and not yet deleted.
_stages: list[str] = []


def build_session(master: str | None = None, app_name: str = "quarry", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and report tables below it, never to a
    machine-local temporary folder. Only a local session may do without the setting; it
    uses the warehouse folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/scratch"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in the block when it ends, not when the driver collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df: DataFrame, name: str = "stage", codec: str | None = None) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared folder and
    reading it back.

    One pass computes the plan (a reliable RDD checkpoint would compute it
    twice); the result survives the loss of executors, is not recomputed by
    later actions, and its scans get column pruning and filter pushdown. Shuffle files
    of the plan are deleted as soon as the table is written. ``codec`` compresses the table
    otherwise than the session does.
    """
    path = new_output_dir(df.sparkSession, f"stage-{name}")
    with shuffles_deleted(df.sparkSession):
        df.write.mode("overwrite").parquet(path, compression=codec)
    _stages.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_stages() -> list[str]:
    """Folders of the tables that :func:`materialize` wrote in this process and that still exist, oldest first."""
    return list(_stages)


def release_stages(spark: SparkSession, paths: list[str] | None = None) -> None:
    """Delete tables that :func:`materialize` wrote in this process: those in ``paths``, or all.

    Call it once the results that were computed from them have been written or collected.
    Other folders in ``paths`` are left alone.
    """
    for name in written_stages() if paths is None else paths:
        if name in _stages:
            _stages.remove(name)
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def release_tables(*tables: DataFrame) -> None:
    """Delete the tables of :func:`materialize` that ``tables`` read, once nothing needs them any more."""
    for table in tables:
        files = table.inputFiles()
        # The name of a folder is unique, however the path to it is written.
        release_stages(table.sparkSession, [path for path in written_stages() if any(f"/{path.rsplit('/', 1)[1]}/" in file for file in files)])


def broadcast_checked(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged so the join falls back to a shuffle
    (and adaptive execution may still broadcast from measured sizes).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
