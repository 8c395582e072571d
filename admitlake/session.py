"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job here is written for: adaptive execution re-plans joins and
# shuffle sizes at run time (and splits skewed join partitions), the session time
# zone is pinned so timestamps compare the same everywhere, and Arrow batches stay
# small because page batches carry whole HTML documents.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "admitlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder, which is then also registered as
    the checkpoint folder; a cluster session without it is an error, because a
    machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    chosen = conf_dir or sc_dir
    if not chosen:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        chosen = tempfile.mkdtemp(prefix="admitlake-")
        spark.conf.set("spark.checkpoint.dir", chosen)
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(chosen)
    return chosen.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder for one run's output."""
    return os.path.join(work_dir(spark), "admitlake", name, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators backed by Arrow batches run library code inside executors, so the
    package is zipped in a folder of the driver's own and handed to ``addPyFile``,
    which serves it to every executor. The shared work folder is not involved, so
    it may be any URI that Spark can write to.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="admitlake-")), "admitlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("admitlake", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, in which case the last value counts.

    Otherwise one such object makes the whole text around it unreadable. Spark reads
    this setting when a query runs, so it stays on for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    Used where a costly intermediate result (parsed pages, split names) feeds
    several branches of a plan: the branches then scan the written table instead
    of recomputing it, and the lineage is cut, so a lost executor only costs a
    rescan of the written files.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread the rows of ``df`` evenly over the cores of the cluster, unless they already are.

    Heavy per-row work (HTML tokenizing, JSON parsing of whole files) is only as
    parallel as its input. A file with one row group is read by one task, even where
    Spark plans many for it, as the others find nothing to read. So the rows of
    every partition are counted first (without reading any column), and an input of
    which one task would get far more than its share is dealt out round-robin. Any
    other input is left as it is and costs no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    rows, largest = (df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
                     .agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first())
    return df.repartition(target) if 2 * largest > 3 * -(-rows // target) else df
