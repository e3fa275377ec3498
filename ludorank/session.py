"""Session settings the jobs are designed for, and shared-storage scratch folders.

Jobs never create or stop a session; callers pass one in. Intermediate
tables that cut lineage are written under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local temporary folder, so
they survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution for runtime re-planning,
# coalescing of small shuffle partitions and splitting of skewed join
# partitions; UTC so that calendar days are UTC days; Arrow for the few
# pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (feed line deduplication, keyed aggregates) in RocksDB,
    # off the JVM heap, so it can grow with the feed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir``). Where none is set, a
    folder under the session's warehouse location is used and registered as
    the checkpoint folder; on a cluster the warehouse lives on shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not conf_dir:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            conf_dir = join_path(warehouse, "ludorank-checkpoints")
        sc.setCheckpointDir(conf_dir)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ludorank-{name}-{uuid.uuid4().hex[:12]}"


def single_use_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that deletes each query's shuffle files when the query ends.

    It suits queries that run once and of which many follow each other. A frame
    that is evaluated again has to shuffle anew.
    """
    beside = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if beside.conf.get(key, None) != value and beside.conf.isModifiable(key):
            beside.conf.set(key, value)
    beside.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return beside


def in_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """``df`` as a frame of another session of the same application, whose settings its queries follow."""
    name = f"ludorank_{uuid.uuid4().hex}"
    df.createGlobalTempView(name)
    try:
        return session.table(f"global_temp.{name}")
    finally:
        session.catalog.dropGlobalTempView(name)


def join_path(root: str, *parts: str) -> str:
    """Join path segments with '/', which works for local paths and URIs alike."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def input_version(spark: SparkSession, path: str) -> int:
    """A number that changes when files under ``path`` are added, removed or replaced."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(found)))
