"""Spark session settings and shared-storage helpers.

Every job in the package runs on a plain ``SparkSession``. ``build_session``
gives the settings the jobs are tuned for (adaptive execution, UTC, Arrow);
on a cluster the session usually comes from the platform and only
``checkpoint_dir`` matters: intermediate tables that must survive lost
executors are written below the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings the jobs assume. Shuffle partitions are sized by the
#: caller; adaptive execution coalesces small partitions and splits skewed
#: ones at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Spark's setting that deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting that shuffles both sides of a join anew unless they are dealt by all of its keys.
ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
#: Spark's setting for the most bytes of files that a task reads, and what written tables use: Parquet files of match lines
#: are many times as large in memory, where a task sorts them for its shuffle.
INPUT_BYTES, TASK_INPUT = "spark.sql.files.maxPartitionBytes", "16m"
#: Spark's fixed number of parts that rows are dealt into, and the library's own setting of how many the matches need: tasks
#: of a fixed number grow with the data, and spill.
SHUFFLE_PARTS, MATCH_PARTS = "spark.sql.shuffle.partitions", "homefield.matchParts"
#: Spark's setting of how many files a task may write at once before it sorts its rows by file.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "homefield", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path in it; works for every store that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def shuffle_parts(spark: SparkSession) -> int:
    """How many parts rows are dealt into: Spark's setting, or more if the matches need them."""
    return max(int(spark.conf.get(SHUFFLE_PARTS)), int(spark.conf.get(MATCH_PARTS, "0")))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder for lineage cuts, as configured on the session.

    ``spark.checkpoint.dir`` names a folder every executor can reach. The
    folder is registered with the SparkContext so ``DataFrame.checkpoint``
    uses it. Returns ``None`` when the session names no folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder for a written table."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def state_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for the state of an incremental job (stored tables, stream checkpoints).

    The shared ``spark.checkpoint.dir`` when the session names one, else the
    session's streaming checkpoint root ``spark.sql.streaming.checkpointLocation``,
    else its warehouse folder ``spark.sql.warehouse.dir``: all locations the
    session's configuration declares as storage, never a guessed local folder.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.streaming.checkpointLocation", None) \
        or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table", joined_in_place: bool = False, dealt_by: list[str] | None = None) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet below the shared
    checkpoint folder and reading it back.

    The written table keeps column pruning and filter pushdown for every
    later reader, and a lost executor only re-reads files instead of
    replaying the lineage. Every reader sees the same rows, whatever the
    session's settings: without a checkpoint folder the table goes to the
    next storage location that the session declares (see ``state_path``).
    The shuffle files of the write are deleted as soon as it is done.
    With ``joined_in_place``, tables that are both dealt by some of the keys
    of their join, such as the league season, are joined without a shuffle.
    The table keeps its rows in buckets by the columns ``dealt_by``, one for
    each shuffle partition, so readers that deal by them find them dealt.
    Large tables are dealt into more parts than the session's setting says
    (see ``shuffle_parts``), so that a task's rows fit into its memory.
    """
    spark = df.sparkSession
    path = state_path(spark, name)
    parts = shuffle_parts(spark)
    settings = {SHUFFLE_CLEANUP: "true", INPUT_BYTES: TASK_INPUT, SHUFFLE_PARTS: str(parts), OPEN_FILES: "50"} | ({ALL_JOIN_KEYS: "false"} if joined_in_place else {})
    earlier = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        if dealt_by:
            table = f"{name}_{uuid.uuid4().hex}"
            df.write.mode("errorifexists").format("parquet").bucketBy(parts, *dealt_by).option("path", path).saveAsTable(table)
        else:
            df.write.mode("errorifexists").parquet(path)
    finally:
        for key, value in earlier.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.table(table) if dealt_by else spark.read.parquet(path)


def sized_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast-hint ``df`` only when its counted size is within ``max_rows``.

    The frame is checkpointed first (when a shared folder exists) so the
    count and the later join read the same materialised rows. Beyond the
    bound the frame is returned unhinted and the join shuffles normally.
    """
    from pyspark.sql import functions as F

    df = materialize(df, "dimension")
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
