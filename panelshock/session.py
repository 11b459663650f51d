"""Session helpers: a configured local session for command-line runs, and the
shared working folder for jobs that write tables or cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "panelshock", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset so ``spark-submit`` decides; size
    ``spark.sql.shuffle.partitions`` to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh local folder is
    created and registered; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that write working tables")
    root = tempfile.mkdtemp(prefix="panelshock-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


#: Rows of a table that one task gets, on average.
ROWS_PER_TASK = 1_000_000

#: Bytes of stored tables that one task reads. Panel rows take about two bytes each in a
#: file and a hundred in memory, where tasks hold them to sort them into many partitions.
SPLIT_BYTES = 8 << 20


def use_small_splits(spark: SparkSession) -> None:
    """Sets the session's bytes per reading task to SPLIT_BYTES, unless it is lower already."""
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SPLIT_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))


def by_region(df: DataFrame, source: DataFrame | None = None, rows_per_task: int | None = None) -> DataFrame:
    """``df`` with all rows of a region in one partition, and the more partitions the more
    rows ``source`` has (``df`` itself unless given: a stored table, whose rows are cheap to count).
    ``rows_per_task`` is ROWS_PER_TASK unless given.

    Panel rows are so alike that they shrink to a few bytes in a shuffle. Partitions that
    Spark sizes by bytes hold many millions of them, and sorts run out of memory. Small tables get two tasks a
    core, which evens out regions of unequal size. Lowers the session's bytes per reading task.
    """
    use_small_splits(df.sparkSession)
    tasks = -(-(df if source is None else source).count() // (rows_per_task or ROWS_PER_TASK))
    return df.repartition(max(2 * df.sparkSession.sparkContext.defaultParallelism, tasks), "region")


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new folder under the checkpoint root and read back, for a
    result that one plan uses several times."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkingTables:
    """Working tables of one run, in a new folder of its own under the checkpoint root."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.count = spark, new_work_dir(spark, name), 0

    def keep(self, table: DataFrame) -> DataFrame:
        """``table``, written and read back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def result(self, table: DataFrame) -> DataFrame:
        """As ``keep``, for the run's result, which needs none of the other tables any more.
        They are deleted."""
        stored = self.keep(table)
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for number in range(1, self.count):
            path = hadoop.Path(f"{self.folder}/{number}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return stored
