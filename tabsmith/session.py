"""Session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tabsmith") -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The setting is read from the session. When it is unset (a local session,
    as in tests) a fresh folder under the system temporary directory is used
    and recorded in the session, so that later calls agree. On a cluster
    every machine would see another such folder, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        import tempfile

        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tabsmith-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def shuffle_tasks(spark: SparkSession) -> int:
    """The session's number of shuffle partitions.

    A shuffle that asks for this number keeps it. Otherwise Spark joins small partitions up to a size
    on disk, whose rows can take many times as much memory.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_round(df: DataFrame) -> DataFrame:
    """Checkpoint a table that a loop joins with itself again and again.

    ``DataFrame.checkpoint`` keeps Spark's estimate of the table's size, and a join multiplies the
    estimates of its sides. Over the rounds of a loop that number gets twice as many digits or more each
    time, until it fills the driver's memory. The table returned here has Spark's size for unknown tables.
    """
    spark, stored = df.sparkSession, df.checkpoint()._jdf
    rows = stored.queryExecution().toRdd()
    return DataFrame(spark._jsparkSession.internalCreateDataFrame(rows, stored.schema(), False), spark)
