"""Session helpers: building a session and finding shared work folders.

Jobs that write (warehouse loads, exports, streams) put their output under
the shared folder the cluster names in ``spark.checkpoint.dir``.  That
folder is read from the session; it must be reachable by every executor
(HDFS, object storage or a shared mount), never a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tillstar", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution (join selection, partition
    coalescing and skew-join splitting) switched on and the web UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when none is configured: a job must not fall back to a
    machine-local folder that other executors cannot see.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"No shared checkpoint folder: set {CHECKPOINT_CONF} (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Fix the rows of ``df`` with a reliable checkpoint in the shared folder.

    The result reads from the checkpoint files, so its lineage is cut: plans
    built on it do not recompute ``df``, and a lost executor costs no
    recomputation of it either.  Writing the checkpoint reruns only the last
    stage of ``df``, since the shuffle outputs of the first run are reused.
    """
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in a new shared folder and read back.

    Spark knows the size of the files, so it broadcasts the table only where it
    is small.  Otherwise a join shuffles both sides itself, which adaptive
    execution needs in order to split hot keys; it cannot do so where a side
    comes straight from an aggregate on the join key.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
