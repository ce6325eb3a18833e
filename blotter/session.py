"""Session settings the analyses are written for, and the shared work folder.

The analyses only need a plain ``SparkSession``; :func:`build_session` is a
convenience for scripts and tests that sets the options they rely on:

- UTC session time zone, so parsed occurrence days are midnight UTC;
- adaptive execution with skew-join splitting and partition coalescing,
  because report positions and areas are skewed (a few blocks and one area
  hold a large share of reports);
- no web UI.

Work folders (stand-in files, stream checkpoints, written tables) live under
the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
shared file system. :func:`work_dir` reads that setting from the session; only
a local-mode session without it gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "blotter",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the analyses."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions or 200),
    }
    if checkpoint_dir:
        conf[CHECKPOINT_DIR_KEY] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on a cluster that names none is an error: the analyses must not
    guess a folder, since a machine-local one breaks as soon as executors
    run on other machines. Only a local-mode session gets its own folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: a folder of
        # this machine is as shared as it gets. Remember it for the session.
        root = tempfile.mkdtemp(prefix="blotter-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that write intermediate tables"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the
    checkpoint root and return it read back.

    For a small intermediate table used by several branches of one plan:
    each branch then reads the written table instead of recomputing it from
    the inputs, and a lost executor costs a re-read, not a recomputation.
    Unlike ``DataFrame.checkpoint``, the table is computed once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
