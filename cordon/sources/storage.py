"""Where jobs keep their tables: a shared folder named by the session.

Results that later stages reuse, and tables that cut long lineages, live under the
folder the cluster names in ``spark.checkpoint.dir`` (or ``cordon.output.dir`` when
set), so that every executor sees them and they survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "cordon.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session: ``cordon.output.dir``, else the checkpoint folder."""
    for key in (OUTPUT_CONF, CHECKPOINT_CONF):
        value = spark.conf.get(key, None)
        if value:
            return value
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir()
    if ckpt:
        return os.path.dirname(ckpt.rstrip("/"))
    if sc.master.startswith("local"):
        # A single-machine session has no cluster folder: give it a scratch folder once.
        scratch = tempfile.mkdtemp(prefix="cordon-local-")
        sc.setCheckpointDir(scratch)
        return os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or cordon.output.dir) to a folder "
        "that all executors can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/Dataset checkpoints at the shared folder if the context has none yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder."""
    return os.path.join(shared_dir(spark), "cordon", *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used after iterative or many-stage plans so that a lost executor does not force
    a recomputation from the raw files, and so that the plan stays small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_small(df: DataFrame) -> DataFrame:
    """Keep a table of bounded size, such as a row a day or a zone, in memory and in one partition.

    A cached table keeps the partitions of its last shuffle. Each later job would start a task for
    every one of them, and nearly all are empty.
    """
    return df.repartition(1).cache()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it lives."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and change time of each file at or below ``path``, in order; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files, found = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)
