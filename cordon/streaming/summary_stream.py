"""Keep the hourly summary current as new monthly trip files land.

Both raw tables are read as file streams with their declared schemas, cleaned and
classified exactly as in the batch build. Each micro-batch is summarised on its
own and written, under its batch id, to a ledger of partial summaries; a replayed
batch (after a failure between the write and the checkpoint commit) overwrites
its own ledger entry, so no row is counted twice, and the checkpoint in the shared
folder means a restart resumes after the last committed batch without losing any.
Because every summary measure is a count or a sum, the current summary is the
ledger re-aggregated by key, and ``compact`` folds committed batches into a
snapshot so that reads stay short as batches accumulate; rows dated outside their file's month are dropped as
in the batch build, never moved to the month of their pickup.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.config import DEFAULT_LIMITS, DEFAULT_ZONES, TripLimits, ZoneSets
from cordon.operators.kpis import MEASURES
from cordon.operators.summary import hourly_summary, valid_trips
from cordon.sources import schemas
from cordon.sources.storage import path_exists
from cordon.sources.tables import FOR_HIRE, TAXI, table_path

PARTITION_KEY = ("source", "month", *schemas.SUMMARY_KEY)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lives."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jpath).isDirectory())


class SummaryStream:
    """A streaming summary build: raw file streams in, a ledger of partial summaries out."""

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str, zones: ZoneSets = DEFAULT_ZONES,
                 limits: TripLimits = DEFAULT_LIMITS, files_per_batch: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.zones = zones
        self.limits = limits
        self.files_per_batch = files_per_batch
        self.checkpoint = os.path.join(state_dir, "checkpoint")
        self.ledger = os.path.join(state_dir, "ledger")
        self.snapshots = os.path.join(state_dir, "snapshots")

    def _stream(self, name: str, schema) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = table_path(self.data_dir, name)
        if _is_directory(self.spark, path):
            return reader.parquet(path)
        # A table stored as one file: watch its folder for that file name only.
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)

    def trips(self) -> DataFrame:
        """Valid, classified trips of both sources as one stream."""
        return valid_trips(self._stream(FOR_HIRE, schemas.FOR_HIRE_RAW), self._stream(TAXI, schemas.TAXI_RAW),
                           self.zones, self.limits)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        part = hourly_summary(batch).withColumn("batch_id", F.lit(batch_id))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.ledger))

    def run(self, until_caught_up: bool = True, timeout_s: float | None = None):
        """Start the query; by default process everything available now and stop."""
        writer = self.trips().writeStream.foreachBatch(self._write_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if until_caught_up:
            query.awaitTermination(timeout_s)
        return query

    def _snapshot(self) -> tuple[DataFrame | None, int]:
        """The newest compacted snapshot and the last batch id it covers (-1 when none)."""
        if not path_exists(self.spark, self.snapshots):
            return None, -1
        snaps = self.spark.read.parquet(self.snapshots)
        upto = snaps.agg(F.max("upto")).first()[0]
        return snaps.filter(F.col("upto") == upto).drop("upto"), int(upto)

    def current(self) -> DataFrame:
        """The summary so far: the newest snapshot plus later partial summaries, re-aggregated by key."""
        snap, upto = self._snapshot()
        ledger = None
        if path_exists(self.spark, self.ledger):
            ledger = self.spark.read.parquet(self.ledger).filter(F.col("batch_id") > upto).drop("batch_id")
        parts = [p.select(*schemas.SUMMARY_COLUMNS) for p in (snap, ledger) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schemas.SUMMARY)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        out = rows.groupBy(*PARTITION_KEY).agg(*[F.sum(m).alias(m) for m in MEASURES])
        return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SUMMARY.fields])

    def compact(self) -> int:
        """Fold every committed partial summary into a new snapshot; return the last batch id it covers.

        Call it after ``run`` has returned: every batch in the ledger is committed
        then. Snapshots are written beside the ledger, never in place of it, so a
        reader sees either the old or the new snapshot plus the batches after it.
        """
        if not path_exists(self.spark, self.ledger):
            return -1
        upto = self.spark.read.parquet(self.ledger).agg(F.max("batch_id")).first()[0]
        _, done = self._snapshot()
        if upto is None or upto <= done:
            return done
        merged = self.current().withColumn("upto", F.lit(int(upto)))
        (merged.repartition("source", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("upto").parquet(self.snapshots))
        return int(upto)
