"""Stream source, checkpointed runner and the per-batch commit log."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk import schemas
from boardwalk.plans.storage import exists


# Landed files that a micro-batch takes, in bytes.  Every batch has a fixed cost and some rewrite
# their table, so a backlog of many small files must not be worked off file by file.
BATCH_BYTES = 256 << 20
# Most partitions of a stream's state.  Each is loaded and committed in every micro-batch, however few ids it has.
STATE_PARTITIONS = 24


def landed_responses(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed responses as a stream, as many landed files per micro-batch as ``batch_bytes`` hold, at least one."""
    return (spark.readStream.schema(schemas.BOARD_RESPONSES)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(landing_dir))


def distinct_landings(stream: DataFrame) -> DataFrame:
    """Each response id once, however late a repeated landing arrives (state per id)."""
    return stream.dropDuplicates(["response_id"])


@contextmanager
def state_partitions(spark: SparkSession, most: int = STATE_PARTITIONS) -> Iterator[None]:
    """Streams started inside keep their state in at most ``most`` partitions; the session's setting comes back.

    A checkpoint fixes their number, so a restarted stream stays with the one it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_to_end(stream: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, then stop."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(availableNow=True))
    with state_partitions(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()


class CommitLog:
    """Append-only log of finished micro-batches with the folders they wrote.

    Each attempt at a batch writes to new folders, and only logged folders are
    read.  What a stopped attempt wrote therefore never counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self) -> DataFrame | None:
        return self.spark.read.parquet(self.folder) if exists(self.spark, self.folder) else None

    def done(self, batch_id: int) -> bool:
        log = self._read()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def commit(self, batch_id: int, path: str, value: str | None = None) -> None:
        row = self.spark.createDataFrame([(batch_id, path, value)], "batch_id long, path string, value string")
        row.write.mode("append").parquet(self.folder)

    def latest(self):
        log = self._read()
        return None if log is None else log.orderBy(F.desc("batch_id")).first()

    def _column(self, name: str) -> list[str]:
        log = self._read()
        return [] if log is None else [r[0] for r in log.orderBy("batch_id").select(name).collect()]

    def paths(self) -> list[str]:
        return self._column("path")

    def values(self) -> list[str]:
        return self._column("value")
