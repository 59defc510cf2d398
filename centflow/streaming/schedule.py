"""Streaming sources and micro-batch job scheduling."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from centflow.sources.scratch import scratch_scope
from centflow.sources.table import WriterStep

logger = logging.getLogger(__name__)

IncrementJob = Callable[[DataFrame, WriterStep], object]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using an explicit schema.

    ``max_bytes_per_trigger`` splits a backlog into micro-batches of roughly that size, so a
    failure only reprocesses one batch. No files are skipped.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def read_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per trigger, for jobs that must run even without new data."""
    reader = spark.readStream.format("rate-micro-batch")
    return (
        reader.options(rowsPerBatch=1, numPartitions=1)
        .load()
        .selectExpr("value AS tick")
    )


@dataclass(frozen=True)
class Schedule:
    """Trigger, checkpoint and retry settings for a streaming job.

    If ``every`` is set, the job runs at that interval until stopped. Otherwise it processes the
    available input and exits. Spark runs one micro-batch per job at a time and merges missed
    triggers into the next. A failed batch is retried up to ``retries`` times. ``checkpoints`` is
    tied to the job's output tables: store them together, and reset both or neither.
    """

    checkpoints: str
    every: timedelta | None = None
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=1)

    def start(
        self,
        name: str,
        stream: DataFrame,
        job: IncrementJob,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run ``job`` on each micro-batch. The last batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._run_with_retries(job, batch_df, WriterStep(name, batch_id))

        writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every.total_seconds()} seconds"
            )
        return writer.option("checkpointLocation", f"{self.checkpoints}/{name}").start()

    def _run_with_retries(
        self, job: IncrementJob, batch_df: DataFrame, step: WriterStep
    ) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                with scratch_scope():
                    job(batch_df, step)
                return
            except Exception:
                if not retries_left:
                    raise
                logger.exception(
                    "%s failed; trying again in %s", step, self.retry_delay
                )
                time.sleep(self.retry_delay.total_seconds())


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = queries if isinstance(queries, list) else [queries]
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
