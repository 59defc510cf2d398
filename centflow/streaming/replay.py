"""Replay stored tables through a streaming job for backfills or trial runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centflow.sources.scratch import new_scratch_folder
from centflow.streaming.schedule import Schedule, await_all, read_file_stream


class Replay:
    """Replays a table in similarly sized increments, ordered by the numeric ``arrival_order``.

    Rows with equal values go in the same increment, and rows with a null value go in the first.
    """

    def __init__(
        self, rows: DataFrame, schema: str, arrival_order: Column, increments: int = 3
    ):
        spark = rows.sparkSession
        self.increments = increments
        self.has_landed = False
        self._waiting = new_scratch_folder(spark, "replay")
        self._landing = new_scratch_folder(spark, "landing")
        quantiles = [index / increments for index in range(1, increments)]
        boundaries = (
            rows.agg(F.percentile_approx(arrival_order, quantiles)).first()[0]
            if quantiles
            else None
        )
        increment = sum(
            (
                F.when(arrival_order > boundary, 1).otherwise(0)
                for boundary in boundaries or []
            ),
            F.lit(0),
        )
        self._waiting.write(rows.withColumn("increment", increment), {}, "increment")
        self._landing.create()
        self.stream = read_file_stream(spark, self._landing.path, schema)

    def land(self, index: int) -> None:
        """Publish an increment to ``stream``, setting ``has_landed`` after the last one."""
        for name in self._waiting.names(f"increment={index}"):
            self._waiting.move(name, self._landing)
        self.has_landed = index + 1 >= self.increments


def run_replays(
    replays: Sequence[Replay],
    start_job: Callable[[Schedule], StreamingQuery | list[StreamingQuery]],
    schedule: Schedule,
) -> None:
    """Publish the increments in order, running the job to completion after each one."""
    for index in range(max(replay.increments for replay in replays)):
        for replay in replays:
            replay.land(index)
        await_all(start_job(schedule))
