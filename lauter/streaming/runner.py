"""Utilities for starting streaming queries and replaying stored tables as streams."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from lauter.storage.sinks import append_rows

REPLAY_BATCH_COUNT = 3


@dataclass(frozen=True)
class StreamRunner:
    """Checkpoint and trigger settings for a streaming job. Restarting with the same ``checkpoint`` resumes it.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query keeps running. Otherwise it stops after
    processing all available data.
    """

    checkpoint: str
    every: str | None = None

    def each_batch(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and its id. The last batch may be replayed on restart."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)


def slices(
    df: DataFrame, order_col: str, num_batches: int = REPLAY_BATCH_COUNT
) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similarly sized ascending ranges of ``order_col``, which must be non-null."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    # Collect the bounds as strings to avoid time zone conversion of timestamps.
    bounds = (
        df.agg(percentile_approx(order_col, quantiles).cast("array<string>")).first()[0]
        if quantiles
        else None
    )
    for bound in dict.fromkeys(bounds or []):
        within_bound = col(order_col) <= lit(bound).cast(df.schema[order_col].dataType)
        yield df.where(within_bound)
        df = df.where(~within_bound)
    yield df


def replay(
    df: DataFrame,
    order_col: str,
    landing_dir: str,
    num_batches: int = REPLAY_BATCH_COUNT,
) -> Iterator[DataFrame]:
    """Replay a stored table for a backfill or test run by appending it to ``landing_dir`` in batches.

    Yields a streaming DataFrame over ``landing_dir`` after each append, so that a job can process the new data.
    """
    for batch_df in slices(df, order_col, num_batches):
        append_rows(batch_df, landing_dir)
        yield df.sparkSession.readStream.schema(df.schema).parquet(landing_dir)
