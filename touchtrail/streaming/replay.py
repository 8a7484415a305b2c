"""Backfill a streaming job's tables by replaying the history of its feeds."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.sources.feeds import delivered_by, feed_path, read_feed
from touchtrail.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_feeds(
    job: StreamJob, source_path: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the stored feeds through `job`, unchanged and in arrival order, and return its result.

    The retention window is split into `deliveries` equal load-time intervals. Each interval is written to the
    job's input folder, then the stream resumes from its checkpoint, processes the available data and stops.
    """
    settings = job.settings
    input_path = f"{job.folder}/inbox"
    history = {
        feed: read_feed(job.spark, source_path, feed, settings.as_of)
        for feed in job.feeds
    }
    boundaries = [
        settings.cutoff + (settings.as_of - settings.cutoff) * n / deliveries
        for n in range(1, deliveries)
    ]
    arrival_filters = [F.lit(False), *map(delivered_by, boundaries), F.lit(True)]
    for arrived_by_start, arrived_by_end in pairwise(arrival_filters):
        for feed, df in history.items():
            batch_df = df.filter(arrived_by_end & ~arrived_by_start).select(
                *job.feeds[feed]
            )
            batch_df.write.parquet(feed_path(input_path, feed.name), mode="append")
        job.start(input_path).awaitTermination()
    return job.result()
