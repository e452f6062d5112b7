"""Incremental versions of the jobs for a continuously arriving feed.

Each job reads its feed with Structured Streaming and keeps a Parquet table current
by replacing, in every micro-batch, only the partitions the batch touches.  Progress
and operator state live in a checkpoint under the cluster's shared folder, so a
stopped or failed run resumes where it left off; every batch write is idempotent, so
a batch replayed after a failure leaves the same table.
"""

from climastay.streaming.jobs import (
    streaming_daily_active_stations,
    streaming_monthly_weather_upsert,
    streaming_observation_dedup,
    streaming_series_revision_upsert,
)

__all__ = [
    "streaming_daily_active_stations",
    "streaming_monthly_weather_upsert",
    "streaming_observation_dedup",
    "streaming_series_revision_upsert",
]
