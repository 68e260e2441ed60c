"""Feed a streaming job from a table whose daily partitions may be overwritten.

Streaming the data files directly would ingest rewritten partitions twice and pick up partial writes. Instead, the
stream carries a notification each time a partition completes, and each batch reads those partitions' current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adoptgauge.operators.periods import collect_distinct_days
from adoptgauge.sources import files
from adoptgauge.sources.day_table import DayPartitionedTable
from adoptgauge.sources.metric_log import MetricLog
from adoptgauge.streaming.job import StreamJob

PublishedSource = DayPartitionedTable | MetricLog

POLL_INTERVAL_SECONDS = 15


def poll_completed_days(
    job: StreamJob, table: PublishedSource, every: str | None = None
) -> None:
    """Pass each completed partition to a job in full, and again after each rewrite. Block until the job terminates."""
    notification_folder = f"{job.folder}/notices"

    def write_notifications() -> None:
        existing_names = {
            path.rsplit("/", 1)[-1]
            for path in files.find(job.spark, f"{notification_folder}/*")
        }
        for day, completed_at in sorted(table.finished_at().items()):
            if (name := f"{day}_{completed_at}") not in existing_names:
                files.create_file_atomically(
                    job.spark, notification_folder, name, str(day)
                )

    def process_batch(notifications_df: DataFrame, batch_id: int) -> None:
        job.absorb(
            job.prepare(
                table.read(
                    collect_distinct_days(
                        notifications_df.selectExpr("date(value) AS dt")
                    )
                )
            ),
            batch_id,
        )

    write_notifications()
    query = job.run(
        job.spark.readStream.text(
            f"{notification_folder}/[0-9]*"
        ).writeStream.foreachBatch(process_batch),
        every,
    )
    while not query.awaitTermination(POLL_INTERVAL_SECONDS):
        write_notifications()
