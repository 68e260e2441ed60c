"""Replay stored tables through a streaming job to backfill its state or to test it."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from adoptgauge.errors import InvalidSettingError
from adoptgauge.frames import run_in_parallel, union_by_name
from adoptgauge.operators.periods import get_day_range
from adoptgauge.sources import files
from adoptgauge.streaming.job import StreamJob

DEFAULT_WAVES = 2


def feed_job(
    job: StreamJob, input_dfs: Sequence[DataFrame], file_format: str = "parquet"
) -> None:
    """Append each DataFrame to its own source directory, then run the job from its checkpoint to process the rows."""
    dfs_by_path = {
        f"{job.folder}/inbox/{index}": df for index, df in enumerate(input_dfs)
    }
    options = files.get_write_options(file_format)
    write_tasks = [
        partial(df.write.save, path, file_format, "append", **options)
        for path, df in dfs_by_path.items()
    ]
    run_in_parallel(job.spark, write_tasks)
    streams = [
        files.read_file_stream(job.spark, path, df.schema, file_format)
        for path, df in dfs_by_path.items()
    ]
    job.start(*streams).awaitTermination()


def replay(
    job: StreamJob,
    input_dfs: Sequence[DataFrame],
    arrival_day: Column,
    max_waves: int = DEFAULT_WAVES,
    file_format: str = "parquet",
) -> DataFrame:
    """Replay all rows in arrival-day order and return the job's result.

    The input is split into at most `max_waves` chunks of whole days (waves). The job stops after each wave and
    restarts from its checkpoint.
    """
    if max_waves < 1:
        raise InvalidSettingError(f"a replay needs at least one wave, not {max_waves}")
    day_range = get_day_range(
        union_by_name(df.select(arrival_day.alias("dt")) for df in input_dfs)
    )
    if day_range is None:
        feed_job(job, input_dfs, file_format)
    else:
        for chunk in day_range.chunks(math.ceil(len(day_range) / max_waves)):
            feed_job(
                job,
                [
                    df.filter(arrival_day.between(chunk.first, chunk.last))
                    for df in input_dfs
                ],
                file_format,
            )
    return job.result()
