"""Stateful streaming jobs over daily features, where each day's result depends on earlier days."""

from __future__ import annotations

from abc import abstractmethod

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by

from adoptgauge.frames import cached, create_small_df
from adoptgauge.model.geometry import POINT_COLUMNS, select_model_inputs, project
from adoptgauge.model.labelling import daily_labels
from adoptgauge.model.online import Centroids
from adoptgauge.model.segment_model import SegmentModel
from adoptgauge.operators.hysteresis import DEFAULT_DELTA, apply_hysteresis
from adoptgauge.operators.periods import collect_distinct_days, get_latest_day
from adoptgauge.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MODEL_FEATURES,
    TEXT,
    VECTOR,
    build_schema,
)
from adoptgauge.streaming.batch_log import BatchLog
from adoptgauge.streaming.job import UpsertJob

QUARANTINED_FEATURES = build_schema(
    customer_id=TEXT, **dict.fromkeys(MODEL_FEATURES, DOUBLE), reason=TEXT, dt=DATE
)


class FeatureDayJob(UpsertJob):
    """Base class for jobs that process complete days of features in chronological order.

    Rows dated on or before the last processed day (late data or a rewritten day) cannot be applied. They are
    written to `quarantine`, so the job continues without double-counting or silently dropping them.
    """

    day_column: str

    def __init__(self, spark: SparkSession, job_dir: str, model: SegmentModel) -> None:
        super().__init__(spark, job_dir)
        self.model = model
        self.quarantine = BatchLog(
            spark, f"{self.folder}/quarantine", QUARANTINED_FEATURES, "dt"
        )

    def prepare(self, features_df: DataFrame) -> DataFrame:
        return select_model_inputs(features_df, "customer_id", "dt")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        is_late = (
            col("dt") <= lit(get_latest_day(self.table.read(), self.day_column))
        ).eqNullSafe(True)
        self.quarantine.append(
            batch_df.filter(is_late).withColumn("reason", lit("day_already_passed")),
            batch_id,
        )
        return self.advance(batch_df.filter(~is_late))

    @abstractmethod
    def advance(self, inputs_df: DataFrame) -> DataFrame:
        """Return the rows to upsert into the table, given the model inputs for new days."""


class SegmentAssignment(FeatureDayJob):
    """Scores and labels daily features, then applies hysteresis. Each customer's table row also stores their state."""

    day_column = "last_dt"
    schema = build_schema(
        customer_id=TEXT,
        last_dt=DATE,
        score=INT,
        new_label=INT,
        segment=INT,
        days_seen=LONG,
        switches=LONG,
        days_held=LONG,
    )
    # Nearly every customer is updated each day.
    max_changes = 0

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        model: SegmentModel,
        delta: float = DEFAULT_DELTA,
    ) -> None:
        super().__init__(spark, job_dir, model)
        self.delta = delta

    def advance(self, inputs_df: DataFrame) -> DataFrame:
        state_df = self.table.read().withColumnRenamed("last_dt", "dt")
        return apply_hysteresis(
            daily_labels(inputs_df, self.model), self.delta, state_df
        ).selectExpr(
            "*",
            "dt AS last_dt",
            "1L AS days_seen",
            "if(switched, 1L, 0L) AS switches",
            "if(segment != new_label, 1L, 0L) AS days_held",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            *[
                max_by(name, "last_dt").alias(name)
                for name in ("last_dt", "score", "new_label", "segment")
            ],
            *[
                F.sum(name).alias(name)
                for name in ("days_seen", "switches", "days_held")
            ],
        )


class CentroidUpdates(FeatureDayJob):
    """Incrementally updates and logs a model's centroids for each new day. The latest logged day is the state."""

    day_column = "dt"
    schema = build_schema(
        dt=DATE, segment=INT, n_rows=LONG, weight=LONG, centroid=VECTOR
    )

    def advance(self, inputs_df: DataFrame) -> DataFrame:
        current, log_rows = self._latest(), []
        # Sort by day so that each day's filter can skip other days' cached blocks using their statistics.
        with cached(
            project(inputs_df, self.model)
            .select("dt", *POINT_COLUMNS)
            .sortWithinPartitions("dt")
        ) as points_df:
            for day in collect_distinct_days(points_df):
                updated = current.after(points_df.filter(col("dt") == day))
                columns = (
                    arr.tolist()
                    for arr in (
                        updated.weights - current.weights,
                        updated.weights,
                        updated.positions,
                    )
                )
                log_rows.extend(
                    (day, segment, *values)
                    for segment, values in enumerate(zip(*columns))
                )
                current = updated
        return create_small_df(self.spark, log_rows, self.schema)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["dt", "segment"])

    def _latest(self) -> Centroids:
        k = len(self.model.centroids)
        rows = self.table.read().orderBy(desc("dt"), "segment").limit(k).collect()
        if not rows:
            return Centroids(np.array(self.model.centroids), np.zeros(k, np.int64))
        return Centroids(
            np.array([row.centroid for row in rows]),
            np.array([row.weight for row in rows]),
        )
