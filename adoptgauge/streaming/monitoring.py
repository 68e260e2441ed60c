"""Streaming jobs that raise alarms on incoming monitoring points or published segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from adoptgauge.days import ONE_DAY, build_days_filter
from adoptgauge.frames import (
    cached,
    max_row_per_key,
    create_lookup_df,
    prefilter_by_keys,
    union_by_name,
)
from adoptgauge.operators import alarms, early_warning
from adoptgauge.operators.drift import count_memberships
from adoptgauge.operators.periods import build_date_spine
from adoptgauge.operators.score_reports import count_scores
from adoptgauge.schemas import (
    ALARM_STATES,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from adoptgauge.streaming.batch_log import BatchLog
from adoptgauge.streaming.job import UpsertJob


class AlarmStates(UpsertJob):
    """Maintains daily alarm states, upserting a day whenever one of its data points arrives.

    A day with no data points for an alarm only gets a row if the missing data triggers that alarm.
    """

    output_mode = "update"
    schema = ALARM_STATES[:].add("batch", LONG)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        rules: Sequence[alarms.AlarmRule] = alarms.DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, job_dir)
        self.rules = rules

    def prepare(self, points_df: DataFrame) -> DataFrame:
        return alarms.aggregate_daily_metrics(points_df, self.rules)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            super().absorb(batch_df, batch_id)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        spine_df = build_date_spine(
            batch_df.select("day").union(self.table.read().select("day")), "day"
        )
        states_df = alarms.evaluate_alarm_rules(
            spine_df.join(batch_df, "day", "left"), self.rules
        )
        updates_df = states_df.filter(
            (col("n_points") > 0) | (col("state") == alarms.STATE_ALARM)
        )
        # Each update carries a day's full aggregates, so the latest batch overwrites earlier ones.
        # Days with no data points get a null batch so that they never overwrite existing aggregates.
        return updates_df.withColumn(
            "batch", when(col("n_points") > 0, batch_id).cast("long")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df, ["alarm", "day"], ["batch", "n_points", "value", "state"]
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")


class DriftWarnings(UpsertJob):
    """Evaluates drift and churn alarms for days whose published segments arrive in parts; see `early_warning`.

    Each row carries its part number (`part_no`) and its day's part count (`n_parts`). Without these columns, each
    day is treated as a single part. A micro-batch contains complete parts in any order, and a redelivered part
    replaces its earlier version.

    Each batch appends aggregates for its own parts: score counts, and counts of customer pairs with adjacent days.
    Alarms are evaluated after every part from these aggregates alone, so results do not depend on batch boundaries.
    """

    schema = build_schema(
        dt=DATE,
        alarm=TEXT,
        batch=LONG,
        status=TEXT,
        parts=LONG,
        complete=BOOLEAN,
        baseline_complete=BOOLEAN,
        n_rows=LONG,
        value=DOUBLE,
        at_least=DOUBLE,
        warned_at_part=INT,
        value_at_warning=DOUBLE,
    )

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        members_schema = build_schema(
            customer_id=TEXT, segment=INT, part_no=INT, n=LONG, dt=DATE
        )
        scores_schema = build_schema(
            part_no=INT, n_parts=INT, score=INT, n=LONG, dt=DATE
        )
        pairs_schema = build_schema(
            part_no=INT, baseline_part=INT, pairs=DOUBLE, changed=DOUBLE, dt=DATE
        )
        self.members = BatchLog(spark, f"{self.folder}/members", members_schema, "dt")
        self.scores = BatchLog(spark, f"{self.folder}/scores", scores_schema, "dt")
        self.pairs = BatchLog(spark, f"{self.folder}/pairs", pairs_schema, "dt")

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            df
            if "part_no" in df.columns
            else df.selectExpr("*", "1 AS part_no", "1 AS n_parts")
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        with cached(batch_df):
            counts_by_day = dict(batch_df.groupBy("dt").count().collect())
            self.scores.append(count_scores(batch_df, "part_no", "n_parts"), batch_id)
            self.members.append(count_memberships(batch_df, "part_no"), batch_id)
        affected_days = {
            day + offset * ONE_DAY for day in counts_by_day for offset in (0, 1)
        }
        input_days = affected_days | {day - ONE_DAY for day in counts_by_day}

        # Safe to collect: one row per delivered file, regardless of the number of customers.
        latest_batches_df = (
            self.scores.read(input_days)
            .groupBy("dt", "part_no")
            .agg(F.max("batch").alias("batch"))
        )
        parts_df = create_lookup_df(
            self.spark, latest_batches_df.collect(), latest_batches_df.schema
        )
        scores_df = self.scores.read(input_days).join(parts_df, parts_df.columns)
        self.pairs.append(
            self._new_pairs(
                parts_df, input_days, batch_id, sum(counts_by_day.values())
            ),
            batch_id,
        )
        # A pair count remains valid until either of its two parts is redelivered.
        baselines_df = parts_df.selectExpr(
            "date_add(dt, 1) AS dt",
            "part_no AS baseline_part",
            "batch AS baseline_batch",
        )
        pairs_df = self.pairs.read(affected_days).join(
            parts_df.withColumnRenamed("batch", "own_batch"), ["dt", "part_no"]
        )
        pairs_df = pairs_df.join(baselines_df, ["dt", "baseline_part"]).filter(
            "batch >= greatest(own_batch, baseline_batch)"
        )
        statuses_df = early_warning.compute_daily_statuses(
            early_warning.evaluate_part_alarms(scores_df, pairs_df)
        ).filter(build_days_filter(affected_days))
        # Null-status tombstones clear the stale status of any alarm that can no longer be evaluated.
        tombstones_df = (
            self.table.read()
            .filter(build_days_filter(affected_days))
            .select("dt", "alarm")
        )
        return union_by_name([statuses_df, tombstones_df]).withColumn(
            "batch", lit(batch_id).cast("long")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(df, self.schema.names[:2], self.schema.names[2:])

    def result(self) -> DataFrame:
        return self.table.read().dropna(subset="status").drop("batch")

    def _new_pairs(
        self, parts_df: DataFrame, days: set[date], batch_id: int, n_rows: int
    ) -> DataFrame:
        """Count pairs between current parts where at least one is new. Only this batch's customers are shuffled."""
        members_df = self.members.read(days)
        filtered_df = prefilter_by_keys(
            members_df,
            members_df.filter(col("batch") == batch_id).select("customer_id"),
            n_rows,
        )
        current_df = filtered_df.join(parts_df, parts_df.columns)
        return early_warning.count_part_pairs(
            current_df.withColumn("is_new", col("batch") == batch_id)
        )
