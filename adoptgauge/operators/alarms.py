"""Daily alarms on monitoring metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from adoptgauge.errors import InvalidSettingError
from adoptgauge.operators import metrics
from adoptgauge.operators.periods import build_date_spine

STATE_ALARM = "ALARM"
STATE_OK = "OK"

STATISTICS = {"sum": F.sum, "mean": avg, "min": F.min, "max": F.max}

# Round before comparing with the limit, so that floating-point error does not push the mean of three 0.2s above 0.2.
COMPARISON_DECIMALS = 9


@dataclass(frozen=True)
class AlarmRule:
    """A rule that fires when the daily `statistic` of `metric` is strictly above `limit` (below, if `fires_below`)."""

    name: str
    metric: str
    statistic: str
    limit: float
    fires_below: bool = False
    fires_without_points: bool = False

    def __post_init__(self) -> None:
        if self.statistic not in STATISTICS:
            raise InvalidSettingError(
                f"alarm {self.name}: the statistic must be one of {', '.join(STATISTICS)}"
            )

    def is_breached(self, value: Column) -> Column:
        """Return whether `value` breaches the rule. Null means there were no data points."""
        breached = value < self.limit if self.fires_below else value > self.limit
        return coalesce(breached, lit(self.fires_without_points))


# Default alarms: no completed run, high score drift and high segment churn.
RUN_MISSING = AlarmRule(
    "run_missing",
    metrics.RUN_COMPLETED,
    "sum",
    1,
    fires_below=True,
    fires_without_points=True,
)
PSI_HIGH = AlarmRule("psi_high", metrics.SCORE_PSI, "mean", 0.2)
CHURN_HIGH = AlarmRule("churn_high", metrics.SEGMENT_CHURN, "mean", 0.25)
DEFAULT_RULES = (RUN_MISSING, PSI_HIGH, CHURN_HIGH)


def aggregate_daily_metrics(points: DataFrame, rules: Sequence[AlarmRule]) -> DataFrame:
    """Compute each rule's point count and statistic for every `day` with data. Also supports streaming input.

    Points are grouped by their `as_of` date, regardless of when they were emitted. Points with dimensions
    are separate time series and are excluded from the aggregates.
    """
    aggregations = []
    for i, rule in enumerate(rules):
        value = when((col("name") == rule.metric) & (size("dims") == 0), col("value"))
        aggregations.append(count(value).alias(f"n_points_{i}"))
        aggregations.append(STATISTICS[rule.statistic](value).alias(f"value_{i}"))
    return points.groupBy(col("as_of").alias("day")).agg(*aggregations)


def evaluate_alarm_rules(
    daily_metrics: DataFrame, rules: Sequence[AlarmRule]
) -> DataFrame:
    """Return one state per rule for each `aggregate_daily_metrics` row. Nulls indicate a day with no data points."""
    states = []
    for i, rule in enumerate(rules):
        value = col(f"value_{i}")
        breached = rule.is_breached(F.round(value, COMPARISON_DECIMALS))
        states.append(
            struct(
                lit(rule.name).alias("alarm"),
                "day",
                coalesce(f"n_points_{i}", lit(0)).alias("n_points"),
                value.alias("value"),
                when(breached, STATE_ALARM).otherwise(STATE_OK).alias("state"),
            )
        )
    return daily_metrics.select(inline(array(*states)))


def alarm_states(
    points: DataFrame,
    rules: Sequence[AlarmRule] = DEFAULT_RULES,
    end_date: date | None = None,
) -> DataFrame:
    """Compute each rule's daily state from the first data point to the last, including days with no data.

    Pass today as `end_date` to extend the range and detect runs that have stopped emitting metrics entirely.
    """
    days = points.select(col("as_of").alias("day"))
    if end_date is not None:
        days = days.union(points.sparkSession.range(1).select(lit(end_date)))
    return evaluate_alarm_rules(
        build_date_spine(days, "day").join(
            aggregate_daily_metrics(points, rules), "day", "left"
        ),
        rules,
    )


def find_alarm_episodes(states: DataFrame) -> DataFrame:
    """Group consecutive firing days from `alarm_states` into episodes, one per notification."""
    alarm_window = Window.partitionBy("alarm")
    with_episode_keys = states.withColumns(
        {
            "quiet_days": count_if(col("state") == STATE_OK).over(
                alarm_window.orderBy("day")
            ),
            "is_last_day": col("day") == F.max("day").over(alarm_window),
        }
    )
    return (
        with_episode_keys.filter(col("state") == STATE_ALARM)
        .groupBy("alarm", "quiet_days")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.max("value").alias("peak_value"),
            F.max("is_last_day").alias("ongoing"),
        )
        .drop("quiet_days")
    )
