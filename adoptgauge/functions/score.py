"""The digital adoption score: four weighted pillars, each a weighted sum of features."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from adoptgauge.functions.numbers import (
    finite_or_zero,
    sql,
    min_max_scale,
    weighted_sum,
)

MAX_SCORE = 100


@dataclass(frozen=True)
class Signal:
    """A weighted feature in a pillar. Scaled to [0, 1], saturating at `cap`; unscaled if there is no cap."""

    feature: str
    weight: float
    cap: float | None = None

    def level(self, columns: Collection[str]) -> str:
        """Return SQL for the signal's unweighted value, or 0 if its feature is missing from `columns`."""
        if self.feature not in columns:
            return sql(0.0)
        return (
            finite_or_zero(self.feature)
            if self.cap is None
            else min_max_scale(self.feature, 0, self.cap)
        )


@dataclass(frozen=True)
class Pillar:
    """One dimension of digital adoption, worth `points` of the total score."""

    name: str
    points: int
    signals: tuple[Signal, ...]

    def level(self, columns: Collection[str]) -> str:
        """Return SQL for the weighted sum of the pillar's signals, normally in [0, 1]."""
        return weighted_sum(
            [s.weight for s in self.signals], [s.level(columns) for s in self.signals]
        )

    def limited_to(self, columns: Collection[str]) -> Pillar:
        """Return a copy with only the signals in `columns` and renormalized weights; unchanged if none match."""
        available = [signal for signal in self.signals if signal.feature in columns]
        total_weight = sum(signal.weight for signal in available)
        return replace(
            self,
            signals=tuple(replace(s, weight=s.weight / total_weight) for s in available)
            or self.signals,
        )


# Score weights and caps. Scores often fall on a .5 rounding boundary, so summation order matters.
PILLARS = (
    Pillar(
        "channel",
        40,
        (
            Signal("pct_trades_digital_90d", 0.5, cap=1),
            Signal("app_logins_30d", 0.5, cap=30),
        ),
    ),
    Pillar(
        "product",
        30,
        (Signal("e_statement_flag", 0.6), Signal("robo_advice_flag", 0.4)),
    ),
    Pillar(
        "engagement",
        20,
        (Signal("webinars_90d", 0.5, cap=4), Signal("alerts_enabled_flag", 0.5, cap=1)),
    ),
    Pillar("service", 10, (Signal("pct_tickets_resolved_digital_90d", 1.0, cap=1),)),
)


def adoption_score(
    columns: Collection[str], pillars: Sequence[Pillar] = PILLARS
) -> Column:
    """Compute the score from the given feature columns, rounding half to even. Returns null on overflow."""
    total = weighted_sum(
        [p.points / MAX_SCORE for p in pillars], [p.level(columns) for p in pillars]
    )
    return expr(f"try_cast(rint({sql(MAX_SCORE)} * {total}) AS INT)")


def pillar_points(pillar: Pillar, columns: Collection[str]) -> Column:
    """Compute a pillar's unrounded contribution to the score."""
    return expr(f"{sql(pillar.points)} * {pillar.level(columns)}")
