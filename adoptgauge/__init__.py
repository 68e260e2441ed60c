"""Spark jobs for daily digital-adoption scoring, customer segmentation and monitoring."""

from adoptgauge.operators.features import Scope
from adoptgauge.plans.daily import RunSettings, backfill, run_daily
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.store import Store

__version__ = "0.1.0"

__all__ = ["Deliveries", "RunSettings", "Scope", "Store", "backfill", "run_daily"]
