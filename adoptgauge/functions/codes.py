"""Business codes used in the source tables. Matching is exact and case-sensitive: 'App' is not 'app'."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

# Self-service channels.
DIGITAL_CHANNELS = ("web", "app")
DIGITAL_SERVICE_ROUTES = ("app", "web", "chat")

# Event types and delivery modes counted in features and reports.
LOGIN = "login"
ORDER_PLACED = "place_order"
WEBINAR_ATTENDED = "webinar_attended"
ELECTRONIC_DELIVERY = "electronic"

# Authentication outcomes and methods.
AUTH_SUCCESS = "ok"
AUTH_LOCKED = "locked"
AUTH_FAILURES = ("denied", "expired", AUTH_LOCKED)
BIOMETRIC_METHODS = ("fingerprint", "face")


def is_one_of(column: str, codes: Sequence[str]) -> Column:
    """Check whether the column's value is in `codes`. Null input returns false rather than null."""
    return col(column).isin(*codes).eqNullSafe(True)
