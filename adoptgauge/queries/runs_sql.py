"""DuckDB SQL equivalents of the `runs` queries that do not depend on model fitting."""

from adoptgauge.queries.common_sql import (
    incremental_assignments_sql,
    delivered_by_then,
    features,
)

_CUMULATIVE_FEATURES = features(
    "ingest_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-14'", delivered_by_then
)

BACKFILLED_ASSIGNMENTS = (
    f"SELECT * FROM {incremental_assignments_sql(_CUMULATIVE_FEATURES)}"
)
