"""A small synthetic dataset of edge cases. All values, including the malformed text, are generated for the tests.

The data is skewed, with one hot customer owning a third of all rows. It also has duplicate and conflicting keys,
missing days, and timestamps clustered around the boundaries that the jobs depend on.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adoptgauge import schemas

HOT_CUSTOMER = "0042"
CUSTOMERS = [
    HOT_CUSTOMER,
    "42",
    " 42",
    "a,b",
    'say "hi"',
    "#7",
    "é",
    "é",
    "\U0001f600",
    "￮",
    "null",
]
CUSTOMERS += [
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\ttab",
    " ",
    "back\\slash\\",
    "\ufeffmark",
]
CUSTOMERS += [f"K{number:02d}" for number in range(25)]
UNMATCHED_CUSTOMER_IDS = [None, "", "k01", "K01 ", "ghost"]

DELIVERY_DAYS = [date(2024, 3, day) for day in (1, 2, 3, 5, 13, 14)]
HISTORY_DAYS = [date(2024, 2, day) for day in (18, 19, 20, 22, 23, 26, 27, 28, 29)]

INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "2024",
    "2024-02-30",
    "2024-03-01T24:00:00",
    "2024-03-01T10:00",
    "01/03/2024",
]
INVALID_TIMESTAMPS += ["\t2024-03-01", "2023-02-29T10:00:00Z", "2024-03-01T23:59:60Z"]
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01T00:00:00Z",
    "1969-12-31 23:59:59.5",
    " 2024-02-29 ",
    "2024-03-02T00:30:00+01:00",
]
EDGE_CASE_TIMESTAMPS += [
    "2031-01-01",
    "0001-01-01",
    "1582-10-10T12:00:00Z",
    "9999-12-31T23:59:59Z",
]
AMOUNTS = ["100", "2500.75", " 12 ", "-40", "1e3", ".5", "7.", "0", "3e9"]
AMOUNTS += [None, "", "NaN", "1e999", "1,000", "１２", "5d"]
FLAGS = ["0", "0", "0", "1", "1", "1.0", "2", "Y", "NaN", None]
CHANNELS = ["app", "app", "web", "web", "counter", "hotline", "App", "app ", None]
ROUTES = ["app", "web", "chat", "letter", "counter", "CHAT", 'rang, then "wrote"', None]

# Events cluster around these boundaries: the ends of trailing windows, of months and of the first delivery day.
ANCHOR_TIMES = [
    datetime(2023, 12, 3),
    datetime(2023, 12, 16),
    datetime(2024, 2, 1),
    datetime(2024, 2, 14),
]
ANCHOR_TIMES += [
    datetime(2024, 2, 28),
    datetime(2024, 3, 1),
    datetime(2024, 3, 2),
    datetime(2024, 3, 15),
]
OFFSET_SECONDS = [
    0,
    0,
    1e-6,
    -1e-6,
    30,
    60,
    60.000001,
    -60,
    1800,
    3600,
    3600.000001,
    5400,
    -1800,
    86_400 * 14,
]


def write_edge_case_tables(directory: Path) -> None:
    """Write all twelve tables as `<name>.parquet`."""
    rng = random.Random(7)
    tables = {
        name: (rows, schemas.RAW_TABLES[name].delivered)
        for name, rows in _generate_deliveries(rng).items()
    }
    tables["feature_history"] = _generate_feature_history(rng), schemas.FEATURES
    tables["segment_history"] = _generate_segment_history(rng), schemas.SEGMENTS
    tables["segment_models"] = _generate_models(), schemas.MODELS
    tables["metric_points"] = _generate_metric_points(rng), schemas.METRIC_POINTS
    parts = [
        (*row, index % 3 + 1, 3)
        for index, row in enumerate(tables["segment_history"][0])
    ]
    tables["segment_parts"] = parts, schemas.SEGMENT_PARTS
    for name, (rows, schema) in tables.items():
        write_table(directory, name, rng.sample(rows, len(rows)), schema)


def write_table(
    directory: Path, name: str, rows: Iterable[Sequence], schema: StructType
) -> None:
    """Write rows to `<name>.parquet` in a dataset directory."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        directory / f"{name}.parquet",
    )


def _generate_deliveries(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_customer_id() -> str | None:
        return (
            HOT_CUSTOMER
            if rng.random() < 1 / 3
            else choice(CUSTOMERS + UNMATCHED_CUSTOMER_IDS)
        )

    def random_timestamp() -> str | None:
        if rng.random() < 0.15:
            return choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
        utc_time = choice(ANCHOR_TIMES) + timedelta(seconds=choice(OFFSET_SECONDS))
        local_time = utc_time + timedelta(hours=5, minutes=30)
        return choice(
            [
                utc_time.isoformat(),
                utc_time.isoformat(" ") + "Z",
                local_time.isoformat() + "+05:30",
            ]
        )

    def generate_events(
        count: int, make_row, days: Sequence[date] = DELIVERY_DAYS
    ) -> list[tuple]:
        rows = [(*make_row(), choice([days[0], choice(days)])) for _ in range(count)]
        return rows + [
            (*duplicate[:-1], choice([duplicate[-1], choice(days)]))
            for duplicate in rng.sample(rows, count // 5)
        ]

    def generate_snapshots(make_row) -> list[tuple]:
        keys = [
            (customer_id, day)
            for day in DELIVERY_DAYS
            for customer_id in CUSTOMERS + [None, ""]
        ]
        sampled_keys = [key for key in keys for _ in range(choice([0, 1, 1, 1, 2]))]
        return [
            (customer_id, *make_row(), day)
            for customer_id, day in sampled_keys
            + [(HOT_CUSTOMER, day) for day in DELIVERY_DAYS]
        ]

    def random_key(prefix: str) -> str | None:
        return choice([None, "", *(f"{prefix}{number}" for number in range(30))])

    join_dates = ["2019-05-01", "2021-12-31T23:30:00-01:00", "2023-01-01", "soon", None]
    event_types = ["login", "login", "login", "place_order", "logout", "Login", None]
    branches = ["B1", "B1", "B2", "b1", "", None]
    products = ["fund", "bond", None]
    responses = ["webinar_attended", "webinar_booked", "mail_opened"]
    campaigns = ["W1", "W2", "", None]
    auth_methods = ["face", "password", None]
    auth_statuses = ["ok", "ok", "ok", "denied", "locked"]
    return {
        "customers": generate_snapshots(
            lambda: (choice(FLAGS), choice(join_dates), choice(branches), choice(FLAGS))
        ),
        "statements": generate_snapshots(
            lambda: (choice(["electronic", "postal", "Electronic", None]),)
        ),
        "channel_events": generate_events(
            900,
            lambda: (
                random_customer_id(),
                random_timestamp(),
                choice(CHANNELS),
                choice(event_types),
                random_key("S"),
            ),
        ),
        "trades": generate_events(
            300,
            lambda: (
                random_customer_id(),
                random_timestamp(),
                random_key("O"),
                choice(products),
                choice(AMOUNTS),
                choice(CHANNELS),
            ),
        ),
        "tickets": generate_events(
            120,
            lambda: (
                random_key("T"),
                random_customer_id(),
                random_timestamp(),
                choice(ROUTES),
                choice(ROUTES),
                choice(AMOUNTS),
            ),
        ),
        "marketing": generate_events(
            150,
            lambda: (
                random_customer_id(),
                random_timestamp(),
                choice(responses),
                choice(campaigns),
            ),
            DELIVERY_DAYS[:2],
        ),
        "auth_events": generate_events(
            400,
            lambda: (
                random_customer_id(),
                random_timestamp(),
                choice(auth_methods),
                choice(auth_statuses),
            ),
        ),
    }


def _generate_feature_history(rng: random.Random) -> list[tuple]:
    rows = []
    for day in HISTORY_DAYS:
        for customer_id in CUSTOMERS + [None, ""] + [HOT_CUSTOMER] * 18:
            customer_rng = random.Random(f"{customer_id}{rng.choice([0, 0, 0, 1])}")
            trades = customer_rng.randrange(5)
            tickets = customer_rng.randrange(3)
            robo_flag = customer_rng.choice([0.0, 0.0, 1.0, 2.0])
            digital_trades = customer_rng.randint(0, trades)
            resolved_tickets = customer_rng.randint(0, tickets)
            mean_amount = (
                customer_rng.choice(
                    [customer_rng.uniform(10, 9_000)] * 4 + [math.nan, math.inf]
                )
                if trades
                else None
            )
            trading = (
                trades or None,
                digital_trades if trades else None,
                mean_amount,
                digital_trades / trades if trades else 0.0,
            )
            engagement = (
                customer_rng.randrange(40) + rng.randrange(4),
                customer_rng.randrange(6),
                float(customer_rng.randrange(2)),
            )
            service = (
                resolved_tickets if tickets else None,
                tickets or None,
                resolved_tickets / tickets if tickets else 0.0,
            )
            row = (
                customer_id,
                str(robo_flag),
                robo_flag,
                *trading,
                *engagement,
                *service,
                str(day),
                day,
            )
            rows += [row] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
    return rows


def _generate_segment_history(rng: random.Random) -> list[tuple]:
    rows = []
    for day in HISTORY_DAYS[1:] + [date(2024, 2, 21)]:
        for customer_id in CUSTOMERS + [None, ""] + [HOT_CUSTOMER] * 18:
            customer_rng = random.Random(f"{customer_id}")
            score = rng.choice(
                [customer_rng.randrange(70) + rng.choice([0, 0, 9, 10, 11])] * 9
                + [None]
            )
            if day in (date(2024, 2, 21), date(2024, 2, 26)):
                score = 35 if day.day == 26 else None
            segment = rng.choice([customer_rng.randrange(4)] * 5 + [0, 1, 7, -1])
            rows += [(customer_id, score, segment, day)] * rng.choice(
                [0, 1, 1, 1, 1, 1, 1, 2]
            )
    return rows


def _generate_models() -> list[tuple]:
    rng = np.random.default_rng(7)
    means = [0.4, 20.0, 0.5, 0.7, 2.5, 0.3, 2_500.0]
    scales = [0.4, 12.0, 0.5, 0.8, 1.7, 0.4, 3_000.0]
    models = []
    for day in (19, 20, 21, 23, 28):
        components = np.linalg.qr(rng.normal(size=(7, 7)))[0][:6]
        centroids = rng.normal(size=(4, 6))
        if day == 23:
            centroids[3] = 1_000
        models.append(
            (date(2024, 2, day), means, scales, components.tolist(), centroids.tolist())
        )
    return models


def _generate_metric_points(rng: random.Random) -> list[tuple]:
    values_by_metric = {
        "RunCompleted": [1.0, 1.0, 1.0, 0.0],
        "PSI_Score": [0.2, 0.2, 0.01, 0.9],
        "Segment_Churn": [0.25, 0.25, 0.1, 0.6],
        "Score_Mean": [31.5, 40.0],
        "Score_StdDev": [12.0],
        "psi_score": [5.0],
    }
    dims_with_nulls = [{"name": "segment", "value": None}, {"name": None, "value": "x"}]
    dims = [[]] * 5 + [[{"name": "env", "value": "trial"}], dims_with_nulls]
    rows = []
    for day in HISTORY_DAYS[:-1]:
        for name, values in values_by_metric.items():
            for _ in range(rng.randrange(4)):
                emitted_at = datetime.combine(day, time(20), UTC) + timedelta(
                    days=rng.choice([0, 0, 6])
                )
                rows.append(
                    (
                        day,
                        emitted_at,
                        name,
                        rng.choice(values),
                        "None",
                        rng.choice(dims),
                    )
                )
    return rows
