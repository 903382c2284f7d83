"""Synthetic low-cardinality rows with frequent nulls, ties, duplicates and overlaps."""

import random
from datetime import date, datetime, timedelta

from nightledger.operators.rate_cards import WEEKDAYS

# The last two values sort in opposite orders under code point and UTF-16 comparison.
PROPERTY_CODES = [
    "Hot Resort",
    'O\'Neil "Hut", No. 1',
    "hut",
    "hut ",
    "All Properties",
    "",
    "Ａ Wide",
    "\U0001f3e0 Home",
]
CITIES = [None, "", "Ashby", "ashby"]
FIRST_ROW_NO = 10**9


def _random_boundary_date(rng: random.Random) -> date:
    """Return a random date near a leap day, a year boundary, retail week 53 or the start of peak season."""
    boundary = rng.choice(
        [date(2016, 2, 29), date(2017, 1, 1), date(2018, 2, 1), date(2018, 6, 1)]
    )
    return boundary + timedelta(days=rng.randint(-20, 20))


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.12 else value


def _make_reservations(rng: random.Random) -> list[dict]:
    export_times = [
        datetime(2016, 1, 2, 23, 59, 59),
        datetime(2016, 1, 3),
        datetime(2018, 12, 31, 23),
        datetime(2019, 1, 1),
    ]
    versions = [
        {
            "reservation_id": reservation_id,
            "exported_at": exported_at,
            "property_code": _maybe_null(
                rng,
                rng.choice(
                    PROPERTY_CODES + PROPERTY_CODES[:1] * 5 + ["HUT", "Unlisted"]
                ),
            ),
            "property_city": rng.choice(CITIES),
            "property_zip": rng.choice([None, "00100"]),
            "series": rng.choice([None, "Luxury"]),
            "reservation_type": rng.choice([None, "Online", "Owner"]),
            "date_booked": _maybe_null(rng, _random_boundary_date(rng)),
            "arrival_date": _maybe_null(rng, _random_boundary_date(rng)),
            "num_nights": rng.choice([None, -2, 0, 1, 1, 2, 2, 3, 3, 7, 7, 70]),
            "rental_rate": rng.choice([None, -50.0, 0.0, 100.0, 333.33]),
            "cancellation_date": (
                _random_boundary_date(rng) if rng.random() < 0.15 else None
            ),
            "transaction_notes": rng.choice([None, "", 'two\nlines, "quoted"']),
        }
        for reservation_id in range(-5, 250)
        for exported_at in rng.sample(
            export_times[: 4 if reservation_id < 0 else 3], rng.choice([1, 1, 2, 3])
        )
    ]
    return versions + rng.choices(versions, k=60)


def _make_season_rates(rng: random.Random) -> list[dict]:
    start_dates = [_random_boundary_date(rng) for _ in range(8)]
    return [
        {
            "row_no": FIRST_ROW_NO + row_no,
            "property_code": _maybe_null(rng, rng.choice(PROPERTY_CODES[:-1])),
            "season": rng.choice(["Peak", "peak", "Été", ""]),
            "start_date": _maybe_null(rng, start := rng.choice(start_dates)),
            "end_date": _maybe_null(
                rng,
                start
                + timedelta(days=rng.choice([-3, 0, 0, 5, 5, 20, 20, 45, 45, 40_000])),
            ),
            **{
                weekday: _maybe_null(rng, float(rng.randint(50, 60)))
                for weekday in WEEKDAYS
            },
            "min_nights": rng.randint(0, 4),
        }
        for row_no in range(160)
    ]


def _make_property_days(rng: random.Random) -> list[dict]:
    start_dates = [
        date(2015, 11, 1),
        date(2016, 1, 30),
        date(2016, 1, 31),
        date(2016, 12, 31),
        date(2017, 1, 1),
    ]
    return [
        {
            "property_code": property_code,
            "day": day,
            "property_city": CITIES[day.month % len(CITIES)],
            "property_zip": "00100",
            "series": "Luxury" if day.year < 2017 else "Unseen",
            "num_guests": [None, 2, 10][day.month % 3],
            "num_bathrooms": [None, 1.5, 10.0][day.month % 3],
            "weekend": float(day.weekday() >= 4),
            "season": [None, "Winter"][day.month % 2],
            "min_nights": 1 + day.month % 3,
            "reservation_type": (
                "Online" if (occupied := int(rng.random() < 0.3)) else None
            ),
            "daily_rental_rate": occupied * rng.choice([-5.0, 0.0, 80.0, 99.5]),
            "occupied": occupied,
        }
        for property_code, start in zip(
            PROPERTY_CODES, [*start_dates, date(2018, 2, 1), *start_dates]
        )
        for offset in range((date(2018, 2, 10) - start).days)
        if (day := start + timedelta(days=offset)) == start or rng.random() < 0.6
    ]


def _scores(rng: random.Random, start: date, n_days: int) -> list[dict]:
    return [
        {
            "property_code": property_code,
            "day": start + timedelta(days=offset),
            "model": model,
            "fold": 0 if model == "all vacant" else rng.randrange(5),
            "occupied": 0 if model == "all vacant" else rng.randrange(2),
            "prob": (
                0.3
                if model == "rf"
                else rng.choice([0.0, 0.5, 0.6, 1.0, round(rng.random(), 3)])
            ),
        }
        for property_code in [*PROPERTY_CODES[:6], "No History"]
        for model in [
            "gbt",
            rng.choice(["rf", "lr"]),
            *(["all vacant"] if property_code == PROPERTY_CODES[0] else []),
        ]
        for offset in range(n_days)
        if rng.random() < 0.9
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table except the raw files and pages."""
    rng = random.Random(seed)
    forecasts = _scores(rng, date(2018, 2, 1), 520)
    forecasts.append(
        {
            "property_code": "hut",
            "day": date(2018, 1, 25),
            "model": "never validated",
            "prob": 0.2,
        }
    )
    return {
        "reservations": _make_reservations(rng),
        "listings": [
            {
                "row_no": FIRST_ROW_NO + row_no,
                "property_code": property_code,
                "url": f"/odd/{row_no}",
            }
            for row_no, property_code in enumerate(
                [*PROPERTY_CODES, *PROPERTY_CODES[:2], None, "Never Booked"]
            )
        ],
        "property_details": [
            {
                "row_no": FIRST_ROW_NO + row_no,
                "property_code": property_code,
                "num_guests": _maybe_null(rng, row_no),
                "allows_pets": rng.choice([None, "Yes", "No", "yes"]),
                "property_size": rng.choice([None, "", "1,260 sq ft"]),
                "amenities": rng.choice(
                    [None, [], [" Wifi ", "WIFI", None, "", " "], ["Moat", "\tMoat"]]
                ),
            }
            for row_no, property_code in enumerate(
                [*PROPERTY_CODES[:-1], *PROPERTY_CODES[:3], None, "Unlisted"]
            )
        ],
        "property_rules": [
            {"property_code": "hut ", "is_excluded": True, "city_override": "Nowhere"},
            {"property_code": "hut", "is_excluded": False, "city_override": "Lakeside"},
            {"property_code": "Only A Rule", "is_excluded": False},
        ],
        "season_rates": _make_season_rates(rng),
        "property_days": _make_property_days(rng),
        "forecast_scores": forecasts + rng.choices(forecasts, k=300),
        "validation_scores": _scores(rng, date(2017, 1, 1), 200),
        "price_tests": [
            {
                "row_no": FIRST_ROW_NO + row_no,
                "property_code": _maybe_null(rng, rng.choice(PROPERTY_CODES)),
                "start_date": _maybe_null(rng, _random_boundary_date(rng)),
                "end_date": _maybe_null(
                    rng,
                    rng.choice(
                        [
                            _random_boundary_date(rng),
                            _random_boundary_date(rng),
                            date(2099, 12, 31),
                        ]
                    ),
                ),
                "change_pct": _maybe_null(rng, rng.choice([-20, 0, 10])),
            }
            for row_no in range(120)
        ],
    }
