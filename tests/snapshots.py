"""A small edge-case snapshot. All data is synthetic, including addresses and malformed till lines.

Values are sampled from small domains, so ties, boundary values and duplicate keys are common.
Nullable columns are often null, and a third of each sales table is duplicates of a single row.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from storelens.queries.snapshot import FEEDS
from storelens.schema import BRONZE_SCHEMAS, STAR_SCHEMAS, TILL_LINES_SCHEMA
from tests.support import TILL_HEADER, make_arrow_table

SCHEMAS = {
    **STAR_SCHEMAS,
    **{feed: BRONZE_SCHEMAS[table] for table, feed in FEEDS.items()},
    "till_export": TILL_LINES_SCHEMA,
}

_DATE_RANGES = {date(2023, 10, 1): 100, date(2024, 10, 1): 110, date(2025, 5, 28): 8}
_DAYS = [
    start + timedelta(offset)
    for start, days in _DATE_RANGES.items()
    for offset in range(days)
]
_NAMES = ["Alpha", "alpha", " Alpha ", 'a "b", c\\', "two\nlines", "Żółw 竹", "😀", "￮"]
_GROUPS = ["North", "north", "North ", "Éire"]
_PRICES = [0, -1, 0.01, 1.99, 2, 5, 10, 10, 25, 25, 50, 50, 5000]
_COSTS = [0, -5, 0.3, 1.5, 3, 8, 14, 25, 100.05]
_HOURS = [0, -1, 0.5, 7.9, 8, 16, 24.1]
_LOSSES = [-3, 0, 0.15, 0.3, 1.5, 10, 10, 10, 10, 12, 14, 21, 400]
_CAUSES = ["STOLEN", "stolen ", "BROKEN", "EXPIRED", "see note"]
_TILL_FIELD_VALUES = [
    *("", " 7 ", "-0", "+7", "7.0", "1e3", "٣", "2147483648", "9" * 20, "0" * 25 + "1"),
    *(
        "1000000",
        "999999.99",
        "1.234",
        ".5",
        "5.",
        "£5",
        '"5,50"',
        "2025-02-30",
        "2025-5-1",
    ),
    *('""', '"a ""b"""', 'a"b', '"a" ', '"open', "a,b", "😀" * 10, "x" * 13, "7\t"),
]


def write_snapshot(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all twelve tables as Parquet. Tables with no rows provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows=rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    stores = [1, 1, 1, 2, 3, 4, 5, 6, 9, -1]
    products = [*range(-2, 34), 999999]
    dates = [*_DAYS, date(1970, 1, 1), date(2038, 1, 19)]
    date_keys = [*map(_to_date_key, dates), 7, -20240101]
    ids = [*range(-70, 1500), 2**62, 123456789012]
    load_times = [
        datetime(2025, month, 1, hour, 59, 59)
        for month in (1, 2, 5)
        for hour in (0, 23)
    ]

    def sample_row(*domains):
        return tuple(
            None if rng.random() < 0.06 else rng.choice(values) for values in domains
        )

    def sample_rows(count, *domains):
        return [sample_row(*domains) for _ in range(count)]

    def sample_keyed_rows(keys, *domains):
        return [(key, *sample_row(*domains)) for key in keys]

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8 + 1)
        return rng.sample(rows, len(rows))

    quantities = [-1, 0, 1, 1, 1, 2, 2, 3]
    hours = [-1, 0, 9, 10, 23, 24]
    flags = [True, False]
    emails = [
        "a@x.example",
        " A@X.EXAMPLE ",
        "É/..@x.example",
        "  ",
        "y" * 300 + "@x.example",
    ]
    store_domains = (_NAMES[:2], _GROUPS, ["Yard", "Depot"], [0, -25, 2525, 2250])
    product_domains = (_NAMES, _GROUPS, ["Bags", "Pans"])
    till_ids = [
        *(f"T{number:08d}" for number in range(1200, 1700)),
        "T7",
        "T007",
        "t1",
        "T1\n",
    ]
    sales = sample_rows(
        3000, ids, date_keys, stores, products, quantities, _PRICES, hours, flags
    )
    feed = sample_rows(
        900,
        till_ids,
        stores,
        products,
        dates[150:],
        hours,
        quantities,
        _PRICES,
        _PRICES,
    )
    feed += [("T00001201", 1, 1, date(2025, 1, 2), 9, 1, 10, 10)] * 450
    payroll_domains = (_HOURS, _HOURS, [11.45, 12], _COSTS)
    return {
        "dim_date": add_duplicates(
            [_make_calendar_row(day) for day in _DAYS if rng.random() < 0.97]
        ),
        "dim_store": sample_keyed_rows(
            range(1, 9), *store_domains, emails, _DAYS[:120]
        ),
        "dim_product": sample_keyed_rows(
            range(-2, 30), *product_domains, [0, 0.05, 0.1, 3], flags
        ),
        "fact_transactions": add_duplicates(
            sales + [(5, 20241002, 1, 1, 1, 10, 9, False)] * 1500
        ),
        "fact_labour": sample_keyed_rows(
            range(1500), date_keys, stores, *payroll_domains, [1, 2]
        ),
        "fact_shrinkage": sample_keyed_rows(
            range(900),
            date_keys,
            stores,
            products,
            _LOSSES,
            [1, 5],
            _CAUSES,
            ["CAMERA", "COUNT"],
        ),
        "bronze_store": add_duplicates(
            sample_keyed_rows(
                [1, 2, 3, 4, 9], *store_domains, [1], _DAYS, [0, 100, 250.5]
            )
        ),
        "bronze_product": add_duplicates(
            sample_keyed_rows(
                range(0, 33), *product_domains, _PRICES, _PRICES, ["Fair"], [1], [0, 1]
            )
        ),
        "bronze_transactions": [
            (*row, "SALE", rng.choice(load_times), "PENDING")
            for row in add_duplicates(feed)
        ],
        "bronze_labour": add_duplicates(
            sample_rows(500, stores, dates[150:], [1], *payroll_domains)
        ),
        "bronze_shrinkage": add_duplicates(
            sample_rows(200, stores, dates[150:], [1], _CAUSES, _GROUPS, _LOSSES)
        ),
        "till_export": add_duplicates(_generate_till_lines(rng)),
    }


def _to_date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def _make_calendar_row(day: date) -> tuple:
    week = (day.timetuple().tm_yday - 1) // 7 + 1
    parts = (
        f"{day:%A}",
        day.isoweekday(),
        day.isocalendar().week,
        week,
        day.month,
        f"{day:%B}",
    )
    flags = (day.weekday() > 4, day.day == 25)
    return (_to_date_key(day), day, *parts, (day.month + 2) // 3, day.year, *flags)


def _generate_till_lines(rng: random.Random) -> list[tuple]:
    columns = TILL_HEADER.split(",")
    valid_row = "T00000001,1,2,2025-05-01,9,3,1.5,4.50,SALE".split(",")
    rows = [("empty.csv", 1, TILL_HEADER), ("headless.csv", 2, ",".join(valid_row))]
    for file_id in range(6):
        order = rng.sample(range(9), 9)
        header = [f'" {columns[i]}"' if file_id == 1 else columns[i] for i in order]
        lines = [
            ",".join(header[:8] + header[:1] if file_id == 2 else header),
            "",
            "  ",
            None,
        ]
        for _ in range(150):
            fields = [
                rng.choice(_TILL_FIELD_VALUES) if rng.random() < 0.12 else valid_row[i]
                for i in order
            ]
            lines.append(",".join(fields))
        rows += [
            (f"{file_id}.csv", line_no, line)
            for line_no, line in enumerate(lines, start=1)
        ]
    return rows
