"""Test column expressions against pure Python reference implementations on generated data."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from storelens.functions import csv_fields, dates, money, text
from tests.support import table


def round_half_up(value: Fraction, places: int) -> Decimal:
    """Round half away from zero using exact arithmetic."""
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(magnitude if value >= 0 else -magnitude).scaleb(-places)


def test_pence_conversion_is_exact_up_to_fifteen_digits():
    rng = random.Random(1)
    amounts = [
        rng.randrange(1 - 10**digits, 10**digits)
        for digits in range(1, 16)
        for _ in range(500)
    ]
    df = table(
        "amount decimal(15,2)", rows=[(Decimal(pence).scaleb(-2),) for pence in amounts]
    )
    result = df.select(
        "amount", money.to_pence("amount"), money.to_pounds(money.to_pence("amount"))
    )
    assert all(
        pence == amount * 100 and pounds == amount
        for amount, pence, pounds in result.collect()
    )


def test_percentage_rounding_matches_exact_fractions_including_ties():
    rng = random.Random(2)
    denominators = [8, -40, 200, 1600, 20_000, 3, 10**12 + 1]
    pairs = [
        (rng.randrange(-(10**6), 10**6), rng.choice(denominators)) for _ in range(5000)
    ]
    df = table("part long, whole long", rows=[*pairs, (1, 0)])
    percentage = F.round(
        money.percent(money.to_pounds("part"), money.to_pounds("whole")), 2
    )
    for numerator, denominator, result in df.select("*", percentage).collect():
        assert result == (
            round_half_up(Fraction(100 * numerator, denominator), 2)
            if denominator
            else None
        )


@pytest.mark.parametrize("year", [2023, 2024, 2028])
def test_fiscal_week_reset_counts_elapsed_sundays_per_year(year):
    start = date(year, 1, 1)
    days = [start + timedelta(offset) for offset in range(2300)]
    sundays = [day for day in days if day.isoweekday() == 7]
    weeks = table("day date", rows=zip(days)).select(
        "day", dates.fiscal_week_reset("day", start)
    )
    for day, week in weeks.collect():
        sunday_years = [sunday.year for sunday in sundays if sunday <= day]
        assert week == (sunday_years.count(sunday_years[-1]) if sunday_years else 1)


def test_split_fields_parses_csv_writer_output():
    rng, expected = random.Random(3), {}
    for _ in range(2000):
        # Generate random synthetic fields containing quotes, commas and whitespace.
        fields = [
            "".join(rng.choices('a", \\é😀', k=rng.randrange(5))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = [field.strip(" ") or None for field in fields]
    parsed = transform(csv_fields.split_fields(col("line")), csv_fields.field_text)
    assert (
        dict(table("line string", rows=zip(expected)).select("line", parsed).collect())
        == expected
    )


def test_till_ids_round_trip():
    valid_ids = [0, 7, 99_999_999, 100_000_000, 10**18 - 1]
    df = table("number long", rows=zip([*valid_ids, -1, 10**18, None]))
    result = df.select("number", text.parse_till_id(text.format_till_id(col("number"))))
    assert all(
        parsed == (number if number in valid_ids else None)
        for number, parsed in result.collect()
    )
