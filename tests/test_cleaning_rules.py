"""Edge cases of the cleaning rules on small hand-built rows (values made up for the tests)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from deedflow.functions import dates, text
from deedflow.operators import cleaning as C


def _one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_procedure_groups_first_match_wins(spark):
    cases = {
        "Sell": "Sales", "Sale of Mortgaged Unit": "Sales", "Mortgage Release": "Mortgage",
        "GRANT": "Grants", "Release": "Lease-to-Own", "Transfer": "Other", None: "Other",
        "Lien Release": "Lease-to-Own", "Grant on Delayed Sell": "Sales", " Sell ": "Sales",
        "Release of Mortgage": "Mortgage",
    }
    df = _one_col(spark, list(cases))
    got = {r["s"]: r["g"] for r in df.select("s", text.keyword_group(F.col("s")).alias("g")).collect()}
    assert got == cases


def test_deal_dates_accept_two_layouts_only(spark):
    march4 = dt.date(2020, 3, 4)
    cases = {
        "4/3/2020": march4, "04/03/2020": march4, "2020-03-04": march4, "29/2/2024": dt.date(2024, 2, 29),
        "04-03-2020": None, "unknown": None, None: None, "2020-3-4": None, " 4/3/2020": None,
        "2020-03-04 00:00:00": None, "31/2/2020": None, "4/3/20": None,
    }
    df = _one_col(spark, list(cases))
    got = {r["s"]: r["d"] for r in df.select("s", dates.parse_deal_date(F.col("s")).alias("d")).collect()}
    assert got == cases


FLAGS = ["is_residential", "is_commercial", "is_industrial", "is_hospitality", "is_storage",
         "is_agricultural", "is_other_usage"]


@pytest.mark.parametrize("usage,expected", [
    ("Residential / Commercial", [1, 1, 0, 0, 0, 0, 0]),
    ("Hospitality", [0, 0, 0, 1, 0, 0, 1]),
    ("Non-Residential", [1, 0, 0, 0, 0, 0, 0]),
    ("", [0, 0, 0, 0, 0, 0, 1]),
    (" residential ", [1, 0, 0, 0, 0, 0, 0]),
    ("RESIDENTIAL", [1, 0, 0, 0, 0, 0, 0]),
    ("Other", [0, 0, 0, 0, 0, 0, 1]),
    (None, [None] * 7),
])
def test_usage_flags(spark, usage, expected):
    df = _one_col(spark, [usage], "property_usage")
    row = C.usage_flags(df).first()
    assert [row[f] for f in FLAGS] == expected


@pytest.mark.parametrize("rooms,bedrooms,penthouse", [
    ("studio", 0, 0), ("Single Room", 1, 0), ("3 B/R", 3, 0), ("10b/r", 10, 0), ("5b/r", 5, 0),
    (" 2 b/r", 2, 0), ("Penthouse", None, 1), ("Office", None, 0), (None, None, None),
    ("4 B/R Penthouse", 4, 0), ("1 B/R ", 1, 0),
])
def test_rooms(spark, rooms, bedrooms, penthouse):
    row = C.parse_rooms(_one_col(spark, [rooms], "rooms")).first()
    assert (row["bedrooms"], row["is_penthouse"]) == (bedrooms, penthouse)


def test_log_only_when_large(spark):
    small = spark.createDataFrame([(10.0,), (50.0,)], "actual_worth double")
    out, applied = C.log_if_large(small)
    assert not applied and [r[0] for r in out.collect()] == [10.0, 50.0]
    empty = spark.createDataFrame([(None,)], "actual_worth double")
    assert not C.log_if_large(empty)[1]
    big = spark.createDataFrame([(-1.0,), (0.0,), (51.0,)], "actual_worth double")
    out, applied = C.log_if_large(big)
    vals = [r[0] for r in out.collect()]
    assert applied and vals[0] is None and vals[1] == 0.0 and math.isclose(vals[2], math.log(52))


def test_unit_price_keeps_positive_areas(spark):
    df = spark.createDataFrame(
        [(math.log1p(1_000_000), 100.0), (1.0, 0.0), (1.0, -5.0), (1.0, None)],
        "actual_worth double, procedure_area double")
    rows = C.unit_price(df).collect()
    assert len(rows) == 1
    assert math.isclose(rows[0]["price_per_sqm"], 10000.01, rel_tol=1e-12)


def test_suffix_rules(spark):
    df = spark.createDataFrame([(1, 2, 3)], "lease_end_en int, area_name_ar int, area_name_en int")
    out = C.strip_suffix(C.drop_by_suffix(df, "_ar"), "_en")
    assert out.columns == ["lease_end", "area_name"]
    clash = spark.createDataFrame([(1, 2)], "area int, area_en int")
    with pytest.raises(ValueError):
        C.strip_suffix(clash, "_en")


def test_fill_defaults_and_numeric(spark):
    df = spark.createDataFrame([(None, None, float("nan"))], "master_project string, bedrooms int, x double")
    row = C.fill_numeric(C.fill_defaults(df), 0).first()
    assert row["master_project"] == "Standalone" and row["bedrooms"] == 0 and row["x"] == 0.0
