"""Comparable sales: rules on hand-made deals, ties and crowded markets against plain sorting."""

import random

from deedflow.plans.comparables import COMPARABLE_SALES_SQL, comparable_sales, find_comparables

from .conftest import compare_with_sql, sf_dir

SALE = "transaction_id string, area_name string, property_sub_type string, bedrooms int, sale_year int, sale_quarter int, procedure_area double, label double"
REQUEST = "request_id long, area_name string, property_sub_type string, bedrooms int, sale_year int, sale_quarter int, procedure_area double"


def test_rules_on_hand_made_deals(spark):
    sales = [
        ("a", "Marina", "Flat", 2, 2023, 4, 100.0, 1.0), ("b", "Marina", "Flat", 2, 2023, 4, 90.0, 2.0),
        ("c", "Marina", "Flat", 2, 2023, 4, 110.0, 3.0), ("c", "Marina", "Flat", 2, 2023, 4, 110.0, 3.0),  # an exact copy
        ("d", "Marina", "Flat", 2, 2023, 3, 100.0, 4.0), ("e", "Marina", "Flat", 2, 2020, 1, 500.0, 5.0), ("f", "Marina", "Flat", 2, 2019, 1, 100.0, 6.0),
        ("g", "Marina", "Flat", 2, 2024, 1, 100.0, 7.0),  # the request's own quarter
        ("h", "Marina", "Flat", None, 2023, 1, 100.0, 8.0), ("i", None, "Flat", 2, 2023, 1, 100.0, 9.0), ("j", "marina", "Flat", 2, 2023, 1, 100.0, 9.0)]
    asked = [(1, "Marina", "Flat", 2, 2024, 1, 100.0), (2, "Marina", "Flat", None, 2024, 1, 10.0), (3, None, "Flat", 2, 2024, 1, 100.0),
             (4, "Marina", "Villa", 2, 2024, 1, 100.0), (5, "Marina", "Flat", 2, 2019, 2, 7.0)]
    got = find_comparables(spark.createDataFrame(asked, REQUEST), spark.createDataFrame(sales, SALE)).collect()
    ranked = {i: [r.transaction_id for r in sorted(got, key=lambda r: r.sale_rank) if r.request_id == i] for i in range(1, 6)}
    assert ranked == {1: ["a", "b", "c", "d", "e"], 2: ["h"], 3: [], 4: [], 5: ["f"]}
    assert {(r.sale_year, r.sale_quarter, r.procedure_area, r.price_per_sqm) for r in got if r.transaction_id == "d"} == {(2023, 3, 100.0, 4.0)}


def test_crowded_market_equals_plain_sorting(spark):
    rng = random.Random(4)
    sales = [(f"t{i:05}", "Marina", "Flat", 1, 2023, rng.choice([1, 2]), rng.choice([50.0, 50.25, 51.0, 60.0, rng.uniform(30, 90)]), float(i))
             for i in range(3000)]
    asked = [(i, "Marina", "Flat", 1, 2023, rng.choice([2, 3]), rng.choice([50.0, 50.5, 29.0, 1000.0, rng.uniform(30, 90)])) for i in range(200)]
    got = find_comparables(spark.createDataFrame(asked, REQUEST), spark.createDataFrame(sales, SALE)).collect()
    found = {(r.request_id, r.sale_rank): r.transaction_id for r in got}
    for i, *_, quarter, size in asked:
        earlier = [s for s in sales if s[5] < quarter]
        best = sorted(earlier, key=lambda s: (-s[5], abs(s[6] - size), s[0]))[:5]
        assert [found.get((i, k)) for k in range(1, 6)] == [s[0] for s in best]


def test_every_request_against_sql(spark):
    compare_with_sql(comparable_sales(spark, sf_dir("sf0.01")), COMPARABLE_SALES_SQL, sf_dir("sf0.01"))


def test_empty_tables(spark):
    sales, asked = spark.createDataFrame([], SALE), spark.createDataFrame([(1, "Marina", "Flat", 2, 2024, 1, 100.0)], REQUEST)
    assert find_comparables(asked, sales).count() == 0 and find_comparables(asked.limit(0), sales).count() == 0
