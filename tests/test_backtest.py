"""Quarterly retraining: naive prices by hand, and no look into the future."""

import math
import random

from deedflow.plans.backtest import backtest

ROW = ("transaction_id string, area_name string, master_project string, property_type string, property_sub_type string, reg_type string, "
       "procedure_group string, procedure_area double, bedrooms int, has_parking tinyint, is_penthouse tinyint, sale_year int, sale_quarter int, label double")


def deals(seed=1):
    """Invented deals; area C is missing in some quarters, and one area is unknown."""
    rng, out = random.Random(seed), []
    for k, (year, quarter) in enumerate([(2022, 4), (2023, 1), (2023, 3), (2023, 4)]):
        for i in range(60):
            area = ["A", "B", "C", None][i % 4]
            if area == "C" and k in (1, 2):
                area = "D"
            out.append((f"{k}-{i}", area, f"p{i % 5}", "Unit", f"s{i % 3}", "Ready", "Sales", 50.0 + i, i % 4, 1, 0, year, quarter,
                        1000.0 * (i % 4 + 1) + 100 * k + rng.random() * 50))
    return out


def test_windows(spark):
    rows = deals()
    got = {(r.sale_year, r.sale_quarter): r for r in backtest(spark.createDataFrame(rows, ROW)).collect()}
    quarters = sorted({r[11:13] for r in rows})
    assert sorted(got) == quarters[1:]
    mean = lambda xs: sum(xs) / len(xs)
    for q in quarters[1:]:
        train, test = [r for r in rows if r[11:13] < q], [r for r in rows if r[11:13] == q]
        errors = []
        for r in test:
            earlier = [t[11:13] for t in train if t[1] == r[1] and r[1]]
            known = [t[-1] for t in train if t[1] == r[1] and t[11:13] == max(earlier)] if earlier else [t[-1] for t in train]
            errors.append((mean(known) - r[-1]) ** 2)
        assert (got[q].train_rows, got[q].test_rows) == (len(train), len(test))
        assert math.isclose(got[q].naive_rmse, math.sqrt(mean(errors)), rel_tol=1e-9)
        assert got[q].rmse >= got[q].mae >= abs(got[q].bias)

    # Later labels change no earlier prediction: the mean prediction of a quarter is its bias plus its mean label.
    changed = [r[:-1] + (r[-1] * 3,) if r[11:13] >= (2023, 3) else r for r in rows]
    again = {(r.sale_year, r.sale_quarter): r for r in backtest(spark.createDataFrame(changed, ROW)).collect()}
    assert again[2023, 1] == got[2023, 1]
    label = lambda table: mean([r[-1] for r in table if r[11:13] == (2023, 3)])
    assert math.isclose(again[2023, 3].bias + label(changed), got[2023, 3].bias + label(rows), rel_tol=1e-9)


def test_too_few_quarters(spark):
    assert backtest(spark.createDataFrame(deals()[:60], ROW)).count() == 0 and backtest(spark.createDataFrame([], ROW)).count() == 0
