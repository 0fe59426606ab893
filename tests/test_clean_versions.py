"""Cleaning again, and an export that changes while a session runs."""

import shutil

from deedflow.plans import cleaning, market

from .conftest import sf_dir


def test_results_follow_the_export_and_survive_a_new_cleaning(spark, tmp_path):
    source = f"{sf_dir('sf0.001')}/land_transactions.parquet"
    folder = tmp_path / "land_transactions.parquet"
    folder.mkdir()
    shutil.copyfile(source, folder / "a.parquet")
    data = str(tmp_path)
    before = cleaning.clean_transactions(spark, data)
    bounds = market.unit_price_trim_bounds(spark, data).first()
    rows = before.count()
    cleaning.clean_transactions(spark, data)
    assert before.count() == rows

    more = spark.read.parquet(source).selectExpr("* except (actual_worth)", "actual_worth * 10 as actual_worth")
    more.select(*spark.read.parquet(source).columns).write.mode("append").parquet(str(folder))
    assert cleaning.cleaned_table(spark, data).count() == 2 * rows
    assert market.unit_price_trim_bounds(spark, data).first() != bounds
    assert before.count() == rows
