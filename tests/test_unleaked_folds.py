"""Validation without leakage: a fold's statistics are computed once, not again with every row that is priced."""

from deedflow.operators import sampling
from deedflow.plans import evaluation

from .test_backtest import ROW, deals


def test_a_fold_is_priced_with_stored_statistics(spark):
    rows = sampling.assign_folds(spark.createDataFrame(deals(), ROW))
    priced = evaluation.unleaked_predictions(rows, 3)
    assert priced.count() == rows.where("fold = 3").count() > 0
    assert "Aggregate" not in priced._jdf.queryExecution().optimizedPlan().toString()
