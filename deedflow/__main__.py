"""Command line: run one job on a dataset folder and write its result as Parquet.

    python -m deedflow JOB DATA_DIR OUT_PATH
    python -m deedflow --list

The Spark session comes from the environment (spark-submit settings or defaults);
set ``spark.checkpoint.dir`` to shared storage on a cluster. ``OUT_PATH`` must not
exist yet.
"""

from __future__ import annotations

import argparse
import sys

from deedflow.plans import (
    backtest, changefeed, cleaning, comparables, evaluation, explanations, hedonic, market, modelframe, network, profiling,
    requests, retraining, stacking)
from deedflow.streaming import feeds

JOBS = {
    f.__name__: f
    for f in [
        cleaning.clean_transactions,
        profiling.english_columns, profiling.procedure_groups, profiling.parse_instance_dates,
        profiling.usage_flags, profiling.parse_rooms, profiling.unit_prices, profiling.raw_table_profile,
        profiling.duplicate_transactions, profiling.area_code_mismatches, profiling.procedure_code_mismatches,
        profiling.worth_log_decision, profiling.quarantine_rejected_rows, profiling.first_transactions,
        profiling.filter_attrition,
        market.area_quarter_mean_price, market.area_quarter_market_stats, market.area_momentum,
        market.area_price_index,
        market.unit_price_trim_bounds, market.trim_outliers_approx, market.unit_price_quantiles_approx,
        market.unit_price_summary, market.quarterly_city_market, market.bedroom_price_profile,
        market.procedure_group_volume, market.area_year_volume,
        modelframe.build_model_frame, modelframe.build_extended_model_frame, modelframe.target_encodings,
        modelframe.oof_target_encodings, modelframe.category_indexes, modelframe.feature_scaling_stats,
        modelframe.sample_transactions, modelframe.bootstrap_transactions, modelframe.assign_folds,
        modelframe.holdout_split, modelframe.market_mean_baseline_metrics,
        evaluation.cv_single_tree, evaluation.cv_bagging, evaluation.cv_boosting, evaluation.cv_boosting_light,
        evaluation.cv_fold_metrics, evaluation.out_of_fold_predictions, evaluation.oof_error_by_quarter,
        evaluation.boosting_training_curve, evaluation.cv_tree_without_leakage, evaluation.evaluate_models,
        hedonic.hedonic_price_index, explanations.explain_valuation_requests, retraining.retrain_and_promote,
        stacking.stack_valuation_models,
        network.train_mlp, network.mlp_holdout_metrics, network.mlp_test_predictions,
        changefeed.apply_transaction_updates, changefeed.merge_outcomes, changefeed.update_conflicts,
        changefeed.new_registrations_by_month,
        requests.clean_valuation_requests, requests.request_unseen_categories, requests.score_valuation_requests,
        feeds.stream_update_counts_by_day, feeds.refresh_cleaned_transactions,
        feeds.stream_market_stats_from_updates, feeds.stream_score_requests, feeds.stream_model_error_by_month,
        comparables.comparable_sales, backtest.backtest_quarterly_retraining,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m deedflow", description="Run a deedflow job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the registry tables")
    parser.add_argument("out_path", nargs="?", help="where to write the result (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.data_dir or not args.out_path:
        parser.error("need a known job, a data folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"deedflow-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
