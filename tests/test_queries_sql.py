"""Every reporting query against the SQL that states its result, run by DuckDB over the same tables.

The small scale and the odd tables (NULLs, NaN, repeated rows and keys)
are both checked; the SQL states each query's result independently of
how Spark plans it.
"""

from __future__ import annotations

import pytest

from tabforge.plans import ingest, sales_monitoring, sales_reports, workflows
from tabforge.queries import aggregates, columns, encoding, evaluation, filters, missing, modelling, profiles, splits
from tests.helpers import assert_matches_sql, duck

CASES = [
    ("model_save_roundtrip", modelling.model_save_roundtrip, modelling.REVENUE_MODEL_ROUNDTRIP_SQL),
    ("describe_basic", profiles.describe_basic, profiles.STAFF_SUMMARY_SQL),
    ("describe_quartiles", profiles.describe_quartiles, profiles.SALES_QUARTILES_SQL),
    ("column_histograms", profiles.column_histograms, profiles.SALES_HISTOGRAMS_SQL),
    ("pairwise_bins", profiles.pairwise_bins, profiles.SALES_PAIR_GRID_SQL),
    ("select_columns", columns.select_columns, columns.SALES_ITEM_OUTLET_PRICE_SQL),
    ("select_by_position", columns.select_by_position, columns.LOAN_FEATURES_BY_POSITION_SQL),
    ("with_column", columns.with_column, columns.STAFF_EXPERIENCE_IN_TWO_YEARS_SQL),
    ("cast_column", columns.cast_column, columns.LOAN_AGE_WHOLE_YEARS_SQL),
    ("drop_columns", columns.drop_columns, columns.BIOPSIES_WITHOUT_ID_SQL),
    ("rename_column", columns.rename_column, columns.STAFF_RENAMED_EXPERIENCE_SQL),
    ("normalize_column_names", columns.normalize_column_names, columns.APPLICANTS_CLEAN_NAMES_SQL),
    ("filter_sql", filters.filter_sql, filters.STAFF_AGED_30_OR_LESS_SQL),
    ("filter_project", filters.filter_project, filters.GROCERY_ITEM_SALES_SQL),
    ("filter_compare", filters.filter_compare, filters.LOW_INCOME_APPLICATIONS_SQL),
    ("filter_not", filters.filter_not, filters.STAFF_OVER_30_SQL),
    ("filter_and", filters.filter_and, filters.MID_PRICE_REPORTS_SQL),
    ("filter_or", filters.filter_or, filters.YOUNGEST_OR_OLDEST_APPLICANTS_SQL),
    ("filter_equal_count", filters.filter_equal_count, filters.MEDIUM_TIER3_REPORT_COUNT_SQL),
    ("dropna_any", missing.dropna_any, missing.STAFF_COMPLETE_ROWS_SQL),
    ("dropna_all", missing.dropna_all, missing.STAFF_NOT_ALL_MISSING_SQL),
    ("dropna_thresh", missing.dropna_thresh, missing.STAFF_AT_LEAST_THREE_PRESENT_SQL),
    ("dropna_subset", missing.dropna_subset, missing.STAFF_WITH_EXPERIENCE_SQL),
    ("fillna_string", missing.fillna_string, missing.STAFF_TEXT_FILLED_SQL),
    ("fillna_numeric", missing.fillna_numeric, missing.STAFF_NUMBERS_ZERO_FILLED_SQL),
    ("fillna_subset", missing.fillna_subset, missing.STAFF_AGE_EXPERIENCE_ZERO_FILLED_SQL),
    ("impute_mean", missing.impute_mean, missing.STAFF_MEAN_IMPUTED_SQL),
    ("impute_median", missing.impute_median, missing.STAFF_MEDIAN_IMPUTED_SQL),
    ("impute_mode", missing.impute_mode, missing.STAFF_MODE_IMPUTED_SQL),
    ("impute_group_mean", missing.impute_group_mean, missing.WEIGHT_FILLED_BY_ITEM_TYPE_SQL),
    ("group_sum", aggregates.group_sum, aggregates.SALES_TOTAL_PER_OUTLET_TYPE_SQL),
    ("group_max", aggregates.group_max, aggregates.MAX_PRICE_PER_ITEM_TYPE_SQL),
    ("group_min", aggregates.group_min, aggregates.MIN_PRICE_PER_ITEM_TYPE_SQL),
    ("group_avg", aggregates.group_avg, aggregates.AVG_SALARY_PER_DEPARTMENT_SQL),
    ("group_count", aggregates.group_count, aggregates.STAFF_PER_DEPARTMENT_SQL),
    ("group_count_multi", aggregates.group_count_multi, aggregates.REPORTS_PER_TIER_AND_SIZE_SQL),
    ("global_agg", aggregates.global_agg, aggregates.TOTAL_SALARY_SQL),
    ("global_agg_sql", aggregates.global_agg_sql, aggregates.MEAN_CHANCE_OF_ADMIT_SQL),
    ("pivot_count", aggregates.pivot_count, aggregates.EDUCATION_BY_PURCHASE_SQL),
    ("value_counts", aggregates.value_counts, aggregates.FAT_CONTENT_SPELLING_COUNTS_SQL),
    ("group_transform_mean", aggregates.group_transform_mean, aggregates.OUTLET_MEAN_ON_EVERY_REPORT_SQL),
    ("order_by", aggregates.order_by, aggregates.STAFF_BY_AGE_SQL),
    ("head_rows", aggregates.head_rows, aggregates.FIRST_FIVE_APPLICATIONS_SQL),
    ("staff_department_report", aggregates.staff_department_report, aggregates.PAYROLL_PER_DEPARTMENT_SQL),
    ("row_errors", evaluation.row_errors, evaluation.FORECAST_ROW_ERRORS_SQL),
    ("recode_values", encoding.recode_values, encoding.FAT_CONTENT_RECODED_SQL),
    ("encode_ordinal", encoding.encode_ordinal, encoding.OUTLET_ORDINAL_CODES_SQL),
    ("collapse_categories", encoding.collapse_categories, encoding.ITEM_TYPE_GROUPS_SQL),
    ("index_label", encoding.index_label, encoding.PURCHASE_LABEL_INDEX_SQL),
    ("index_categories", encoding.index_categories, encoding.SURVEY_CATEGORY_INDEXES_SQL),
    ("assemble_features", encoding.assemble_features, encoding.BIOPSY_FEATURE_ARRAYS_SQL),
    ("standard_scale", encoding.standard_scale, encoding.SALES_Z_SCORES_SQL),
    ("category_counts_audit", encoding.category_counts_audit, encoding.CATEGORY_COUNTS_BEFORE_AFTER_SQL),
    ("split_weighted", splits.split_weighted, splits.LOAN_SPLIT_80_20_SQL),
    ("split_exact", splits.split_exact, splits.LOAN_SPLIT_EXACT_TENTH_SQL),
    ("linear_fit_simple", modelling.linear_fit_simple, modelling.REVENUE_LINE_SQL),
    ("linear_predict", modelling.linear_predict, modelling.HELD_OUT_REVENUE_PREDICTIONS_SQL),
    ("metric_mse", evaluation.metric_mse, evaluation.FORECAST_MSE_SQL),
    ("metric_rmse", evaluation.metric_rmse, evaluation.FORECAST_RMSE_SQL),
    ("metric_mae", evaluation.metric_mae, evaluation.FORECAST_MAE_SQL),
    ("metric_mape", evaluation.metric_mape, evaluation.FORECAST_MAPE_SQL),
    ("metric_r2", evaluation.metric_r2, evaluation.FORECAST_R2_SQL),
    ("metric_roc_auc", evaluation.metric_roc_auc, evaluation.LOAN_TO_INCOME_AUC_SQL),
    ("confusion_wide", evaluation.confusion_wide, evaluation.DEFAULT_RULE_CONFUSION_SQL),
    ("confusion_long", evaluation.confusion_long, evaluation.SIZE_RULE_PAIRS_SQL),
    ("binary_outcomes", evaluation.binary_outcomes, evaluation.DEFAULT_RULE_OUTCOMES_SQL),
    ("binary_report", evaluation.binary_report, evaluation.DEFAULT_RULE_REPORT_SQL),
    ("metric_accuracy", evaluation.metric_accuracy, evaluation.SIZE_RULE_ACCURACY_SQL),
    ("metric_weighted_precision", evaluation.metric_weighted_precision, evaluation.SIZE_RULE_WEIGHTED_PRECISION_SQL),
    ("metric_weighted_recall", evaluation.metric_weighted_recall, evaluation.SIZE_RULE_WEIGHTED_RECALL_SQL),
    ("metric_weighted_f1", evaluation.metric_weighted_f1, evaluation.SIZE_RULE_WEIGHTED_F1_SQL),
    ("actual_vs_predicted", evaluation.actual_vs_predicted, evaluation.FORECAST_SCATTER_GRID_SQL),
    ("parlour_revenue_regression", workflows.parlour_revenue_regression, workflows.PARLOUR_REVENUE_REPORT_SQL),
    ("sales_feature_table", workflows.sales_feature_table, workflows.SALES_FEATURES_SQL),
    ("sales_feed_ingest", ingest.sales_feed_ingest, ingest.CLEAN_SALES_FEED_SQL),
    ("sales_report_upsert", ingest.sales_report_upsert, ingest.CURRENT_REPORTS_SQL),
    ("sales_report_upsert_incremental", ingest.sales_report_upsert_incremental, ingest.REPORT_CHANGES_SQL),
    ("biopsy_correlations", profiles.biopsy_correlations, profiles.BIOPSY_CORRELATIONS_SQL),
    ("outlet_sales_trend", sales_reports.outlet_sales_trend, sales_reports.OUTLET_SALES_TREND_SQL),
    ("item_master", sales_reports.item_master, sales_reports.ITEM_MASTER_SQL),
    ("sales_feed_monthly_audit", sales_reports.sales_feed_monthly_audit, sales_reports.MONTHLY_FEED_AUDIT_SQL),
    ("sales_total_completeness", sales_monitoring.sales_total_completeness, sales_monitoring.SALES_TOTAL_COMPLETENESS_SQL),
    ("sales_feature_drift", sales_monitoring.sales_feature_drift, sales_monitoring.SALES_FEATURE_DRIFT_SQL),
    ("outlet_assortment_gaps", sales_monitoring.outlet_assortment_gaps, sales_monitoring.OUTLET_ASSORTMENT_GAPS_SQL),
]


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    path = small_dir if request.param == "small" else odd_dir
    return path, duck(path)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, tables, name, query, sql):
    path, con = tables
    assert_matches_sql(query(spark, path), con, sql)
