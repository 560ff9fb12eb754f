"""Every plan with reference SQL returns exactly what DuckDB returns for that SQL."""

import pytest

from flowmetrics.plans import jobs, landing, models, passages, profiles
from tests.conftest import assert_matches_sql, data_dir, duck_rows, rows_of

CASES = [
    (passages.clean_passages, passages.CLEAN_PASSAGES_SQL),
    (passages.gate_daily_kpi, passages.GATE_DAILY_KPI_SQL),
    (passages.monthly_family_kpi, passages.MONTHLY_FAMILY_KPI_SQL),
    (passages.top_family_days, passages.TOP_FAMILY_DAYS_SQL),
    (passages.earliest_passages_top_k, passages.EARLIEST_PASSAGES_TOP_K_SQL),
    (passages.perimeter_extract, passages.PERIMETER_EXTRACT_SQL),
    (passages.multi_perimeter_counts, passages.MULTI_PERIMETER_COUNTS_SQL),
    (passages.perimeter_bounds, passages.PERIMETER_BOUNDS_SQL),
    (passages.rows_per_load_partition, passages.ROWS_PER_LOAD_PARTITION_SQL),
    (passages.placeholder_id_rate, passages.PLACEHOLDER_ID_RATE_SQL),
    (passages.late_arrivals_by_day, passages.LATE_ARRIVALS_BY_DAY_SQL),
    (passages.exact_repeat_rows, passages.EXACT_REPEAT_ROWS_SQL),
    (passages.partition_scan, passages.PARTITION_SCAN_SQL),
    (passages.resent_passages, passages.RESENT_PASSAGES_SQL),
    (passages.vin_anomalies, passages.VIN_ANOMALIES_SQL),
    (passages.double_scan_rate, passages.DOUBLE_SCAN_RATE_SQL),
    (passages.vin_keyed_hash, passages.VIN_KEYED_HASH_SQL),
    (passages.pseudonym_lookup, passages.PSEUDONYM_LOOKUP_SQL),
    (passages.pseudonymised_daily_kpi, passages.PSEUDONYMISED_DAILY_KPI_SQL),
    (passages.pseudonymise_landing_rows, passages.PSEUDONYMISE_LANDING_ROWS_SQL),
    (landing.file_manifest, landing.FILE_MANIFEST_SQL),
    (landing.pattern_file_select, landing.PATTERN_FILE_SELECT_SQL),
    (landing.latest_file_per_pattern, landing.LATEST_FILE_PER_PATTERN_SQL),
    (landing.ledger_file_status, landing.LEDGER_FILE_STATUS_SQL),
    (landing.landing_quarantine, landing.LANDING_QUARANTINE_SQL),
    (landing.landing_typed_rows, landing.LANDING_TYPED_ROWS_SQL),
    (landing.landing_file_summary, landing.LANDING_FILE_SUMMARY_SQL),
    (landing.distinct_landing_records, landing.DISTINCT_LANDING_RECORDS_SQL),
    (landing.column_max_lengths, landing.COLUMN_MAX_LENGTHS_SQL),
    (landing.landing_csv_round_trip, landing.LANDING_CSV_ROUND_TRIP_SQL),
    (passages.kpi_late_revisions, passages.KPI_LATE_REVISIONS_SQL),
    (landing.brand_split_export, landing.BRAND_SPLIT_EXPORT_SQL),
    (landing.landing_ingest_job, landing.LANDING_INGEST_JOB_SQL),
    (profiles.profile_overview, profiles.PROFILE_OVERVIEW_SQL),
    (profiles.profile_columns, profiles.PROFILE_COLUMNS_SQL),
    (profiles.profile_warnings, profiles.PROFILE_WARNINGS_SQL),
    (profiles.numeric_histogram, profiles.NUMERIC_HISTOGRAM_SQL),
    (profiles.value_frequencies, profiles.VALUE_FREQUENCIES_SQL),
    (profiles.pearson_matrix, profiles.PEARSON_MATRIX_SQL),
    (profiles.spearman_matrix, profiles.SPEARMAN_MATRIX_SQL),
    (profiles.kendall_matrix, profiles.KENDALL_MATRIX_SQL),
    (profiles.missing_by_column, profiles.MISSING_BY_COLUMN_SQL),
    (profiles.missing_patterns, profiles.MISSING_PATTERNS_SQL),
    (profiles.missing_flag_correlation, profiles.MISSING_FLAG_CORRELATION_SQL),
    (models.train_test_split, models.TRAIN_TEST_SPLIT_SQL),
    (models.scan_validation, models.SCAN_VALIDATION_SQL),
    (jobs.ingestion_job, jobs.INGESTION_JOB_SQL),
    (jobs.transformation_job, jobs.TRANSFORMATION_JOB_SQL),
    (jobs.publication_job, jobs.PUBLICATION_JOB_SQL),
    (jobs.daily_kpi_run, jobs.TRANSFORMATION_JOB_SQL),
    (jobs.guarded_publish, jobs.TRANSFORMATION_JOB_SQL),
    (jobs.dated_archive, jobs.DATED_ARCHIVE_SQL),
    (jobs.published_kpi_diff, jobs.PUBLISHED_KPI_DIFF_SQL),
    (jobs.pseudonymise_job, jobs.PSEUDONYMISE_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_reference_sql(spark, plan, sql, folder):
    tables = data_dir(folder)
    assert_matches_sql(plan(spark, tables), sql, tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_kpi_within_stated_error(spark, folder):
    from flowmetrics.operators import cleaning, kpis

    tables = data_dir(folder)
    keys = ["site_code", "faml_grp_labl", "smon_date"]
    est = passages.approx_daily_vehicle_kpi(spark, tables)
    rows = cleaning.valid_rows(passages.passages(spark, tables)).where("genr_door = 'GMON'")
    exact = kpis.count_distinct_units(rows, keys)
    joined = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in keys], "full").collect()
    assert len(joined) == exact.count() == est.count()
    for r in joined:
        n, e = r["n_vin"], r["n_vin_est"]
        assert e == n if n < 10 else abs(e - n) <= 0.1 * n


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_approx_profile_within_stated_error(spark, folder):
    from pyspark.sql import functions as F

    tables = data_dir(folder)
    exact = {r["column_name"]: r for r in profiles.profile_columns(spark, tables).collect()}
    approx = {r["column_name"]: r for r in profiles.profile_columns_approx(spark, tables).collect()}
    raw = passages.passages(spark, tables)
    for name, e in exact.items():
        a = approx[name]
        assert abs(a["n_distinct"] - e["n_distinct"]) <= 0.05 * e["n_distinct"]
        for field in ("n_present", "n_missing", "min_value", "max_value", "n_zeros"):
            assert a[field] == e[field]
        if e["p25"] is None:
            continue
        n = e["n_present"]
        for q, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            below = raw.where(F.col(name) < a[field]).count()
            at_most = raw.where(F.col(name) <= a[field]).count()
            assert at_most > 0 and below - 0.01 * n <= n * q <= at_most + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transit_times_match_reference_sql(spark, folder):
    """Interpolated quantiles may differ in the last digits, so they are compared as numbers."""
    tables = data_dir(folder)
    _, expected = duck_rows(passages.GATE_TRANSIT_TIMES_SQL, tables)
    got = rows_of(passages.gate_transit_times(spark, tables))
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert all(abs(a - b) < 1e-5 for g, e in zip(got, expected) for a, b in zip(g[4:], e[4:]))
