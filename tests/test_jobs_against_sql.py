"""Compare the output of every job that has an exact result with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelhouse.plans import (
    audits,
    audits_sql,
    business,
    business_sql,
    change_logs,
    change_logs_sql,
    customers,
    customers_sql,
    dates,
    dates_sql,
    feed_refresh,
    feed_refresh_sql,
    file_loads,
    file_loads_sql,
    fleet,
    fleet_sql,
    night_cycle,
    night_cycle_sql,
    nightly,
    nightly_sql,
    profiles,
    profiles_sql,
    search,
    search_sql,
    table_changes,
    table_changes_sql,
    transport,
    transport_sql,
    users,
    users_sql,
    warehouse,
    warehouse_sql,
)
from parcelhouse.streaming import (
    live_views,
    live_views_sql,
    mirrors,
    mirrors_sql,
    totals,
    totals_sql,
)
from tests.dirty_data import write_dirty_folder
from tests.support import (
    assert_matches_sql,
    sample_folder,
    settings,
    treated_as_large,
    write_data_folder,
)

EXPECTED_SQL = {
    warehouse.express_bill_detail: warehouse_sql.EXPRESS_BILL_DETAIL,
    warehouse.waybill_detail: warehouse_sql.WAYBILL_DETAIL,
    warehouse.warehouse_detail: warehouse_sql.WAREHOUSE_DETAIL,
    warehouse.customer_detail: warehouse_sql.CUSTOMER_DETAIL,
    warehouse.dot_vehicle_detail: warehouse_sql.DOT_VEHICLE_DETAIL,
    warehouse.warehouse_vehicle_detail: warehouse_sql.WAREHOUSE_VEHICLE_DETAIL,
    warehouse.express_bill_summary: warehouse_sql.EXPRESS_BILL_SUMMARY,
    warehouse.waybill_summary: warehouse_sql.WAYBILL_SUMMARY,
    warehouse.warehouse_summary: warehouse_sql.WAREHOUSE_SUMMARY,
    warehouse.customer_summary: warehouse_sql.CUSTOMER_SUMMARY,
    warehouse.dot_vehicle_summary: warehouse_sql.DOT_VEHICLE_SUMMARY,
    warehouse.warehouse_vehicle_summary: warehouse_sql.WAREHOUSE_VEHICLE_SUMMARY,
    nightly.full_warehouse_run: nightly_sql.FULL_WAREHOUSE_RUN,
    nightly.express_bill_daily_run: nightly_sql.EXPRESS_BILL_DAILY_RUN,
    nightly.waybill_daily_run: nightly_sql.WAYBILL_DAILY_RUN,
    nightly.warehouse_daily_run: nightly_sql.WAREHOUSE_DAILY_RUN,
    nightly.customer_daily_run: nightly_sql.CUSTOMER_DAILY_RUN,
    change_logs.freight_changes: change_logs_sql.FREIGHT_CHANGES,
    change_logs.crm_changes: change_logs_sql.CRM_CHANGES,
    change_logs.rejected_messages: change_logs_sql.REJECTED_MESSAGES,
    change_logs.typed_transport_changes: change_logs_sql.TYPED_TRANSPORT_CHANGES,
    change_logs.signed_version_collapse: change_logs_sql.SIGNED_VERSION_COLLAPSE,
    change_logs.changed_column_audit: change_logs_sql.CHANGED_COLUMN_AUDIT,
    change_logs.schema_drift_report: change_logs_sql.SCHEMA_DRIFT_REPORT,
    change_logs.replication_lag_report: change_logs_sql.REPLICATION_LAG_REPORT,
    change_logs.feed_traffic_report: change_logs_sql.FEED_TRAFFIC_REPORT,
    change_logs.lost_change_report: change_logs_sql.LOST_CHANGE_REPORT,
    change_logs.capture_lag_report: change_logs_sql.CAPTURE_LAG_REPORT,
    table_changes.express_bill_snapshot_merge: table_changes_sql.EXPRESS_BILL_SNAPSHOT_MERGE,
    table_changes.customer_partial_update: table_changes_sql.CUSTOMER_PARTIAL_UPDATE,
    table_changes.waybill_delete_by_key: table_changes_sql.WAYBILL_DELETE_BY_KEY,
    table_changes.package_apply_ops: table_changes_sql.PACKAGE_APPLY_OPS,
    table_changes.transport_point_in_time: table_changes_sql.TRANSPORT_POINT_IN_TIME,
    table_changes.customer_change_history: table_changes_sql.CUSTOMER_CHANGE_HISTORY,
    file_loads.csv_export_load: file_loads_sql.CSV_EXPORT_LOAD,
    file_loads.package_csv_insert: file_loads_sql.PACKAGE_CSV_INSERT,
    file_loads.order_json_load: file_loads_sql.ORDER_JSON_LOAD,
    file_loads.order_category_counts: file_loads_sql.ORDER_CATEGORY_COUNTS,
    users.user_range_scan: users_sql.USER_RANGE_SCAN,
    users.user_recode_upsert: users_sql.USER_RECODE_UPSERT,
    users.user_alter_columns: users_sql.USER_ALTER_COLUMNS,
    search.query_by_example: search_sql.QUERY_BY_EXAMPLE,
    search.waybill_terms_count: search_sql.WAYBILL_TERMS_COUNT,
    dates.calendar_dim: dates_sql.CALENDAR_DIM,
    dates.period_bill_counts: dates_sql.PERIOD_BILL_COUNTS,
    dates.transport_time_differences: dates_sql.TRANSPORT_TIME_DIFFERENCES,
    dates.transport_time_shifts: dates_sql.TRANSPORT_TIME_SHIFTS,
    dates.transport_interval_flags: dates_sql.TRANSPORT_INTERVAL_FLAGS,
    dates.login_time_parse: dates_sql.LOGIN_TIME_PARSE,
    audits.reconcile_counts: audits_sql.RECONCILE_COUNTS,
    audits.join_key_audit: audits_sql.JOIN_KEY_AUDIT,
    audits.day_coverage: audits_sql.DAY_COVERAGE,
    audits.code_usage: audits_sql.CODE_USAGE,
    customers.customer_summary_backfill: customers_sql.CUSTOMER_SUMMARY_BACKFILL,
    customers.customer_lifecycle: customers_sql.CUSTOMER_LIFECYCLE,
    customers.customer_cohort_retention: customers_sql.CUSTOMER_COHORT_RETENTION,
    customers.linked_customer_groups: customers_sql.LINKED_CUSTOMER_GROUPS,
    transport.waybill_journeys: transport_sql.WAYBILL_JOURNEYS,
    transport.route_punctuality: transport_sql.ROUTE_PUNCTUALITY,
    transport.warehouse_daily_flow: transport_sql.WAREHOUSE_DAILY_FLOW,
    transport.shortest_routes: transport_sql.SHORTEST_ROUTES,
    transport.daily_distribution: transport_sql.DAILY_DISTRIBUTION,
    transport.time_ordered_export: transport_sql.TIME_ORDERED_EXPORT,
    business.company_revenue_rollup: business_sql.COMPANY_REVENUE_ROLLUP,
    business.top_couriers: business_sql.TOP_COURIERS,
    business.area_tree_rollup: business_sql.AREA_TREE_ROLLUP,
    feed_refresh.changes_to_bill_summary: feed_refresh_sql.CHANGES_TO_BILL_SUMMARY,
    night_cycle.warehouse_night_cycle: night_cycle_sql.WAREHOUSE_NIGHT_CYCLE,
    profiles.mirror_column_profile: profiles_sql.MIRROR_COLUMN_PROFILE,
    search.search_index_facets: search_sql.SEARCH_INDEX_FACETS,
    search.search_index_update: search_sql.SEARCH_INDEX_UPDATE,
    fleet.vehicle_utilisation: fleet_sql.VEHICLE_UTILISATION,
    live_views.live_bill_detail_stream: live_views_sql.LIVE_BILL_DETAIL_STREAM,
    live_views.waybill_tracking_stream: live_views_sql.WAYBILL_TRACKING_STREAM,
    live_views.bill_waybill_match_stream: live_views_sql.BILL_WAYBILL_MATCH_STREAM,
    mirrors.ods_mirror_stream: mirrors_sql.ODS_MIRROR_STREAM,
    mirrors.crm_mirror_stream: mirrors_sql.CRM_MIRROR_STREAM,
    mirrors.analytics_mirror_stream: mirrors_sql.ANALYTICS_MIRROR_STREAM,
    mirrors.search_index_stream: mirrors_sql.SEARCH_INDEX_STREAM,
    totals.word_count: totals_sql.WORD_COUNT,
    totals.word_count_stream: totals_sql.WORD_COUNT_STREAM,
    totals.hourly_bill_counts_stream: totals_sql.HOURLY_BILL_COUNTS_STREAM,
    totals.order_file_stream: totals_sql.ORDER_FILE_STREAM,
}

# Jobs that use different code paths for large inputs.
SIZE_DEPENDENT_JOBS = [
    warehouse.express_bill_detail,
    warehouse.waybill_detail,
    warehouse.warehouse_detail,
    warehouse.customer_detail,
    nightly.express_bill_daily_run,
    nightly.waybill_daily_run,
    nightly.warehouse_daily_run,
    nightly.customer_daily_run,
    search.search_index_update,
    change_logs.freight_changes,
    change_logs.crm_changes,
    change_logs.replication_lag_report,
    change_logs.lost_change_report,
    table_changes.customer_change_history,
    customers.linked_customer_groups,
    transport.waybill_journeys,
    transport.route_punctuality,
    transport.shortest_routes,
    business.company_revenue_rollup,
    live_views.live_bill_detail_stream,
    live_views.waybill_tracking_stream,
    live_views.bill_waybill_match_stream,
]


def submit_comparisons(spark, data_dir, jobs):
    """Run the comparisons concurrently, since Spark query planning dominates the runtime on small inputs."""

    def check_job(job):
        assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED_SQL[job])

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(check_job, job) for job in jobs}


def selected_jobs(request):
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return dict.fromkeys(test.callspec.params["job"] for test in tests)


@pytest.fixture(scope="module", params=["sample", "dirty", "empty"])
def outcomes(request, spark, dirty_folder, tmp_path_factory):
    data_dirs = {"sample": sample_folder("sf0.01"), "dirty": dirty_folder}
    data_dir = data_dirs.get(request.param) or write_data_folder(
        tmp_path_factory.mktemp("empty")
    )
    return submit_comparisons(spark, data_dir, selected_jobs(request))


@pytest.fixture(scope="module")
def outcomes_when_large(request, spark, tmp_path_factory):
    data_dir = write_dirty_folder(tmp_path_factory.mktemp("large"), seed=11)
    with treated_as_large(), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return submit_comparisons(spark, data_dir, selected_jobs(request))


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_sql(outcomes, job):
    outcomes[job].result()


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_with_salting_and_slicing(outcomes_when_large, job):
    outcomes_when_large[job].result()
