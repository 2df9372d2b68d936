"""Test that each built-in query returns the same rows as its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from spanledger.queries import (
    ingest,
    ingest_sql,
    lookups,
    lookups_sql,
    maintenance,
    maintenance_sql,
    merging,
    merging_sql,
    reports,
    reports_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
)

REFERENCE_SQL = {
    ingest.trips_to_events: ingest_sql.TRIPS_TO_EVENTS,
    ingest.prepare_event_archive: ingest_sql.PREPARE_EVENT_ARCHIVE,
    ingest.drop_malformed: ingest_sql.DROP_MALFORMED,
    ingest.conform_types: ingest_sql.CONFORM_TYPES,
    ingest.parse_timestamps: ingest_sql.PARSE_TIMESTAMPS,
    ingest.scale_out_keys: ingest_sql.SCALE_OUT_KEYS,
    ingest.notification_paths: ingest_sql.NOTIFICATION_PATHS,
    ingest.reconcile_landed_files: ingest_sql.RECONCILE_LANDED_FILES,
    ingest.schema_drift_report: ingest_sql.SCHEMA_DRIFT_REPORT,
    staging.stage_append: staging_sql.STAGE_APPEND,
    staging.stage_clear: staging_sql.STAGE_CLEAR,
    staging.filter_unprocessed: staging_sql.FILTER_UNPROCESSED,
    staging.first_event_per_key: staging_sql.FIRST_EVENT_PER_KEY,
    staging.dedupe_key_time: staging_sql.DEDUPE_KEY_TIME,
    staging.next_event: staging_sql.NEXT_EVENT,
    staging.fill_from_next: staging_sql.FILL_FROM_NEXT,
    staging.loaded_events: staging_sql.LOADED_EVENTS,
    staging.mark_processed: staging_sql.MARK_PROCESSED,
    staging.reconcile_staging_history: staging_sql.RECONCILE_STAGING_HISTORY,
    staging.write_clustered: staging_sql.WRITE_CLUSTERED,
    staging.load_quality_report: staging_sql.LOAD_QUALITY_REPORT,
    staging.state_as_known_per_load: staging_sql.STATE_AS_KNOWN_PER_LOAD,
    merging.closing_rows: merging_sql.CLOSING_ROWS,
    merging.close_versions: merging_sql.CLOSE_VERSIONS,
    merging.drop_superseded: merging_sql.DROP_SUPERSEDED,
    merging.union_versions: merging_sql.UNION_VERSIONS,
    merging.merge_change_feed: merging_sql.MERGE_CHANGE_FEED,
    merging.merge_history: merging_sql.MERGE_HISTORY,
    merging.merge_staging_transaction: merging_sql.MERGE_STAGING_TRANSACTION,
    merging.merge_late_events: merging_sql.MERGE_LATE_EVENTS,
    merging.merge_replayed_batch: merging_sql.MERGE_REPLAYED_BATCH,
    merging.upsert_current_state: merging_sql.UPSERT_CURRENT_STATE,
    merging.maintain_clustered_history: merging_sql.MAINTAIN_CLUSTERED_HISTORY,
    merging.back_out_load: merging_sql.BACK_OUT_LOAD,
    merging.reclaim_table_space: merging_sql.RECLAIM_TABLE_SPACE,
    lookups.state_as_of: lookups_sql.STATE_AS_OF,
    lookups.current_state: lookups_sql.CURRENT_STATE,
    lookups.covering_version: lookups_sql.COVERING_VERSION,
    lookups.lookup_status_at_instants: lookups_sql.LOOKUP_STATUS_AT_INSTANTS,
    lookups.versions_in_period: lookups_sql.VERSIONS_IN_PERIOD,
    lookups.daily_snapshots: lookups_sql.DAILY_SNAPSHOTS,
    lookups.snapshot_diff: lookups_sql.SNAPSHOT_DIFF,
    maintenance.audit_history: maintenance_sql.AUDIT_HISTORY,
    maintenance.repair_history: maintenance_sql.REPAIR_HISTORY,
    maintenance.repair_swapped_coordinates: maintenance_sql.REPAIR_SWAPPED_COORDINATES,
    maintenance.compact_history: maintenance_sql.COMPACT_HISTORY,
    reports.fleet_status_timeline: reports_sql.FLEET_STATUS_TIMELINE,
    reports.bike_daily_status_time: reports_sql.BIKE_DAILY_STATUS_TIME,
    reports.idle_bikes: reports_sql.IDLE_BIKES,
    reports.status_transitions: reports_sql.STATUS_TRANSITIONS,
    reports.station_occupancy_hourly: reports_sql.STATION_OCCUPANCY_HOURLY,
    reports.station_empty_periods: reports_sql.STATION_EMPTY_PERIODS,
    reports.station_dwell_times: reports_sql.STATION_DWELL_TIMES,
    reports.rebalancing_moves: reports_sql.REBALANCING_MOVES,
    reports.rides_from_history: reports_sql.RIDES_FROM_HISTORY,
    reports.peak_concurrent_rides: reports_sql.PEAK_CONCURRENT_RIDES,
    reports.top_routes: reports_sql.TOP_ROUTES,
    reports.station_service_areas: reports_sql.STATION_SERVICE_AREAS,
    streams.stream_land_json: streams_sql.STREAM_LAND_JSON,
    streams.stream_history: streams_sql.STREAM_HISTORY,
    streams.stream_records_to_history: streams_sql.STREAM_RECORDS_TO_HISTORY,
    streams.stream_dedupe_events: streams_sql.STREAM_DEDUPE_EVENTS,
    streams.stream_shard_throughput: streams_sql.STREAM_SHARD_THROUGHPUT,
    streams.stream_current_state: streams_sql.STREAM_CURRENT_STATE,
    streams.stream_station_activity: streams_sql.STREAM_STATION_ACTIVITY,
    streams.stream_station_occupancy: streams_sql.STREAM_STATION_OCCUPANCY,
    streams.stream_ride_matching: streams_sql.STREAM_RIDE_MATCHING,
    streams.stream_silent_bikes: streams_sql.STREAM_SILENT_BIKES,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test. Small queries are latency-bound, so run them concurrently."""
    large_scale_session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(name, value)
    sessions = {"data_dir": spark, "odd_dir": large_scale_session}
    folders = {tables: request.getfixturevalue(tables) for tables in sessions}

    def run_query(query, tables):
        result_df = query(sessions[tables], folders[tables])
        return result_df.toArrow(), result_df

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(run_query, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize(
    "tables", ["data_dir", "odd_dir"], ids=["sample", "odd_as_if_huge"]
)
def test_query_matches_reference_sql_without_cross_joins_or_udfs(
    request, results, query, tables
):
    connection = connect_duckdb(request.getfixturevalue(tables))
    arrow_table, result_df = results[request.node].result()
    assert_same_rows(arrow_table, connection, REFERENCE_SQL[query])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", get_physical_plan(result_df)
    )
