"""Re-exports every job in the library. Each job takes a SparkSession and the directory of landed tables."""

from roadledger.plans.analysis.causes import (
    contributing_factor_ranking,
    factor_vehicle_type_association,
)
from roadledger.plans.analysis.places import (
    crash_density_grid,
    dangerous_intersections,
    double_reported_crashes,
    hotspot_regions,
)
from roadledger.plans.analysis.trends import (
    casualties_by_borough_month,
    crashes_by_weekday_and_day_part,
    monthly_crash_trend,
    unusual_crash_days,
)
from roadledger.plans.analysis.vehicles import (
    repeat_vehicle_history,
    shared_vehicle_networks,
    vehicle_type_pairs,
    vehicle_type_spelling_map,
)
from roadledger.plans.cleaning.audits import (
    crash_amendment_history,
    crash_duplicate_log,
    crash_duplicates_extract,
    page_duplicate_counts,
    raw_crash_csv_export,
)
from roadledger.plans.cleaning.clean import (
    bad_coordinate_quarantine,
    clean_crashes_for_analysis,
    coordinate_usability_summary,
    monthly_crash_counts,
)
from roadledger.plans.cleaning.from_feed import clean_feed_with_open_schema
from roadledger.plans.cleaning.recovery import recover_crash_dates
from roadledger.plans.etl.from_feed import (
    collision_etl_from_feed,
    download_to_wide_table,
)
from roadledger.plans.etl.imports import import_collision_export
from roadledger.plans.etl.refresh import (
    incremental_wide_refresh,
    upsert_feed_into_crashes,
)
from roadledger.plans.etl.transforms import (
    transform_crashes,
    transform_persons,
    transform_vehicles,
    vehicle_duplicate_audit,
)
from roadledger.plans.etl.wide import (
    crash_vehicle_table,
    find_collision_in_export,
    wide_collision_table,
)
from roadledger.plans.feeds.checks import (
    feed_completeness_check,
    feed_schema_drift,
    rejected_feed_responses,
)
from roadledger.plans.feeds.download import live_feed_download, paged_feed_scan
from roadledger.plans.feeds.ingest import (
    incoming_crash_membership,
    ingest_all_feeds,
    ingest_crash_feed,
    land_feed_records,
)
from roadledger.plans.feeds.snapshot import feed_window_snapshot
from roadledger.plans.geocoding.history import (
    borough_from_nearest_crash,
    coordinates_from_intersection_history,
    geocoder_plausibility_check,
)
from roadledger.plans.geocoding.service import (
    fill_missing_coordinates,
    geocoder_retry_outcomes,
    geocoding_backlog_schedule,
    geocoding_requests,
    hosted_model_geocoding,
    parse_geocoder_replies,
)
from roadledger.plans.models.addresses import learned_address_geocoder
from roadledger.plans.models.forecast import monthly_crash_forecast
from roadledger.plans.models.injuries import injury_risk_model
from roadledger.plans.models.zones import crash_zone_centres
from roadledger.plans.publishing.extracts import (
    person_table_with_pedestrians,
    stratified_crash_sample,
)
from roadledger.plans.publishing.tables import (
    load_collision_database,
    movie_table_load,
    movies_newest_first,
    newest_movies,
)
from roadledger.plans.publishing.viewer import (
    browse_crashes_page,
    crash_documents,
    table_previews,
)
from roadledger.plans.quality.consistency import (
    casualty_count_check,
    child_time_mismatches,
    location_redundancy_check,
    vehicle_type_reconciliation,
)
from roadledger.plans.quality.joins import (
    etl_row_reconciliation,
    join_cardinality_violations,
    unmatched_children,
)
from roadledger.plans.quality.profiles import (
    approx_distinct_profile,
    approx_hot_join_keys,
    approx_known_crash_filter,
    collision_export_profile,
    column_profile,
    csv_type_inference,
    key_uniqueness_report,
    type_conformance_report,
)
from roadledger.streaming.corrections import (
    stream_coordinate_routing,
    stream_crash_upsert,
    stream_monthly_counts,
)
from roadledger.streaming.duplicates import stream_duplicate_audit, stream_vehicle_dedup
from roadledger.streaming.ingest import stream_feed_ingest
from roadledger.streaming.linking import stream_party_linking

__all__ = [
    "approx_distinct_profile",
    "approx_hot_join_keys",
    "approx_known_crash_filter",
    "bad_coordinate_quarantine",
    "borough_from_nearest_crash",
    "browse_crashes_page",
    "casualties_by_borough_month",
    "casualty_count_check",
    "child_time_mismatches",
    "clean_crashes_for_analysis",
    "clean_feed_with_open_schema",
    "collision_etl_from_feed",
    "collision_export_profile",
    "column_profile",
    "contributing_factor_ranking",
    "coordinate_usability_summary",
    "coordinates_from_intersection_history",
    "crash_amendment_history",
    "crash_density_grid",
    "crash_documents",
    "crash_duplicate_log",
    "crash_duplicates_extract",
    "crash_vehicle_table",
    "crash_zone_centres",
    "crashes_by_weekday_and_day_part",
    "csv_type_inference",
    "dangerous_intersections",
    "double_reported_crashes",
    "download_to_wide_table",
    "etl_row_reconciliation",
    "factor_vehicle_type_association",
    "feed_completeness_check",
    "feed_schema_drift",
    "feed_window_snapshot",
    "fill_missing_coordinates",
    "find_collision_in_export",
    "geocoder_plausibility_check",
    "geocoder_retry_outcomes",
    "geocoding_backlog_schedule",
    "geocoding_requests",
    "hosted_model_geocoding",
    "hotspot_regions",
    "import_collision_export",
    "incoming_crash_membership",
    "incremental_wide_refresh",
    "ingest_all_feeds",
    "ingest_crash_feed",
    "injury_risk_model",
    "join_cardinality_violations",
    "key_uniqueness_report",
    "land_feed_records",
    "learned_address_geocoder",
    "live_feed_download",
    "load_collision_database",
    "location_redundancy_check",
    "monthly_crash_counts",
    "monthly_crash_forecast",
    "monthly_crash_trend",
    "movie_table_load",
    "movies_newest_first",
    "newest_movies",
    "page_duplicate_counts",
    "paged_feed_scan",
    "parse_geocoder_replies",
    "person_table_with_pedestrians",
    "raw_crash_csv_export",
    "recover_crash_dates",
    "rejected_feed_responses",
    "repeat_vehicle_history",
    "shared_vehicle_networks",
    "stratified_crash_sample",
    "stream_coordinate_routing",
    "stream_crash_upsert",
    "stream_duplicate_audit",
    "stream_feed_ingest",
    "stream_monthly_counts",
    "stream_party_linking",
    "stream_vehicle_dedup",
    "table_previews",
    "transform_crashes",
    "transform_persons",
    "transform_vehicles",
    "type_conformance_report",
    "unmatched_children",
    "unusual_crash_days",
    "upsert_feed_into_crashes",
    "vehicle_duplicate_audit",
    "vehicle_type_pairs",
    "vehicle_type_reconciliation",
    "vehicle_type_spelling_map",
    "wide_collision_table",
]
