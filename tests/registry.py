"""Jobs with reference SQL, as (name, job, sql) triples for the comparison tests."""

from propledger.plans import activity_jobs as aj
from propledger.plans import build_jobs as bj
from propledger.plans import ingest_jobs as ij
from propledger.plans import model_jobs as mj
from propledger.plans import report_jobs as rj
from propledger.streaming import stream_jobs as sj


def _pairs(module, names):
    return [(n, getattr(module, n), getattr(module, n.upper() + "_SQL")) for n in names]


MODELS = _pairs(mj, [
    "stg_agents", "stg_contacts", "stg_hdb_rental", "stg_hdb_resale", "stg_private_rental",
    "stg_private_sale", "dedup_keep_first", "dedup_keep_latest", "agents_latest", "dim_agents",
    "dim_agents_latest_contact", "dim_agencies", "dim_towns", "dim_districts",
    "fact_transactions", "mart_transactions", "mart_latest_contact", "mart_unique_districts",
    "mart_both_options", "sentinel_join", "union_by_name", "union_distinct"])

BUILDS = _pairs(bj, ["model_build", "publish_layers", "fact_incremental_merge", "first_load",
                     "model_tests", "erase_agents"])

INGEST = _pairs(ij, [
    "raw_scan_job", "lookup_load", "page_flatten", "page_rejects", "tag_and_route",
    "first_match", "crawl_frontier", "resume_keys", "request_plan", "cursor_batches",
    "next_cursor", "page_coverage", "transaction_ingest", "contact_ingest", "directory_snapshot",
    "audit_stamp", "write_modes", "record_fields", "failed_fetches", "recrawl_order", "crawl_backfill"])

REPORTS = _pairs(rj, [
    "agent_transaction_counts", "agency_transaction_counts", "region_month_counts",
    "town_month_counts", "district_month_counts", "top_agents_per_town", "agency_market_share",
    "agent_activity_span", "agents_without_transactions", "orphan_transactions",
    "out_of_validity_transactions", "cobroke_transactions", "cobroke_components",
    "load_corrections", "feed_load_summary", "unmapped_places", "district_location_fanout",
    "agency_name_variants", "agent_record_history", "contact_coverage",
    "shared_contact_numbers", "client_mix_by_agent", "transaction_type_mix",
    "agent_monthly_rank", "agent_rolling_activity", "expiring_registrations",
    "feed_quality_report", "registration_number_check", "type_check", "approx_top_agents",
    "agency_moves", "reporting_lag", "agency_flows"])

ACTIVITY = _pairs(aj, ["agent_versions", "agency_at_deal", "activity_cube", "agent_cohorts",
                       "agent_profiles"])

STREAMS = [("stream_feed_counts", sj.stream_feed_counts, sj.STREAM_FEED_COUNTS_SQL),
           ("stream_dedup_transactions", sj.stream_dedup_transactions,
            mj.FACT_TRANSACTIONS_SQL)]

ALL = MODELS + BUILDS + INGEST + REPORTS + ACTIVITY + STREAMS
