"""Every job that has reference SQL must match it (DuckDB over the same Parquet tables)."""

import pytest

from oracle import compare
from sluice.plans import ads, ops, remote, standings

CASES = [(mod, name) for mod, names in [
    (ads, ["ad_events_quarantine", "ad_events", "campaign_spend_daily", "ads_served_total", "ingest_backlog",
           "broker_latency", "end_to_end_latency", "ingest_channel_status", "ingest_stats", "landing_count_as_of",
           "ad_message_dedup", "cost_per_click_daily", "unmapped_ad_activity", "late_events_daily",
           "ingest_rate_per_minute", "top_campaigns_daily", "channel_click_rate_weekly"]),
    (ops, ["log_tail", "log_error_counts_hourly", "employees_below", "employees_by_title", "task_failures_recent",
           "latest_files", "stage_size_by_folder", "upcoming_runs", "recent_runs", "task_run_summary_daily"]),
    (standings, ["standings_flatten", "standings_fetch_failures", "standings_on_date", "standings_for_date", "standings_month_change",
                 "standings_slices", "division_leaders_daily"]),
    (remote, ["remote_customers", "remote_customers_latest", "remote_reply_errors", "customer_remote_diff"]),
] for name in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_root, folder, mod, name):
    base = f"{data_root}/{folder}"
    problems = compare(getattr(mod, name)(spark, base), base, getattr(mod, name.upper() + "_SQL"))
    assert not problems, problems
