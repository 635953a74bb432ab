"""Each query against its plain-SQL statement, run in DuckDB over the same tables."""

import pytest

from shoplake.plans import events as ev
from shoplake.plans import purchases as pu

from conftest import check_against_sql

CASES = {
    "event_type_summary": (ev.agg_grouped, ev.EVENT_TYPE_SUMMARY_SQL),
    "monthly_reach": (ev.agg_distinct, ev.MONTHLY_REACH_SQL),
    "account_event_pivot": (ev.agg_pivot, ev.ACCOUNT_EVENT_PIVOT_SQL),
    "event_neighbors": (ev.window_offset, ev.EVENT_NEIGHBORS_SQL),
    "device_sessions": (ev.sessionize_events, ev.SESSIONS_SQL),
    "daily_funnel": (ev.conversion_funnel, ev.FUNNEL_SQL),
    "active_accounts": (ev.daily_active_accounts, ev.ACTIVE_ACCOUNTS_SQL),
    "segment_reach": (ev.enrich_events_with_accounts, ev.SEGMENT_REACH_SQL),
    "touches_before_purchase": (ev.join_interval, ev.TOUCHES_BEFORE_PURCHASE_SQL),
    "last_touch": (ev.last_touch_attribution, ev.LAST_TOUCH_SQL),
    "reconcile_purchase_events": (ev.event_purchase_reconciliation, ev.RECONCILIATION_SQL),
    "late_arrivals": (ev.late_arrival_report, ev.LATE_ARRIVALS_SQL),
    "purchase_events_between": (ev.scan_parquet, ev.PURCHASE_EVENTS_JANUARY_SQL),
    "agent_clients": (ev.udf_scalar, ev.AGENT_CLIENTS_SQL),
    "totals_by_currency": (pu.agg_statistics, pu.TOTALS_BY_CURRENCY_SQL),
    "channel_country_cube": (pu.agg_subtotals, pu.CHANNEL_COUNTRY_CUBE_SQL),
    "purchase_ranks": (pu.window_rank, pu.PURCHASE_RANKS_SQL),
    "running_totals": (pu.window_frames, pu.RUNNING_TOTALS_SQL),
    "top_purchases": (pu.topk_global, pu.TOP_USD_SQL),
    "top_products_per_category": (pu.topk_per_group, pu.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "usd_conversion": (pu.join_asof, pu.USD_CONVERSION_SQL),
    "currency_month_grid": (pu.join_cross, pu.CURRENCY_MONTH_GRID_SQL),
    "purchase_line_pairs": (pu.join_outer, pu.PURCHASE_LINE_PAIRS_SQL),
    "chargeback_flags": (pu.join_semi_anti, pu.CHARGEBACK_FLAGS_SQL),
    "buyer_union": (pu.set_union, pu.BUYER_UNION_SQL),
    "buyer_intersection": (pu.set_intersect, pu.BUYER_INTERSECTION_SQL),
    "buyer_difference": (pu.set_except, pu.BUYER_DIFFERENCE_SQL),
    "above_account_average": (pu.filter_subquery, pu.ABOVE_AVERAGE_SQL),
    "purchase_calendar": (pu.fn_date, pu.PURCHASE_CALENDAR_SQL),
    "line_measures": (pu.fn_math, pu.LINE_MEASURES_SQL),
    "line_amounts": (pu.project_derive, pu.LINE_AMOUNTS_SQL),
    "weighted_discounts": (pu.udf_aggregate, pu.WEIGHTED_DISCOUNT_SQL),
    "total_mismatches": (pu.purchase_total_reconciliation, pu.TOTAL_MISMATCH_SQL),
    "daily_usd_revenue": (pu.revenue_usd_daily, pu.DAILY_USD_REVENUE_SQL),
    "account_value": (pu.account_lifetime_value, pu.ACCOUNT_VALUE_SQL),
    "rfm": (pu.rfm_scores, pu.RFM_SQL),
    "chargeback_rates": (pu.chargeback_rate_by_channel, pu.CHARGEBACK_RATES_SQL),
    "cohort_retention": (pu.cohort_retention, pu.COHORT_RETENTION_SQL),
    "basket_pairs": (pu.basket_pairs, pu.BASKET_PAIRS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale, request):
    from conftest import sf_dir
    base = sf_dir(scale)
    query, sql = CASES[name]
    check_against_sql(query(spark, base), base, sql, rel=1e-9, abs_tol=1e-6)
