"""Each pipeline against its reference SQL, run by DuckDB over the same extract."""

import pytest

from ledgerline.plans import bonus, couriers, history, jobs, loyalty, order_audit, platform_result, reference_sql, settlement, snowflake, staging
from ledgerline.streaming import pipelines as streams
from tests.compare import assert_same, data_dir

PIPELINES = {
    "bonus_account_statement": bonus.bonus_account_statement_query,
    "order_amount_audit": order_audit.order_amount_audit_query,
    "resent_transactions": order_audit.resent_transactions_query,
    "loyalty_rank_review": loyalty.loyalty_rank_review_query,
    "platform_result_job": platform_result.platform_result_job_query,
    "stg_couriers": couriers.stg_couriers_query,
    "stg_deliveries": couriers.stg_deliveries_query,
    "dds_couriers": couriers.dds_couriers_query,
    "couriers_rates": couriers.couriers_rates_query,
    "rating_gaps": couriers.rating_gaps_query,
    "orders_couriers": couriers.orders_couriers_query,
    "dm_courier_ledger": couriers.dm_courier_ledger_query,
    "courier_ledger_literal": couriers.courier_ledger_literal_query,
    "distinct_delivery_payloads": couriers.distinct_delivery_payloads_query,
    "delivery_corrections": couriers.delivery_corrections_query,
    "delivery_window": couriers.delivery_window_query,
    "courier_page": couriers.courier_page_query,
    "dm_users": snowflake.dm_users_query,
    "dm_restaurants": snowflake.dm_restaurants_query,
    "dm_products": snowflake.dm_products_query,
    "dm_timestamps": snowflake.dm_timestamps_query,
    "dm_orders": snowflake.dm_orders_query,
    "fct_product_sales": snowflake.fct_product_sales_query,
    "pending_orders": snowflake.pending_orders_query,
    "pending_sales_events": snowflake.pending_sales_events_query,
    "order_totals": snowflake.order_totals_query,
    "dm_settlement_report": settlement.dm_settlement_report_query,
    "settlement_distinct_orders": settlement.settlement_distinct_orders_query,
    "settlement_monthly": settlement.settlement_monthly_query,
    "settlement_range_violations": settlement.settlement_range_violations_query,
    "stg_restaurants": staging.stg_restaurants_query,
    "stg_users": staging.stg_users_query,
    "stg_orders": staging.stg_orders_query,
    "stg_ranks": staging.stg_ranks_query,
    "stg_bonus_users": staging.stg_bonus_users_query,
    "stg_bonus_events": staging.stg_bonus_events_query,
    "bonus_snapshot": staging.bonus_snapshot_query,
    "load_high_water_marks": staging.load_high_water_marks_query,
    "next_document_batch": staging.next_document_batch_query,
    "courier_ledger_job": jobs.courier_ledger_job_query,
    "settlement_job": jobs.settlement_job_query,
    "restaurant_history": history.restaurant_history_query,
    "user_history": history.user_history_query,
    "stream_order_staging": streams.stream_order_staging_query,
    "stream_orders_detail": streams.stream_orders_detail_query,
    "stream_product_sales": streams.stream_product_sales_query,
    "stream_settlement": streams.stream_settlement_query,
    "stream_courier_ledger": streams.stream_courier_ledger_query,
}


def test_every_reference_has_a_pipeline():
    assert set(reference_sql.available()) <= set(PIPELINES)


@pytest.mark.parametrize("name", sorted(PIPELINES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, name, scale):
    if name not in reference_sql.available():
        pytest.skip("no reference SQL")
    source = data_dir(scale) if scale != "odd" else data_dir("odd")
    assert_same(PIPELINES[name](spark, source), reference_sql.load(name), source)
