"""Job registry for the CLI. Each job takes a SparkSession and a source directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.learning import (
    categories,
    forecasts,
    seasonality,
    segments,
    service_time,
    unusual,
)
from tillhouse.plans import build, corrections, dictionary, ingest, layers, publish
from tillhouse.quality import (
    checks,
    deliveries,
    dish_names,
    hand_over,
    plan_sheet,
    receipts,
)
from tillhouse.reports import (
    baskets,
    history,
    menu,
    plan_fact,
    prices,
    sales,
    service,
    sketches,
    trends,
)
from tillhouse.streaming import facts, monitors, trading
from tillhouse.streaming import ingest as streaming_ingest

_JOBS = (
    build.warehouse_full_refresh,
    build.build_staging,
    build.build_star_schema,
    build.build_daily_plan_fact,
    build.resume_warehouse_build,
    build.check_constraints,
    corrections.merge_resent_lines,
    corrections.refresh_changed_receipts,
    corrections.restate_daily_plan_fact,
    corrections.upsert_dimensions,
    corrections.backfill_month,
    corrections.correct_warehouse,
    dictionary.register_warehouse_tables,
    ingest.prepare_sales_landing,
    ingest.prepare_plan_landing,
    ingest.load_raw_sales,
    ingest.load_raw_plan,
    ingest.check_workbooks,
    ingest.check_landing_files,
    layers.type_sales_lines,
    layers.classify_sales_lines,
    layers.key_sales_lines,
    layers.receipt_version_flags,
    layers.dim_order_type,
    layers.dim_category,
    layers.dim_dish,
    layers.dim_modifier,
    layers.fact_receipt_line,
    layers.fact_receipt,
    layers.fact_daily_plan_channel,
    layers.dq_multi_date_lines,
    layers.dq_modifier_lines,
    layers.daily_plan_fact,
    publish.publish_daily_plan_fact,
    publish.serving_latest_per_date,
    checks.run_quality_checks,
    checks.quality_checks_by_sheet,
    deliveries.quarantine_malformed_values,
    deliveries.reconcile_layers,
    deliveries.late_arrival_profile,
    deliveries.repeated_line_content,
    deliveries.raw_column_profile,
    deliveries.resent_cell_changes,
    dish_names.dish_name_clusters,
    hand_over.extract_then_load_raw,
    plan_sheet.plan_revision_history,
    plan_sheet.plan_totals_check,
    receipts.receipt_number_reuse,
    receipts.receipt_number_gaps,
    receipts.receipt_header_conflicts,
    receipts.match_reversals,
    baskets.dish_pair_affinity,
    baskets.frequent_dish_sets,
    history.daily_sales_history,
    menu.top_dishes_per_category,
    menu.menu_abc_classes,
    menu.modifier_attachment,
    plan_fact.channel_plan_fact,
    plan_fact.restaurant_plan_fact,
    plan_fact.month_to_date_plan_fact,
    plan_fact.average_check_vs_plan,
    plan_fact.actuals_in_plan_layout,
    plan_fact.unmapped_order_types,
    prices.price_volume_bridge,
    prices.derived_dish_price,
    prices.dish_price_periods,
    prices.implied_discounts,
    sales.line_type_summary,
    sales.daily_sales_in_period,
    sales.sales_cube,
    service.hourly_load_profile,
    service.peak_open_receipts,
    service.service_time_percentiles,
    sketches.approx_receipt_counts,
    sketches.approx_check_quantiles,
    sketches.approx_frequent_items,
    trends.daily_sales_anomalies,
    trends.year_over_year_sales,
    trends.rolling_restaurant_sales,
    facts.stream_daily_plan_fact,
    facts.stream_receipt_upserts,
    streaming_ingest.stream_landing_ingest,
    monitors.stream_quality_checks,
    monitors.stream_multi_date_alerts,
    trading.stream_hourly_sales,
    trading.stream_trading_sessions,
    categories.predict_dish_category,
    forecasts.forecast_restaurant_sales,
    forecasts.forecast_dish_demand,
    seasonality.seasonally_adjusted_receipts,
    segments.segment_receipts,
    service_time.predict_service_time,
    unusual.score_unusual_receipts,
)
JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
