"""Compute receipt anomaly scores to surface outliers that rule-based checks miss.

Each receipt has a few coarse categorical features, mostly feature crosses: a reversal, a discount or a staff meal
is normal on its own, but not all three together, or at night. The model is the frequency of each feature value
within each order type, and a receipt's score is its surprisal in bits, summed over features
(a histogram-based outlier score; Goldstein and Dengel, 2012). This makes every score explainable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import minutes_open
from tillhouse.functions.measures import safe_divide, total, sum_where
from tillhouse.model.inputs import read_fact_lines
from tillhouse.operators.layout import allow_skew_split
from tillhouse.reports.prices import DISH_DAY, get_priced_lines, daily_modal_prices
from tillhouse.storage.scratch import materialize

# Pseudo-count that smooths each order type towards the chain-wide distribution, which dominates for rare types.
_PRIOR_RECEIPTS = 50
LINE_COLUMNS = (
    "opened_at",
    "closed_at",
    "order_type_name",
    "line_item_type",
    "dish_id",
    "dish_qty",
    "guest_qty",
    "net_amount",
)


def _log_bucket_sql(expr: str) -> str:
    """Return SQL for a log2 bucket label such as '32-64'. Buckets double in width, so a few cover any range."""
    lower_bound = f"CAST(pow(2, floor(log2({expr}))) AS decimal(38,0))"
    return f"""CASE WHEN {expr} IS NULL THEN 'unknown' WHEN {expr} < 0 THEN 'negative' WHEN {expr} < 1 THEN '0-1'
                    ELSE concat({lower_bound}, '-', 2 * {lower_bound}) END"""


_LINE_MIX_SQL = """coalesce(nullif(concat_ws(' + ',
              if(reversed_lines > 0, 'reversal', NULL), if(discount_share > 0.01, 'discount', NULL),
              if(staff_lines > 0, 'staff', NULL), if(giveaway_lines > 0, 'giveaway', NULL)), ''), 'plain sale')"""
_DAYPART_SQL = "coalesce(element_at(array('night', 'morning', 'day', 'evening'), int(hour(opened_at) / 6) + 1), 'no time')"
ANOMALY_FEATURES = {
    "mix and time": f"concat({_LINE_MIX_SQL}, ', ', {_DAYPART_SQL})",
    "reversed percent": _log_bucket_sql("100 * coalesce(reversed_share, 0)"),
    "discount percent": _log_bucket_sql("100 * coalesce(discount_share, 0)"),
    "minutes open": _log_bucket_sql("minutes"),
    "amount and guests": f"concat({_log_bucket_sql('total_net_amount')}, ' for ', {_log_bucket_sql('guest_qty')})",
}


def _compute_line_discounts(lines: DataFrame) -> DataFrame:
    """Return the discount on each line sold below its daily modal price. Only the required columns enter the join."""
    prices = allow_skew_split(daily_modal_prices(get_priced_lines(lines)))
    # Lines without a dish have no price to look up; filtering them out avoids skew on a null join key.
    return (
        lines.filter("dish_id IS NOT NULL AND dish_qty > 0 AND net_amount >= 0")
        .join(prices, list(DISH_DAY))
        .selectExpr("receipt_id", "usual_price * dish_qty - net_amount AS shortfall")
        .filter("shortfall > 0")
    )


def build_receipt_features(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one row of feature inputs per receipt. Discounts are relative to the daily modal price."""
    amount = F.col("net_amount")
    line_type = F.col("line_item_type")
    sales_amount = sum_where(amount > 0, amount)
    discount = F.sum(F.coalesce("shortfall", F.lit(0)))
    return (
        lines.unionByName(_compute_line_discounts(lines), allowMissingColumns=True)
        .groupBy("receipt_id")
        .agg(
            F.max("accounting_date").alias("accounting_date"),
            F.upper(F.max("order_type_name")).alias("order_type"),
            F.min("opened_at").alias("opened_at"),
            F.max("closed_at").alias("closed_at"),
            F.max("guest_qty").alias("guest_qty"),
            total(amount).alias("total_net_amount"),
            F.count_if(amount < 0).alias("reversed_lines"),
            F.count_if(line_type == "staff").alias("staff_lines"),
            F.count_if(line_type.isin("promotion", "marketing")).alias(
                "giveaway_lines"
            ),
            safe_divide(sum_where(amount < 0, -amount), sales_amount).alias(
                "reversed_share"
            ),
            safe_divide(discount, sales_amount + discount).alias("discount_share"),
        )
        .withColumn("minutes", minutes_open())
    )


def score_receipts(receipts: DataFrame) -> DataFrame:
    """Add the anomaly ``score`` (higher for rarer receipts) and ``main_reason``, its top contributing feature."""
    stack_args = ", ".join(
        f"'{feature}', {sql}" for feature, sql in ANOMALY_FEATURES.items()
    )
    features = receipts.selectExpr(
        "receipt_id",
        "order_type",
        f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (trait, value)",
    )
    value_counts = features.groupBy("order_type", "trait", "value").count()
    type_totals = value_counts.groupBy("order_type", "trait").agg(
        F.sum("count").alias("type_receipts")
    )
    chain_share = safe_divide(F.sum("count"), F.lit(receipts.count()))
    chain_priors = value_counts.groupBy("trait", "value").agg(
        chain_share.alias("chain_share")
    )
    smoothed_share = f"(count + {_PRIOR_RECEIPTS} * chain_share) / (type_receipts + {_PRIOR_RECEIPTS})"
    surprisals = materialize(
        value_counts.join(type_totals, ["order_type", "trait"])
        .join(chain_priors, ["trait", "value"])
        .selectExpr(
            "order_type",
            "trait",
            "value",
            f"CAST(-log2({smoothed_share}) AS decimal(8,4)) AS bits",
        )
    )
    scores = (
        features.join(surprisals, ["order_type", "trait", "value"], "left")
        .groupBy("receipt_id")
        .agg(
            F.sum("bits").cast("double").alias("score"),
            F.expr(
                "max(struct(bits, concat(trait, ': ', value) AS reason)).reason AS main_reason"
            ),
        )
    )
    return receipts.join(scores, "receipt_id")


def score_unusual_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every receipt for anomalous combinations of reversals, discounts, staff lines, amounts and times."""
    lines = read_fact_lines(spark, source_dir, *LINE_COLUMNS).select(
        "receipt_id", "accounting_date", *LINE_COLUMNS
    )
    return score_receipts(materialize(build_receipt_features(lines)))
