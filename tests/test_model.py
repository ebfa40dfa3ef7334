"""Test the business rules against hand-computed expected results."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal
from tests.samples import LOADED_AT, create_df, make_plan_row, make_sales_row
from tillhouse.model import plan, star
from tillhouse.model.lines import classify_lines, enrich_raw_lines, cast_lines


def short_hash(text):
    return hashlib.md5(text.encode()).hexdigest()[:16]


def collect_in_source_order(df):
    return df.orderBy("source_row_number").collect()


def test_service_category_takes_precedence_over_modifier_type(spark):
    expected = {
        ("- тёплая", "стафф"): ("staff", True),
        ("\t- лёд", "Напитки"): ("modifier", True),
        ("Сыр", " допы "): ("modifier", True),
        ("– соус", "Супы"): ("dish", False),
        ("Сбор", "Надбавка за обслуживание"): ("service_charge", False),
        ("Торт", "акции/подарки"): ("promotion", False),
        ("Проба", "МАРКЕТИНГ"): ("marketing", False),
        (None, None): ("dish", False),
    }
    rows = [
        make_sales_row(row_number, dish_name=name, category_name=category)
        for row_number, (name, category) in enumerate(expected)
    ]
    lines = collect_in_source_order(enrich_raw_lines(create_df(spark, rows)))
    assert [(line.line_item_type, line.is_modifier) for line in lines] == list(
        expected.values()
    )


def test_category_mapping_is_configurable(spark):
    lines_df = cast_lines(
        create_df(
            spark,
            [
                make_sales_row(1, category_name="Chef's table"),
                make_sales_row(2),
                make_sales_row(3, category_name="СТАФФ"),
            ],
        )
    )
    classified = collect_in_source_order(
        classify_lines(lines_df, {"CHEF'S TABLE": "tasting"}, ["СУПЫ"])
    )
    assert [line.line_item_type for line in classified] == [
        "tasting",
        "modifier",
        "dish",
    ]


def test_keys_hash_typed_values_and_skip_nulls(spark):
    rows = [
        make_sales_row(
            1, receipt_number=" 007", opened_at="2026-02-01T12:00:00.250000"
        ),
        make_sales_row(2, receipt_number=None, opened_at=None, dish_name=None),
        make_sales_row(3, category_name=" "),
    ]
    subsecond_line, null_line, uncategorised_line = collect_in_source_order(
        enrich_raw_lines(create_df(spark, rows))
    )
    assert subsecond_line.receipt_nk == "rnk_" + short_hash(
        "2026|7|2026-02-01 12:00:00.25"
    )
    assert subsecond_line.receipt_line_id == "rl_" + short_hash(
        "r1/факт 02 2026|1|7|Суп"
    )
    assert subsecond_line.dish_id == "dish_" + short_hash(
        "Суп|cat_" + short_hash("Супы")
    )
    assert null_line.receipt_nk == "rnk_" + short_hash("2026|")
    assert (null_line.receipt_line_id, null_line.dish_id) == (
        "rl_" + short_hash("r1/факт 02 2026|2|"),
        None,
    )
    assert (uncategorised_line.dish_id, uncategorised_line.category_id) == (
        "dish_" + short_hash("Суп"),
        None,
    )


def test_receipt_uses_max_guest_count_latest_date_and_min_order_type_id(spark):
    rows = [
        make_sales_row(1),
        make_sales_row(2, order_type_name="Бар", accounting_date="2026-02-02"),
        make_sales_row(3, order_type_name=""),
    ]
    [receipt] = star.build_receipt_fact(create_df(spark, rows)).collect()
    assert (receipt.guest_qty, receipt.total_net_amount, receipt.line_count) == (
        2,
        300,
        3,
    )
    assert receipt.accounting_date == date(2026, 2, 2)
    assert receipt.order_type_id == "ot_" + min(short_hash("В зале"), short_hash("Бар"))


def test_keeps_latest_valid_plan_row_and_reports_unused_rows(spark):
    rows = [
        make_plan_row(3, "2026-02-01", "1"),
        make_plan_row(4, "2026-02-01", "2", pickup="1,5"),
        make_plan_row(5, "2026-02-01", "3", loaded_at=LOADED_AT - timedelta(hours=1)),
        make_plan_row(6, "2026-02-01", "4", delivery="нет"),
        make_plan_row(7, "Итого", "10"),
    ]
    raw_plan_df = create_df(spark, rows, "raw_daily_plan")
    channels = plan.plan_by_channel(raw_plan_df).collect()
    assert len(channels) == 6 and {row.planned_total_amount for row in channels} == {2}
    assert [row[2:4] for row in channels if row.planned_amount is not None] == [
        ("pickup", Decimal("1.5"))
    ]
    reasons = {
        row.source_row_number: row.reason
        for row in plan.get_unused_rows(raw_plan_df).collect()
    }
    assert reasons == {3: "superseded", 5: "superseded", 6: "malformed"}
