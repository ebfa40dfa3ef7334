"""Tests that sales history matches a point-in-time rebuild of the mart for each day."""

from datetime import date, timedelta
from tests.samples import LOADED_AT, make_edge_case_tables, make_sales_row, write_source
from tillhouse.reports.history import daily_sales_history


def test_zero_amount_version_is_excluded_while_paid_version_on_another_date_is_active(
    spark, tmp_path
):
    day1, day2, day3 = (LOADED_AT + timedelta(days) for days in range(3))
    zero_row = make_sales_row(
        2, accounting_date="2026-01-31", net_amount="0", dish_qty="0"
    )
    paid_row = make_sales_row(3, loaded_at=day2)
    withdrawal = make_sales_row(3, loaded_at=day3)
    source = write_source(
        tmp_path,
        raw_receipt_lines=[zero_row, paid_row],
        withdrawn_receipt_lines=[withdrawal],
    )
    assert sorted(daily_sales_history(spark, source).collect()) == [
        (date(2026, 1, 31), day1.date(), day2.date(), 1, 0, 1, 0),
        (date(2026, 1, 31), day2.date(), day3.date(), 2, None, None, 0),
        (date(2026, 1, 31), day3.date(), None, 3, 0, 1, 0),
        (date(2026, 2, 1), day2.date(), day3.date(), 1, 100, 1, 100),
        (date(2026, 2, 1), day3.date(), None, 2, None, None, -100),
    ]
