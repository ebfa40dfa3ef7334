"""Tests for checks, reports and audits on small inputs with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.samples import LOADED_AT, make_plan_row, make_sales_row, write_source
from tillhouse.jobs import JOBS

BASE_DATE = date(2026, 2, 1)


def day(offset):
    return BASE_DATE + timedelta(offset)


def cells_for_day(offset, **overrides):
    return {
        "accounting_date": str(day(offset)),
        "receipt_number": str(1000 + offset),
        **overrides,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on sales rows given as ``make_sales_row`` overrides and return the selected columns as tuples."""

    def run_job(job_name, lines, columns, plan=(), ordered=False):
        rows = [
            make_sales_row(row_number, **overrides)
            for row_number, overrides in enumerate(lines, 2)
        ]
        result_df = JOBS[job_name](
            spark, write_source(tmp_path, raw_receipt_lines=rows, raw_daily_plan=plan)
        )
        names = columns.split()
        return [
            tuple(row[name] for name in names)
            for row in (result_df if ordered else result_df.orderBy(names)).collect()
        ]

    return run_job


def test_line_type_summary_sorts_by_count_and_detects_zero_version_across_types(run):
    other_day = {"accounting_date": "2026-02-02"}
    offsetting_lines = [
        other_day,
        {
            **other_day,
            "category_name": "Маркетинг",
            "dish_qty": "-1",
            "net_amount": "-100",
        },
    ]
    lines = (
        [{}] * 2
        + [{"category_name": "Стафф"}] * 4
        + [{"category_name": "Допы"}]
        + offsetting_lines
    )
    lines += [{"category_name": "Акции/подарки", "net_amount": "-1"}] * 3
    actual = run(
        "line_type_summary", lines, "line_item_type lines amount", ordered=True
    )
    assert actual == [
        ("staff", 4, 400),
        ("promotion", 3, -3),
        ("dish", 2, 200),
        ("modifier", 1, 100),
    ]


def test_year_over_year_uses_364_day_offset(run):
    lines = [
        cells_for_day(-365),
        cells_for_day(-364, net_amount="40"),
        cells_for_day(-362, net_amount="0"),
        cells_for_day(0),
        cells_for_day(1),
        cells_for_day(2),
    ]
    actual = run(
        "year_over_year_sales",
        lines,
        "accounting_date prior_net_amount amount_ratio receipt_ratio",
    )
    assert actual[3:] == [
        (day(0), 40, 2.5, 1),
        (day(1), None, None, None),
        (day(2), 0, None, 1),
    ]


def test_rolling_windows_span_7_and_28_days_and_count_distinct_receipts(run):
    lines = [
        cells_for_day(0),
        cells_for_day(1, net_amount="10"),
        cells_for_day(28, net_amount="1", receipt_number="1001"),
    ]
    actual = run(
        "rolling_restaurant_sales",
        lines,
        "accounting_date amount_7d amount_28d receipts_28d avg_daily_28d",
    )
    assert len(actual) == 29
    assert [actual[offset][1:] for offset in (6, 7, 27, 28)] == [
        (110, 110, 2, 110 / 7),
        (10, 110, 2, 110 / 8),
        (0, 110, 2, 110 / 28),
        (1, 11, 1, 11 / 28),
    ]


def test_exactly_double_or_half_of_baseline_is_not_anomalous(run):
    history = [
        cells_for_day(7 * week + weekday) for week in range(4) for weekday in range(4)
    ]
    latest = [
        cells_for_day(28 + n, net_amount=amount)
        for n, amount in enumerate(["200", "200.0001", "50", "49.9999", "1"])
    ]
    actual = run(
        "daily_sales_anomalies",
        history + latest,
        "accounting_date usual_amount verdict",
    )
    assert {row[1:] for row in actual[:28]} == {(None, "unknown")}
    assert [row[1:] for row in actual[28:]] == [
        (100, "normal"),
        (100, "high"),
        (100, "normal"),
        (100, "low"),
        (0, "unknown"),
    ]


def test_abc_class_uses_cumulative_share_of_preceding_dishes(run):
    lines = [
        {"dish_name": amount, "net_amount": amount}
        for amount in ("80", "15", "5", "-7")
    ]
    actual = run("menu_abc_classes", lines, "position cumulative_share abc_class")
    assert actual == [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1, "C")]


def test_modifier_attaches_to_nearest_preceding_dish(run):
    ice = {"dish_name": "- лёд", "net_amount": "5"}
    lines = [ice, {}, {"category_name": "Стафф"}, ice, ice, {}, {}, {}]
    actual = run(
        "modifier_attachment",
        lines,
        "modifier_lines modifier_amount parent_lines attach_rate",
    )
    assert actual == [(1, 5, 0, None), (2, 10, 1, 0.25)]


def test_average_price_is_quantity_weighted_and_median_is_unweighted(run):
    lines = [
        {"net_amount": "70", "dish_qty": "7"},
        {"net_amount": "20"},
        {"net_amount": "40"},
        {},
        {"net_amount": "0"},
    ]
    actual = run(
        "derived_dish_price",
        lines,
        "line_count avg_price min_price median_price max_price",
    )
    assert actual == [(4, 23, 10, 30, 100)]


def test_usual_price_rounds_half_up_and_breaks_ties_by_highest_price(run):
    lines = [
        cells_for_day(0, net_amount="20.01", dish_qty="2"),
        cells_for_day(5, net_amount="10.01"),
        cells_for_day(6, net_amount="10.01"),
        cells_for_day(6),
    ]
    actual = run(
        "dish_price_periods",
        lines,
        "first_date last_date usual_price selling_days next_change_date",
    )
    assert actual == [
        (day(0), day(5), Decimal("10.01"), 2, day(6)),
        (day(6), day(6), 100, 1, None),
    ]


def test_price_that_rounds_to_usual_price_is_not_a_discount(run):
    lines = [
        {},
        {"net_amount": "99.995"},
        {"net_amount": "100.005"},
        {"net_amount": "100", "dish_qty": "2"},
    ]
    actual = run(
        "implied_discounts",
        lines,
        "line_count net_amount discounted_lines discount_amount discount_rate",
    )
    assert actual == [(4, 400, 1, 100, 0.2)]


def test_volume_effect_rounds_half_away_from_zero(run):
    lines = [
        cells_for_day(-365, dish_qty="2", net_amount="0.0001"),
        cells_for_day(0),
        cells_for_day(-365, dish_name="a"),
        cells_for_day(0, dish_name="b"),
    ]
    assert run("price_volume_bridge", lines, "status volume_effect price_effect") == [
        ("dropped", -100, 0),
        ("kept", Decimal("-0.0001"), 100),
        ("new", 100, 0),
    ]


def make_visits(*intervals):
    return [
        {
            "receipt_number": str(number),
            "opened_at": f"2026-02-01 {opened}",
            "closed_at": f"2026-02-01 {closed}",
        }
        for number, (opened, closed) in enumerate(
            interval.split("-") for interval in intervals
        )
    ]


def test_receipt_open_interval_excludes_closing_time(run):
    lines = make_visits("12:00-13:00", "12:30-14:00", "13:00-15:00", "16:00-16:00")
    actual = run(
        "peak_open_receipts", lines, "opened_count peak_open peak_at guests_at_peak"
    )
    assert actual == [(3, 2, datetime(2026, 2, 1, 12, 30), 4)]


def test_service_percentiles_are_interpolated(run):
    lines = make_visits("12:00-12:00", "12:00-12:10", "12:00-13:50", "12:00-11:00")
    [actual] = run(
        "service_time_percentiles",
        lines,
        "receipt_count mean_minutes p50_minutes p90_minutes p99_minutes",
    )
    assert actual == pytest.approx((3, 40, 10, 90, 108))


def test_hourly_load_groups_by_actual_opening_hour(run):
    lines = make_visits("12:00-13:00", "12:59-13:00", "12:30-13:00", "13:00-14:00") + [
        cells_for_day(0, closed_at=None)
    ]
    actual = run(
        "hourly_load_profile", lines, "weekday opening_hour receipt_count receipt_share"
    )
    assert actual == [(7, 12, 3, 0.75), (7, 13, 1, 0.25)]


def test_cube_counts_distinct_receipts_per_group(run):
    lines = [
        {},
        {"category_name": "Чай"},
        {"order_type_name": None},
        {"receipt_number": "2"},
    ]
    actual = run(
        "sales_cube",
        lines,
        "rolled_up category_name order_type_name line_count receipt_count",
    )
    assert len(actual) == 16
    assert actual[-5:] == [
        (5, "Супы", "*", 3, 2),
        (5, "Чай", "*", 1, 1),
        (6, "*", "", 1, 1),
        (6, "*", "В зале", 3, 2),
        (7, "*", "*", 4, 2),
    ]


def test_gap_detection_ignores_standing_receipt(run):
    lines = [
        {"receipt_number": number}
        for number in ("0", "897", "898", "900", "903", "903", None)
    ]
    assert run("receipt_number_gaps", lines, "gap_start gap_end missing_count") == [
        (899, 902, 4)
    ]


def test_receipt_number_reuse_gap_is_rounded_down(run):
    lines = [
        {},
        {"opened_at": "2026-02-01 12:00:01.999"},
        {"opened_at": None},
        {"receipt_number": "2"},
    ]
    assert run(
        "receipt_number_reuse", lines, "receipt_number receipt_count min_gap_seconds"
    ) == [(1, 3, 1)]


def test_header_conflicts_include_blank_guest_count_but_ignore_null_timestamp(run):
    lines = [
        {},
        {"guest_qty": "", "closed_at": None},
        cells_for_day(0),
        cells_for_day(0, closed_at=None, order_type_name=""),
    ]
    assert run(
        "receipt_header_conflicts", lines, "closed_at_count guest_qty_count line_count"
    ) == [(1, 2, 2)]


def test_sale_matches_at_most_one_reversal(run):
    reversal = {"net_amount": "-100", "dish_qty": "-1"}
    lines = [reversal, {}, reversal, {"net_amount": "-100", "dish_qty": "0"}]
    assert run("match_reversals", lines, "kind") == [
        ("adjustment",),
        ("reversal",),
        ("unmatched",),
    ]


def test_delay_class_boundaries(run):
    lines = [cells_for_day(1 - delay) for delay in (-1, 0, 1, 2, 7, 8)]
    actual = run("late_arrival_profile", lines, "max_delay_days delay_class line_count")
    assert actual == [
        (-1, "early", 1),
        (1, "on_time", 2),
        (7, "within_week", 2),
        (8, "later", 1),
    ]


def test_plan_totals_allow_one_kopeck_tolerance(run):
    plan = [
        make_plan_row(3, "2026-02-01", "10.01", pickup="10"),
        make_plan_row(4, "2026-02-02", "10.0101", pickup="4", delivery="6"),
        make_plan_row(5, "Итого", "20.02"),
        make_plan_row(6, "Итого", None),
    ]
    actual = run(
        "plan_totals_check", [], "source_row_number computed_total is_consistent", plan
    )
    assert actual == [
        (3, 10, True),
        (4, 10, False),
        (5, Decimal("20.0201"), True),
        (6, 0, False),
    ]


def test_plan_revisions_are_ordered_by_load_time_then_row_number(run):
    earlier_load = {"loaded_at": LOADED_AT - timedelta(days=1)}
    plan = [
        make_plan_row(3, str(BASE_DATE), "30"),
        make_plan_row(4, str(BASE_DATE), "45"),
        make_plan_row(5, str(BASE_DATE), "9", **earlier_load),
    ]
    actual = run(
        "plan_revision_history",
        [],
        "revision source_row_number total_change is_current",
        plan,
    )
    assert actual == [(1, 5, None, False), (2, 3, 21, False), (3, 4, 15, True)]
