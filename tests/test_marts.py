"""Edge case tests for data mart business rules."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeferry.marts import audits, lookups, managers, orders, rates, refunds
from lakeferry.marts.labels import NO, REFUND_REASONS, YES
from lakeferry.marts.order_columns import mart_columns
from lakeferry.operators.projection import times_as_text
from tests.support import to_multiset, collect_multiset


def may(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 5, day, hour)


@pytest.fixture
def quotes(make):
    return make(
        "rate_id long, rate_name string, rate_code string, ratecn int, updatetime timestamp_ntz",
        (1, "dollar", "USD", 1, may(2, 9)),
        (2, "dollar", "USD", 2, may(2, 9)),
        (3, None, "USD", 3, may(2, 8)),
        (4, "dollar", "USD", 4, may(5, 8)),
        (5, "dollar", "usd", 5, may(5, 9)),
        (6, "dollar", "USD", 0, may(6)),
        (7, "dollar", "USD", 7, None),
    )


def test_closing_rates_are_deduplicated_by_name_before_currency_filter(quotes):
    assert collect_multiset(rates.closing_dollar_rates(quotes)) == to_multiset(
        (may(2).date(), 2), (may(2).date(), 3), (may(6).date(), 0)
    )


def test_last_valid_rate_is_forward_filled(make, quotes):
    expected = [(None, None), (1, None), (2, 2), (4, 2), (5, 4), (30, 4)]
    days_df = make("number int", *[(day,) for day, _ in expected])
    result_df = rates.with_last_dollar_rate(
        days_df, F.expr("make_date(2024, 5, number)"), quotes
    )
    assert collect_multiset(result_df, "number", "rate_id") == to_multiset(*expected)


def test_shop_join_matches_by_name_and_can_fan_out(make, any_scale):
    shops_df = make(
        "shop_id long, shop_name string, category long, companyid int",
        *[(1, "Twice", None, 6), (1, " TWICE", 8, 6), (None, "twice", 1, 6)],
        *[(2, "11", 1, 6), (3, " 11", 1, 6), (4, "foreign", 1, 7), (5, None, 1, 6)],
    )
    orders_df = make("detailshop string", ("twice ",), ("11",), ("foreign",), (None,))
    assert collect_multiset(
        lookups.with_shops(orders_df, shops_df), "shop_id"
    ) == to_multiset((1,), (1,), (None,), (3,))
    assert collect_multiset(lookups.with_one_shop(orders_df, shops_df)) == to_multiset(
        ("twice ", 1, 8), ("11", 2, 1), ("foreign", None, None), (None, None, None)
    )


def test_lookup_validation_rejects_duplicate_join_keys(make, quotes):
    shops_df = make(
        "shop_id long, shop_name string, category long, companyid int", (1, "One", 1, 6)
    )
    dollar_quotes_df = quotes.filter("rate_name = 'dollar'")
    audits.require_unique_lookups(shops_df, dollar_quotes_df)
    with pytest.raises(ValueError, match="ONE"):
        audits.require_unique_lookups(shops_df.union(shops_df), dollar_quotes_df)
    with pytest.raises(ValueError, match="part_dt"):
        audits.require_unique_lookups(shops_df, quotes)


def test_main_product_has_no_fallback_when_top_line_is_ineligible(make):
    day = date(2024, 5, 1)
    other_day = date(2024, 5, 2)
    lines_df = make(
        "line_id long, order_id string, part_dt date, platform_id long, product_id long,"
        " sale_amount int",
        *[
            (2, "tied", day, 1, 20, 5),
            (1, "tied", day, 1, 10, 5),
            (0, "tied", day, 1, 30, None),
        ],
        *[(3, "platform", day, 2, 10, 9), (4, "platform", day, 1, 10, 1)],
        (5, "day", other_day, 1, 10, 9),
    )
    orders_df = make(
        "id string, part_dt date", *[(key, day) for key in ("tied", "platform", "day")]
    )
    result_df = managers.with_main_product(orders_df, lines_df, make("product_id long"))
    expected = to_multiset(("tied", 10), ("platform", None), ("day", None))
    assert collect_multiset(result_df, "id", "product_id") == expected


def test_lookback_window_starts_at_midnight_for_timestamps_and_strings(make):
    timestamps = [datetime(2024, 5, 1, 23, 59, 59, 999_999), may(2), may(30), None]
    orders_df = make(
        "importdatetime timestamp_ntz, sysevent string",
        *[(ts, None) for ts in timestamps],
    )
    for input_df in (orders_df, times_as_text(orders_df)):
        recent_df = orders.recent_orders(input_df, date(2024, 5, 12), horizon_days=10)
        assert collect_multiset(recent_df, "part_dt") == to_multiset(
            (may(2).date(),), (may(30).date(),)
        )


def test_amounts_round_half_up_and_blank_buyers_fall_back_to_order_id(make):
    orders_df = make(
        "id string, buyeruserid string, totalprice decimal(30,10), ordersourcetype int",
        ("a", "  ", Decimal("-0.00005"), None),
        ("b", " buyer ", Decimal("99999999999999.99995"), 0),
    )
    columns = ["customer_id", "pay_amount", "order_source_type_id", "order_source_type"]
    assert collect_multiset(orders_df.select(mart_columns(*columns))) == to_multiset(
        ("a", Decimal("-0.0001"), 0, ""), ("buyer", None, 0, "接口传输")
    )


def test_order_is_counted_once_per_refund_reason(make):
    period = date(2024, 5, 1)
    too_big_reason = REFUND_REASONS["big_refund_qty"]
    lines = [("a", "x", 1), ("a", "x", 2), ("", "b", 1), ("", "", 1), (None, "c", 1)]
    shipments_df = make(
        "s_order_id string, i_order_id string, property_id long, product_id long,"
        " product_code string, is_fba string, is_selfsend string, feed int, stat_date date",
        *[(*line, 1, None, YES, NO, 1, period) for line in lines * 2],
        ("wrong feed", "x", 1, 1, None, YES, NO, 2, period),
    )
    reasons = [
        ("a", 1, too_big_reason),
        ("a", 2, too_big_reason),
        ("a", 1, "?"),
        ("b", 1, None),
        ("", 1, "?"),
    ]
    refunds_df = make(
        "order_id string, property_id long, lable_sub string, product_id long, is_delivery string",
        *[(*reason, 1, YES) for reason in [*reasons, ("c", 1, too_big_reason)]],
    )
    count_columns = [
        "bl_send_sale_qty",
        "bl_send_refund_qty",
        "big_refund_qty",
        "other_refund_qty",
    ]
    assert collect_multiset(
        refunds.refund_mart(shipments_df, refunds_df), *count_columns
    ) == to_multiset((3, 3, 1, 1))


def test_unmatched_refund_reports_first_mismatched_join_key(make, any_scale):
    shipments_df = make(
        "s_order_id string, i_order_id string, product_id long, property_id long",
        *[("a", "x", 1, 1), ("a", "x", 1, 2), ("", "", 1, 1), (None, "b", 1, 1)] * 2,
    )
    expected_causes = {
        ("a", 1, None): "null_key",
        ("b", 1, 1): "no_order",
        ("", 2, 1): "no_product",
        ("a", 1, 3): "no_variant",
    }
    refunds_df = make(
        "order_id string, product_id long, property_id long, is_delivery string",
        *[(*key, YES) for key in [*expected_causes, ("a", 1, 1), ("", 1, 1)] * 2],
    )
    unmatched_df = refunds.refunds_without_shipment(shipments_df, refunds_df)
    assert collect_multiset(unmatched_df) == to_multiset(
        *[(*key, 2, cause) for key, cause in expected_causes.items()]
    )
