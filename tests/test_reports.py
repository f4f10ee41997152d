"""Tests for labels, manager routing and reports against manually computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeferry.marts import audits, orders, refunds
from lakeferry.marts.order_columns import mart_columns
from lakeferry.operators import history, reconcile
from lakeferry.operators.topic_checks import classify_time_encodings
from tests.support import to_multiset, build_messages, get_query_plan, collect_multiset

DAY = datetime(2024, 5, 1)
SHOP_SCHEMA = "shop_id long, shop_name string, category long, companyid int"
CODE_NAME_SCHEMA = "code_id long, kind string, code_name string"
SHIPMENT_SCHEMA = (
    "product_id long, product_code string, property_id long, s_order_id string, i_order_id string,"
    " is_selfsend string, is_fba string, stat_date date, feed int"
)
REFUND_SCHEMA = "order_id string, product_id long, property_id long, is_delivery string, lable_sub string"

WAREHOUSES = """默认 捷网 尖货 AE平台仓(HBA) Jumia平台仓(FBJ) Lazada平台仓(FBL) CD平台(FBC)
    WISH平台(FBW) 亚马逊平台仓(FBA) Yandex平台仓(FBY)"""
LABELS = [
    ("delivery_warehouse", "deliverywarehouse int", range(10), WAREHOUSES),
    (
        "channel_track_status",
        "channeltrackstatus int",
        range(4),
        "默认 可追踪 需要妥投 WE订单",
    ),
    (
        "order_source_type",
        "ordersourcetype int",
        range(3),
        "接口传输 OA手工录入 OA手工导入",
    ),
    (
        "setting_name",
        "setting string",
        ["holdup", "repeat", "return"],
        "申请拦截 申请重发 申请退回",
    ),
    ("is_fba", "storeid string", ["fba.example", "fbm.example"], "FBA FBM"),
]
REFUND_REASONS = {
    "big_refund_qty": "服装；尺寸偏大",
    "small_refund_qty": "服装；尺寸偏小",
    "n_like_refund_qty": "不喜欢面料",
    "n_color_refund_qty": "不喜欢颜色",
    "n_situable_refund_qty": "与网站描述不符",
    "quality_refund_qty": "质量问题",
    "defect_refund_qty": "瑕疵品",
    "other_refund_qty": "服装;尺寸偏大",
}


def build_shipment(product_id: int, order_id: str) -> tuple:
    return product_id, "code", 1, order_id, None, "否", "是", DAY.date(), 1


@pytest.mark.parametrize("name, source, codes, labels", LABELS)
def test_codes_map_to_expected_labels(make, name, source, codes, labels):
    codes_df = make(source, *([code] for code in codes), [None])
    expected = to_multiset(*zip(codes, labels.split(), strict=True), (None, ""))
    assert collect_multiset(codes_df.select("*", *mart_columns(name))) == expected


def test_each_refund_reason_is_counted_in_its_own_column(make):
    reason_by_product = dict(enumerate(REFUND_REASONS.values()))
    shipments_df = make(
        SHIPMENT_SCHEMA,
        *(build_shipment(product_id, "o") for product_id in reason_by_product),
    )
    refunds_df = make(
        REFUND_SCHEMA,
        *(
            ("o", product_id, 1, "是", reason)
            for product_id, reason in reason_by_product.items()
        ),
    )
    assert collect_multiset(
        refunds.refund_mart(shipments_df, refunds_df), "product_id", *REFUND_REASONS
    ) == to_multiset(
        *(
            (
                product_id,
                *(int(other_id == product_id) for other_id in reason_by_product),
            )
            for product_id in reason_by_product
        )
    )


def test_each_platform_routes_to_its_manager(make, any_scale):
    managed_platforms = [1, 13, 18, 24, 40, 63, 65]
    other_platforms = [12, 2, None]
    shops_df = make(
        SHOP_SCHEMA,
        *((0, f"shop {n}", n, 6) for n in managed_platforms + other_platforms),
    )
    headers_df = make(
        "id string, detailshop string, importdatetime timestamp_ntz, sysevent string,"
        " productmanagerid long, productspecialerid long",
        *(
            (str(n), f"shop {n}", DAY, None, 7, 8)
            for n in managed_platforms + other_platforms
        ),
        *(
            (order_id, "shop 13", DAY, None, 7, 8)
            for order_id in ("other day", "other platform", "no line")
        ),
    )
    lines_df = make(
        "line_id long, order_id string, part_dt date, platform_id long, product_id long,"
        " sale_amount int",
        *((n, str(n), DAY.date(), n, 5, 1) for n in managed_platforms),
        (70, "other day", DAY.date(), 13, 5, 1),
        (71, "other day", date(2020, 1, 1), 13, 5, 2),
        (72, "other platform", DAY.date(), 2, 5, 1),
    )
    products_df = make("product_id long, product_code string", (5, "code")).selectExpr(
        "*",
        *(f"{100 + n}L AS manager_{n}_id" for n in managed_platforms),
        *(f"'on {n}' AS manager_{n}_name" for n in managed_platforms),
    )
    users_df = make(CODE_NAME_SCHEMA, (7, "user", "manager"), (8, "user", "specialist"))
    routed_df = orders.order_managers(
        headers_df, shops_df, users_df, lines_df, products_df
    )
    assert "manager_13_id" not in get_query_plan(routed_df)
    assert collect_multiset(routed_df.drop("platform_id")) == to_multiset(
        *((str(n), 5, 100 + n, f"on {n}") for n in managed_platforms),
        ("12", None, 8, "specialist"),
        ("2", None, 7, "manager"),
        ("None", None, 7, "manager"),
        *(
            (order_id, None, 0, "")
            for order_id in ("other day", "other platform", "no line")
        ),
    )


def test_finds_out_of_order_changes(make):
    epoch = datetime(1970, 1, 1)
    changes_df = make(
        "number long, id string, version long, record_timemillis long, sysevent string",
        (1, "a", 5, 10, "UPDATE"),
        (2, "a", 4, 20, "UPDATE"),
        (2, "a", 4, 20, "UPDATE"),
        (3, "a", 7, 30, "DELETE"),
        (4, "a", 6, 40, "UPDATE"),
        (5, "a", 7, 50, "UPDATE"),
        (6, "b", 1, 60, "UPDATE"),
    ).withColumn("changed", F.lit(epoch.isoformat()).cast("timestamp_ntz"))
    assert collect_multiset(
        history.find_out_of_order_changes(
            changes_df, ["id"], "version", "changed", "number"
        )
    ) == to_multiset((2, "a", 4, 5, 20, False), (4, "a", 6, 7, 40, True))


def test_net_changes(make):
    schema = "id string, version long, sysevent string"
    old_df = make(
        schema,
        ("same", 1, None),
        ("new", 1, None),
        ("gone", 1, None),
        ("back", 1, "DELETE"),
    )
    new_df = make(
        schema,
        ("same", 1, None),
        ("new", 2, None),
        ("gone", 2, "DELETE"),
        ("back", 2, None),
    )
    assert collect_multiset(
        history.net_changes(old_df, new_df, ["id"], ["version"], ["version"])
    ) == to_multiset(
        ("new", "update", 1, 2),
        ("gone", "delete", 1, None),
        ("back", "insert", None, 2),
    )


def test_merge_statistics(make):
    stored_df = make("id string, version long, sysevent string", ("a", 5, None))
    changes_df = make(
        "id string, version long, sysevent string, day int",
        ("a", 4, None, 1),
        ("b", 1, None, 1),
        ("b", 2, None, 1),
        ("a", 6, "DELETE", 2),
        ("b", 2, "DELETE", 2),
    )
    stats_df = history.merge_statistics(
        stored_df, changes_df, ["id"], ["version"], F.col("day")
    )
    assert collect_multiset(stats_df) == to_multiset(
        (1, 3, 2, 1, 0, 1, 0), (2, 2, 2, 0, 1, 1, 1)
    )


def test_column_and_partition_differences(make):
    schema = "id long, version long, month string, price int"
    lake_df = make(
        schema,
        (1, 1, "may", 5),
        (2, 1, "may", None),
        (3, 1, "may", 1),
        (4, 1, "june", 2),
    )
    source_df = make(
        schema, (1, 1, "may", 5), (2, 1, "may", 3), (3, 1, "may", 2), (4, 2, "june", 9)
    )
    assert collect_multiset(
        reconcile.compare_columns(lake_df, source_df, "id", "version")
    ) == to_multiset(("month", 3, 0, 0, 0, None), ("price", 3, 1, 0, 1, 2))
    comparison_df = reconcile.compare_partitions(
        lake_df, source_df, "month", ["id", "version"], "price"
    )
    assert collect_multiset(comparison_df) == to_multiset(
        ("may", 3, 3, 6, 10, 0, 0, True), ("june", 1, 1, 2, 9, 1, 1, False)
    )


def test_classifies_time_encodings(spark, make):
    source_millis = 1_714_521_600_000
    encoded_times = [
        source_millis,
        source_millis,
        source_millis // 1000,
        source_millis * 1000,
        source_millis + 8 * 3_600_000,
        source_millis + 1,
    ]
    messages_df = build_messages(
        spark, [{"id": 1, "added": value} for value in encoded_times]
    )
    source_df = make("id long, added timestamp_ntz", (1, DAY))
    classified_df = classify_time_encodings(messages_df, source_df, "id", "added")
    assert collect_multiset(classified_df, "verdict", "message_count") == to_multiset(
        ("equal", 2),
        ("seconds", 1),
        ("microseconds", 1),
        ("zone_shift", 1),
        ("other", 1),
    )


def test_lookup_coverage_join_fanout_and_shop_revenue(make):
    headers_df = make(
        "id string, detailshop string, stateid long, buyeruserid string, totalprice decimal(9,2),"
        " sysevent string, importdatetime timestamp_ntz",
        ("a", "single", 1, "ann", Decimal(1), None, DAY),
        ("b", " SINGLE", 9, "ann", Decimal(2), None, DAY),
        ("c", "twice", 9, " ", Decimal(4), None, DAY),
        ("d", "unknown", None, "bo", None, None, datetime(2020, 1, 1)),
        ("e", "unknown", 8, "bo", Decimal(8), "DELETE", DAY),
    )
    code_names_df = make(
        CODE_NAME_SCHEMA, (1, "state", "paid"), (9, "user", "no state")
    )
    assert collect_multiset(
        audits.lookup_coverage(headers_df, code_names_df)
    ) == to_multiset(("stateid", 1, 1, 2, 1))

    shops_df = make(
        SHOP_SCHEMA, (1, "single", 1, 6), (2, "twice", 1, 6), (3, "Twice", 1, 6)
    )
    rates_df = make(
        "rate_id long, rate_name string, rate_code string, ratecn int, updatetime timestamp_ntz",
        (1, "dollar", "USD", 1, DAY),
    )
    assert collect_multiset(
        audits.join_fanout(headers_df, shops_df, rates_df)
    ) == to_multiset(("c", "twice", 2, 1, 2), ("d", "unknown", 0, 0, 0))
    assert collect_multiset(orders.shop_revenue(headers_df, DAY.date())) == to_multiset(
        (DAY.date(), "SINGLE", 2, 1, 3), (DAY.date(), "TWICE", 1, 1, 4)
    )


def test_refund_rates(make):
    shipments_df = make(
        SHIPMENT_SCHEMA,
        *(build_shipment(1, order_id) for order_id in "abcd"),
        build_shipment(2, "a"),
    )
    reasons = [("a", "torn"), ("a", "late"), ("b", "torn"), ("never shipped", "late")]
    refunds_df = make(
        REFUND_SCHEMA, *((order_id, 1, 1, "是", reason) for order_id, reason in reasons)
    )
    assert collect_multiset(
        refunds.refund_rates(shipments_df, refunds_df)
    ) == to_multiset((1, 4, 2, 0.5, "torn", 2), (2, 1, 0, 0.0, None, 0))
