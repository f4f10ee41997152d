"""Column definitions for the order mart, derived from orders joined to their lookup tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, map_code, column, fill_null
from lakeferry.functions.times import utc_now
from lakeferry.marts import labels
from lakeferry.marts.managers import manager_id, manager_name
from lakeferry.marts.rates import convert_to_yuan

LOAD_TIME = "ins_date"

# Placeholder for a processing step that the order has not reached yet.
_SENTINEL_TIMESTAMP = "1900-01-01 00:00:00"

# Column expressions require an active SparkSession, so they are built lazily when selected.
ColumnDefinition = Callable[[], Column]


def amount(value: ColumnOrName) -> Column:
    """Round a price or weight half-up to four decimal places, returning null on overflow."""
    return column(value).try_cast("decimal(18,4)")


def customer_id() -> Column:
    """Return the buyer ID, falling back to the order ID if it is null or blank."""
    buyer_id = F.trim("buyeruserid")
    return F.when(buyer_id != "", buyer_id).otherwise(F.col("id"))


def _handover_time() -> Column:
    """Return the carrier handover time, or the import time for marketplace-fulfilled orders."""
    return map_code(
        "storeid", {labels.MARKETPLACE_STORE: F.col("importdatetime")}, F.col("jjdate")
    )


def _copy_column(source: str) -> ColumnDefinition:
    return lambda: F.col(source)


def _fill_column(source: str, default: object) -> ColumnDefinition:
    return lambda: fill_null(source, default)


def _round_column(source: str) -> ColumnDefinition:
    return lambda: amount(source)


def _label_column(source: str, labels_by_code: Mapping) -> ColumnDefinition:
    return lambda: map_code(source, labels_by_code, "")


# The mart schema: columns in storage order, each with its source and default value.
_COLUMN_DEFINITIONS: dict[str, ColumnDefinition] = {
    "order_id": _copy_column("id"),
    "import_time": _copy_column("importdatetime"),
    "platform_id": _copy_column("platform_id"),
    "platform_name": _fill_column("platform_name", ""),
    "shop_id": _fill_column("shop_id", 0),
    "shop_name": lambda: F.trim("detailshop"),
    "pay_amount": _round_column("totalprice"),
    "pay_amount_cn": lambda: convert_to_yuan(amount("totalprice")),
    "freight": _round_column("freight"),
    "customer_id": customer_id,
    "sale_time": _copy_column("saletime"),
    "pay_time": _copy_column("paytime"),
    "jiaoji_time": _handover_time,
    "send_time": _copy_column("senddate"),
    "checkout_time": _copy_column("checkouttime"),
    "change_state_time": _copy_column("changestatetime"),
    "sort_time": _fill_column("sortgentime", _SENTINEL_TIMESTAMP),
    "receive_time": _fill_column("receivetime", _SENTINEL_TIMESTAMP),
    "carrier_user_id": _copy_column("carrieruserid"),
    "site": _fill_column("site", ""),
    "order_type": _fill_column("ordertype", ""),
    "pay_type_id": _copy_column("paymenttype"),
    "pay_type_name": _fill_column("pay_type_name", ""),
    "order_status_id": _copy_column("stateid"),
    "order_status_name": _copy_column("order_status_name"),
    "country_id": _copy_column("countryid"),
    "country_name": _copy_column("country_name"),
    "post_type_id": _fill_column("posttype", 0),
    "post_type_name": _fill_column("post_type_name", ""),
    "shipping_service": _copy_column("shipping_service"),
    "processcenter_id": _copy_column("processcenterid"),
    "processcenter_name": _copy_column("processcenter_name"),
    "jiaoji_user_name": _fill_column("jjuser", ""),
    "is_repeat_sent": _fill_column("isrepeatsent", 0),
    "profit_report": _fill_column("profitreport", 0),
    "is_delivery": _fill_column("isdelivery", 0),
    "is_parent": _fill_column("isparent", 0),
    "is_split": _fill_column("issplit", 0),
    "is_replenishment": _fill_column("isreplenishment", 0),
    "is_pp_audit": _fill_column("isppaudit", 0),
    "is_original": _fill_column("isoriginal", 0),
    "setting_code": _fill_column("setting", ""),
    "setting_name": _label_column("setting", labels.REQUESTS),
    "delivery_warehouse_id": _copy_column("deliverywarehouse"),
    "delivery_warehouse": _label_column("deliverywarehouse", labels.WAREHOUSES),
    "channel_track_status_id": _copy_column("channeltrackstatus"),
    "channel_track_status": _label_column("channeltrackstatus", labels.TRACKING),
    "order_source_type_id": _fill_column("ordersourcetype", 0),
    "order_source_type": _label_column("ordersourcetype", labels.ORDER_SOURCES),
    "receive_name": _copy_column("receivename"),
    "phone": _copy_column("phone"),
    "city": _copy_column("city"),
    "county": _copy_column("county"),
    "zip_code": _copy_column("zip"),
    "is_fba": _label_column("storeid", labels.FULFILMENT),
    "weight2": _round_column("weight2"),
    "volume_weight": _round_column("volumeweight"),
    "trace_id": _copy_column("traceid"),
    "product_manager_id": _copy_column("productmanagerid"),
    "product_manager_name": _copy_column("product_manager_name"),
    "sales_user_id": _fill_column("salesuserid", 0),
    "sales_user_name": _copy_column("sales_user_name"),
    "product_specialer_id": _fill_column("productspecialerid", 0),
    "product_specialer_name": _copy_column("product_specialer_name"),
    "store_order": _copy_column("storeorder"),
    "order_manager_id": manager_id,
    "order_manager_name": manager_name,
    "pay_transaction_id": _fill_column("paytransactionid", ""),
    LOAD_TIME: utc_now,
    "part_dt": _copy_column("part_dt"),
}

MART_COLUMNS = tuple(_COLUMN_DEFINITIONS)


def mart_columns(*names: str) -> list[Column]:
    """Build the named mart columns. The lookups they depend on must already be joined."""
    return [_COLUMN_DEFINITIONS[name]().alias(name) for name in names]
