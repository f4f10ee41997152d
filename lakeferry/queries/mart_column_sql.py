"""DuckDB SQL for the order mart's columns, written independently of the mart code's mappings."""

from collections.abc import Sequence


def _name(kind: str, code_column: str) -> str:
    return f"(SELECT code_name FROM code_names WHERE kind = '{kind}' AND code_id = {code_column})"


# In mart column order, followed by the main product, which only appears in the manager report.
MART_COLUMN_SQL = {
    "order_id": "id",
    "import_time": "importdatetime",
    "platform_id": "category",
    "platform_name": f"coalesce({_name('platform', 'category')}, '')",
    "shop_id": "coalesce(shop_id, 0)",
    "shop_name": "trim(detailshop, ' ')",
    "pay_amount": "TRY_CAST(totalprice AS DECIMAL(18, 4))",
    "pay_amount_cn": "TRY_CAST(totalprice AS DECIMAL(18, 4)) / nullif(ratecn, 0)",
    "freight": "TRY_CAST(freight AS DECIMAL(18, 4))",
    "customer_id": "coalesce(nullif(trim(buyeruserid, ' '), ''), id)",
    "sale_time": "saletime",
    "pay_time": "paytime",
    "jiaoji_time": "if(storeid = 'fba.example', importdatetime, jjdate)",
    "send_time": "senddate",
    "checkout_time": "checkouttime",
    "change_state_time": "changestatetime",
    "sort_time": "coalesce(sortgentime, '1900-01-01')",
    "receive_time": "coalesce(receivetime, '1900-01-01')",
    "carrier_user_id": "carrieruserid",
    "site": "coalesce(site, '')",
    "order_type": "coalesce(ordertype, '')",
    "pay_type_id": "paymenttype",
    "pay_type_name": f"coalesce({_name('payment_type', 'paymenttype')}, '')",
    "order_status_id": "stateid",
    "order_status_name": _name("state", "stateid"),
    "country_id": "countryid",
    "country_name": _name("country", "countryid"),
    "post_type_id": "coalesce(posttype, 0)",
    "post_type_name": f"coalesce({_name('post_type', 'posttype')}, '')",
    "shipping_service": "shipping_service",
    "processcenter_id": "processcenterid",
    "processcenter_name": _name("process_center", "processcenterid"),
    "jiaoji_user_name": "coalesce(jjuser, '')",
    "is_repeat_sent": "coalesce(isrepeatsent, 0)",
    "profit_report": "coalesce(profitreport, 0)",
    "is_delivery": "coalesce(isdelivery, 0)",
    "is_parent": "coalesce(isparent, 0)",
    "is_split": "coalesce(issplit, 0)",
    "is_replenishment": "coalesce(isreplenishment, 0)",
    "is_pp_audit": "coalesce(isppaudit, 0)",
    "is_original": "coalesce(isoriginal, 0)",
    "setting_code": "coalesce(setting, '')",
    "setting_name": """CASE setting
        WHEN 'holdup' THEN '申请拦截' WHEN 'repeat' THEN '申请重发' WHEN 'return' THEN '申请退回'
        ELSE '' END""",
    "delivery_warehouse_id": "deliverywarehouse",
    "delivery_warehouse": """CASE deliverywarehouse
        WHEN 0 THEN '默认' WHEN 1 THEN '捷网' WHEN 2 THEN '尖货' WHEN 3 THEN 'AE平台仓(HBA)'
        WHEN 4 THEN 'Jumia平台仓(FBJ)' WHEN 5 THEN 'Lazada平台仓(FBL)' WHEN 6 THEN 'CD平台(FBC)'
        WHEN 7 THEN 'WISH平台(FBW)' WHEN 8 THEN '亚马逊平台仓(FBA)' WHEN 9 THEN 'Yandex平台仓(FBY)'
        ELSE '' END""",
    "channel_track_status_id": "channeltrackstatus",
    "channel_track_status": """CASE channeltrackstatus
        WHEN 0 THEN '默认' WHEN 1 THEN '可追踪' WHEN 2 THEN '需要妥投' WHEN 3 THEN 'WE订单'
        ELSE '' END""",
    "order_source_type_id": "coalesce(ordersourcetype, 0)",
    "order_source_type": """CASE ordersourcetype
        WHEN 0 THEN '接口传输' WHEN 1 THEN 'OA手工录入' WHEN 2 THEN 'OA手工导入' ELSE '' END""",
    "receive_name": "receivename",
    "phone": "phone",
    "city": "city",
    "county": "county",
    "zip_code": "zip",
    "is_fba": """CASE storeid
        WHEN 'fba.example' THEN 'FBA' WHEN 'fbm.example' THEN 'FBM' ELSE '' END""",
    "weight2": "TRY_CAST(weight2 AS DECIMAL(18, 4))",
    "volume_weight": "TRY_CAST(volumeweight AS DECIMAL(18, 4))",
    "trace_id": "traceid",
    "product_manager_id": "productmanagerid",
    "product_manager_name": _name("user", "productmanagerid"),
    "sales_user_id": "coalesce(salesuserid, 0)",
    "sales_user_name": _name("user", "salesuserid"),
    "product_specialer_id": "coalesce(productspecialerid, 0)",
    "product_specialer_name": _name("user", "productspecialerid"),
    "store_order": "storeorder",
    "order_manager_id": """coalesce(CASE category
        WHEN 1 THEN manager_1_id WHEN 13 THEN manager_13_id WHEN 18 THEN manager_18_id
        WHEN 24 THEN manager_24_id WHEN 40 THEN manager_40_id WHEN 63 THEN manager_63_id
        WHEN 65 THEN manager_65_id WHEN 12 THEN productspecialerid
        ELSE productmanagerid END, 0)""",
    "order_manager_name": f"""coalesce(CASE category
        WHEN 1 THEN manager_1_name WHEN 13 THEN manager_13_name WHEN 18 THEN manager_18_name
        WHEN 24 THEN manager_24_name WHEN 40 THEN manager_40_name WHEN 63 THEN manager_63_name
        WHEN 65 THEN manager_65_name WHEN 12 THEN {_name("user", "productspecialerid")}
        ELSE {_name("user", "productmanagerid")} END, '')""",
    "pay_transaction_id": "coalesce(paytransactionid, '')",
    "part_dt": "CAST(importdatetime AS DATE)",
    "product_id": "main_product",
}


def build_select_list_sql(column_names: Sequence[str]) -> str:
    """Build the SELECT list for the given mart columns."""
    return ", ".join(f"{MART_COLUMN_SQL[name]} AS {name}" for name in column_names)
