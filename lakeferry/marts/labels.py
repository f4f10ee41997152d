"""Static business codes and their display labels in the marts."""

# The company whose shops are reported, and the names of its test shops.
COMPANY_ID = 6
TEST_SHOPS = ("1", "11")

# Platforms whose orders are attributed to the manager of their main product, and the platform
# whose orders are attributed to their product specialist.
PRODUCT_MANAGED_PLATFORMS = (1, 13, 18, 24, 40, 63, 65)
SPECIALIST_PLATFORM = 12

# Fulfilment type by store: shipped by the marketplace (FBA) or the seller (FBM).
MARKETPLACE_STORE = "fba.example"
FULFILMENT = {MARKETPLACE_STORE: "FBA", "fbm.example": "FBM"}

# Open request types for an order: intercept, resend, return.
REQUESTS = {"holdup": "申请拦截", "repeat": "申请重发", "return": "申请退回"}

# Fulfilment warehouses: the default, two company-owned warehouses, then the platform warehouses.
WAREHOUSES = {
    0: "默认",
    1: "捷网",
    2: "尖货",
    3: "AE平台仓(HBA)",
    4: "Jumia平台仓(FBJ)",
    5: "Lazada平台仓(FBL)",
    6: "CD平台(FBC)",
    7: "WISH平台(FBW)",
    8: "亚马逊平台仓(FBA)",
    9: "Yandex平台仓(FBY)",
}

# Shipping channel tracking types: default, trackable, proof of delivery, WE order.
TRACKING = {0: "默认", 1: "可追踪", 2: "需要妥投", 3: "WE订单"}

# Order sources: API, manual entry, manual import.
ORDER_SOURCES = {0: "接口传输", 1: "OA手工录入", 2: "OA手工导入"}

# Flag values used in the shipment and refund tables.
YES = "是"
NO = "否"

# Refund reasons with a dedicated column in the refund mart: too large, too small,
# fabric, colour, not as described, quality, defect.
REFUND_REASONS = {
    "big_refund_qty": "服装；尺寸偏大",
    "small_refund_qty": "服装；尺寸偏小",
    "n_like_refund_qty": "不喜欢面料",
    "n_color_refund_qty": "不喜欢颜色",
    "n_situable_refund_qty": "与网站描述不符",
    "quality_refund_qty": "质量问题",
    "defect_refund_qty": "瑕疵品",
}
