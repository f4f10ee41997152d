"""DuckDB SQL fragments shared by the reference queries that define expected job results."""

from lakeferry.queries.retail import ORDER_SUMMARY_COLUMNS

LIVE_SQL = "sysevent IS DISTINCT FROM 'DELETE'"
ORDER_SUMMARY_SQL = ", ".join(ORDER_SUMMARY_COLUMNS)
ORDER_RANK_SQL = "modifytimestamp DESC NULLS LAST, primaryid DESC NULLS LAST"

ORDER_STATES_SQL = f"""
changes AS (
    SELECT *, strftime(importdatetime, '%Y-%m') AS lake_pt, epoch_ms(record_timemillis) AS captured
    FROM order_changes
), headers AS (
    SELECT *, strftime(importdatetime, '%Y-%m') AS lake_pt FROM order_headers
), versions AS (
    SELECT * FROM headers UNION ALL BY NAME SELECT * FROM changes
), copied_orders AS (
    SELECT * FROM headers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytimestamp DESC) = 1
), orders_before_june AS (
    SELECT * FROM versions WHERE primaryid IS NULL OR captured < '2024-06-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ORDER_RANK_SQL}) = 1
), current_orders AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ORDER_RANK_SQL}) = 1
)"""

SOURCE_LABELS_SQL = """
source_labels AS (
    SELECT * REPLACE (CAST('0x' || hex(modifytimestamp) AS BIGINT) AS modifytimestamp)
    FROM label_source
)"""

_WHOLE_NUMBER_SQL = "CASE WHEN regexp_full_match({0}, '-?[0-9]+') THEN {0} END"
_WIRE_VALUE_SQL = {
    "{0}": """customerlabel keywords title productcode lang adduser upc marketuser markettitle
        marketisnotonline hrowkey sysevent lake_pt""",
    f"TRY_CAST({_WHOLE_NUMBER_SQL} AS INTEGER)": "enabled autochangeprice isdeleted",
    f"TRY_CAST({_WHOLE_NUMBER_SQL} AS BIGINT)": """labelid productid propertyid smtisnotonline
        marketshiparea lastsynctime modifytimestamp deleteduserid record_timemillis""",
    f"""CASE WHEN TRY_CAST({_WHOLE_NUMBER_SQL} AS BIGINT)
        BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(TRY_CAST({{0}} AS BIGINT)) END""": "adddatetime deletedtime",
    """CASE WHEN regexp_full_match({0}, '-?[0-9]{{1,20}}([.][0-9]{{1,10}})?')
        THEN TRY_CAST({0} AS DECIMAL(30, 10)) END""": "marketprice",
}
LABEL_FIELDS_SQL = {
    name: template.format(f"json_extract_string(object, '{name}')")
    for template, field_names in _WIRE_VALUE_SQL.items()
    for name in field_names.split()
}
_DECODED_SQL = ", ".join(f"{expr} AS {name}" for name, expr in LABEL_FIELDS_SQL.items())
_BROKEN_SQL = ", ".join(
    f"CASE WHEN json_type(object, '{name}') != 'NULL' AND {name} IS NULL THEN '{name}' END"
    for name in sorted(LABEL_FIELDS_SQL)
)

MESSAGES_SQL = f"""
parsed AS (
    SELECT *, CASE WHEN NOT json_valid(payload) THEN NULL
                   WHEN json_type(payload) = 'OBJECT' THEN payload END AS object
    FROM label_topic
), decoded AS (
    SELECT *, {_DECODED_SQL} FROM parsed
), messages AS (
    SELECT *, nullif(concat_ws(',', {_BROKEN_SQL}), '') AS bad_fields FROM decoded
), good_messages AS (
    SELECT * FROM messages WHERE bad_fields IS NULL AND labelid IS NOT NULL
)"""


def build_lake_labels_sql(messages_relation: str) -> str:
    """Build the CTEs for ``lake_labels``, which upserts ``messages_relation`` into the snapshot."""
    return f"""{MESSAGES_SQL}, lake_labels AS (
        SELECT * FROM (
            SELECT *, strftime(adddatetime, '%Y-%m') AS lake_pt FROM label_copy
            UNION ALL BY NAME SELECT * FROM {messages_relation}
        ) QUALIFY row_number() OVER (
            PARTITION BY labelid ORDER BY modifytimestamp DESC NULLS LAST,
            topic_partition DESC NULLS LAST, topic_offset DESC
        ) = 1
    )"""


LAKE_LABELS_SQL = build_lake_labels_sql("good_messages")


def build_timestamps_as_text_sql(*columns: str) -> str:
    """Build a ``REPLACE`` clause that casts the given timestamp columns to strings."""
    return (
        "REPLACE ("
        + ", ".join(f"CAST({name} AS VARCHAR) AS {name}" for name in columns)
        + ")"
    )
