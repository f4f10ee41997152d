"""Lake table specs and shared data loaders for the retail jobs."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.functions.envelope import captured_before
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LakeTable, to_lake_rows
from lakeferry.operators.latest import get_latest_per_key
from lakeferry.operators.projection import convert_version_to_numeric
from lakeferry.operators.wire import decode
from lakeferry.sources.parquet import read_table, table_path
from lakeferry.sources.topic import FolderTopic
from lakeferry.spec import DEFAULT_PARTITION, MergeRule, TableSpec, month_rule

VERSION_COLUMN = "modifytimestamp"

# The snapshot date, and the first day after the change feeds end.
COPY_DATE = date(2024, 5, 1)
RUN_DATE = date(2024, 7, 1)
MID_MAY = date(2024, 5, 16)
JUNE_START = date(2024, 6, 1)

# Inclusive row version range for the day whose changes are spot-checked.
CHECKED_VERSION_WINDOW = (68392367968, 68457603576)

ORDERS = TableSpec(
    name="order_parent",
    key="id",
    ordering=VERSION_COLUMN,
    tie_breakers="primaryid",
    partition=DEFAULT_PARTITION,
    derived_partition=month_rule("importdatetime"),
)
STREAMED_ORDERS = ORDERS.for_small_batches()
ORDER_LOG = TableSpec(
    name="order_log",
    key="primaryid",
    ordering="primaryid",
    partition=DEFAULT_PARTITION,
    derived_partition=month_rule("updatetime"),
    rule=MergeRule.INSERT_ONLY,
)
LABELS = TableSpec(
    name="product_label",
    key="labelid",
    ordering=VERSION_COLUMN,
    partition=DEFAULT_PARTITION,
    derived_partition=month_rule("adddatetime"),
)

# Snapshot rows have no log sequence number, so a change with the same version takes precedence.
ORDER_RANK_COLUMNS = (VERSION_COLUMN, "primaryid")
LOG_COLUMNS = ("primaryid", "updatetime")
ORDER_SUMMARY_COLUMNS = (
    "id",
    VERSION_COLUMN,
    "sysevent",
    "stateid",
    "totalprice",
    "importdatetime",
    "lake_pt",
)


def read_order_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all order versions as the union of the snapshot and the change log."""
    return read_table(spark, sf_dir, "order_headers").unionByName(
        read_table(spark, sf_dir, "order_changes"), allowMissingColumns=True
    )


def current_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each order, including tombstones."""
    return get_latest_per_key(
        read_order_versions(spark, sf_dir), ORDERS.key, ORDER_RANK_COLUMNS
    )


def copied_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each order in the snapshot."""
    return get_latest_per_key(
        read_table(spark, sf_dir, "order_headers"), ORDERS.key, [VERSION_COLUMN]
    )


def load_order_table(
    spark: SparkSession, sf_dir: str, spec: TableSpec = ORDERS
) -> LakeTable:
    """Create a temporary lake table and load the latest snapshot record for each order."""
    table = Lake.temporary(spark).table(spec)
    table.load(read_table(spark, sf_dir, "order_headers"), precombine=True)
    return table


def split_by_capture_time(changes_df: DataFrame, *cutoffs: date) -> list[DataFrame]:
    """Split changes by capture time into ``len(cutoffs) + 1`` batches.

    Each cutoff is the exclusive end of one batch and the inclusive start of the next.
    """
    predicates = [F.lit(False), *map(captured_before, cutoffs), F.lit(True)]
    return [
        changes_df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]


def source_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the source database's labels and convert the row version to a number."""
    return convert_version_to_numeric(
        read_table(spark, sf_dir, "label_source"), VERSION_COLUMN
    )


def label_topic(spark: SparkSession, sf_dir: str) -> FolderTopic:
    """Return the topic containing the label change messages."""
    return FolderTopic(spark, table_path(sf_dir, "label_topic"))


def get_label_wire_schema(spark: SparkSession, sf_dir: str) -> StructType:
    """Return the label message schema: the table columns plus the partition column."""
    table_schema = read_table(spark, sf_dir, "label_copy").schema
    return StructType([*table_schema, StructField(LABELS.partition, StringType())])


def read_label_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all ingested label versions as the union of the snapshot and the decoded topic."""
    messages_df = label_topic(spark, sf_dir).read_for_parsing()
    return to_lake_rows(read_table(spark, sf_dir, "label_copy"), LABELS).unionByName(
        decode(messages_df, get_label_wire_schema(spark, sf_dir), LABELS.key),
        allowMissingColumns=True,
    )
