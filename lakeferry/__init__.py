"""Sync keyed lake tables with their source databases and build data marts from them."""

from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LakeTable
from lakeferry.spec import MergeRule, TableSpec, TableType, bucket_rule, month_rule

__all__ = [
    "Lake",
    "LakeTable",
    "MergeRule",
    "TableSpec",
    "TableType",
    "bucket_rule",
    "month_rule",
]
