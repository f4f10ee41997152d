"""Aggregate reports with a fixed set of rows, computed in one pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_aggregate_report(
    df: DataFrame, label_column: str, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per entry of ``metrics``: its label in ``label_column``, then its aggregates.

    All aggregates run in one global aggregation, so every row is present even if ``df`` is empty.
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_column),
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        for label, aggregates in metrics.items()
    ]
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))
