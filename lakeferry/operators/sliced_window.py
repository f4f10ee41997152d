"""Ordered window functions over skewed keys that are too large for one task.

A standard window sends all rows of a key to one task. This module samples the data to detect skewed
keys and range-partitions them into slices of roughly equal size. Each window function runs within a
slice and is then adjusted using a one-row summary of each of the key's other slices. Sampling only
affects load balancing: results are exact regardless of the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakeferry.functions.columns import (
    ColumnOrName,
    column,
    fill_null,
    bucket_index,
    sort_key,
)
from lakeferry.operators.joins import lookup_join
from lakeferry.session import parallelism

MIN_SLICE_ROWS_CONF = "spark.lakeferry.minSliceRows"
DEFAULT_SLICE_ROWS = 25_000

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32

# Slice boundaries enter the plan as one JSON literal; the default formats would drop microseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed for per-slice evaluation.

    ``local`` evaluates it within a slice. ``summary`` aggregates a slice, given the rows' sort
    key. ``carry`` uses the key's summaries to compute the value carried over from other slices.
    ``combine`` merges the local and carried values; the latter is null for an unsplit key.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _make_ranking_function(function: Column) -> WindowFunction:
    return WindowFunction(
        local=lambda window: function.over(window).cast("bigint"),
        summary=lambda _: F.count("*"),
        carry=lambda counts, window: F.sum(counts).over(_preceding_frame(window)),
        combine=lambda local, carried: local + fill_null(carried, 0),
    )


def row_number() -> WindowFunction:
    """Compute the 1-based row number within each key."""
    return _make_ranking_function(F.row_number())


def rank() -> WindowFunction:
    """Like :func:`row_number`, but tied rows share the lowest rank."""
    return _make_ranking_function(F.rank())


def row_count() -> WindowFunction:
    """Count the rows for each key."""
    return WindowFunction(
        local=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=lambda _: F.count("*"),
        carry=lambda counts, window: F.sum(counts).over(_unbounded_frame(window)),
        combine=lambda local, carried: F.coalesce(carried, local),
    )


def previous_row(*column_names: str) -> WindowFunction:
    """Get the given columns of the previous row as a struct; null for the key's first row."""
    return WindowFunction(
        local=F.lag(F.struct(*column_names)).over,
        summary=lambda order: F.max_by(F.struct(*column_names), order),
        carry=lambda last_rows, window: F.lag(last_rows).over(window),
        combine=F.coalesce,
    )


def next_row(*column_names: str) -> WindowFunction:
    """Get the given columns of the next row as a struct; null for the key's last row."""
    return WindowFunction(
        local=F.lead(F.struct(*column_names)).over,
        summary=lambda order: F.min_by(F.struct(*column_names), order),
        carry=lambda first_rows, window: F.lead(first_rows).over(window),
        combine=F.coalesce,
    )


def max_before(value: ColumnOrName) -> WindowFunction:
    """Compute the maximum ``value`` over the key's preceding rows; null if there is none."""
    return WindowFunction(
        local=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        combine=F.greatest,
    )


class SlicedWindow:
    """A ``PARTITION BY key ORDER BY order`` window with slice boundaries sampled from ``df``.

    The target slice size is a quarter of the average rows per task, but at least
    ``spark.lakeferry.minSliceRows``. A key is split if it fills more than two slices. Pass an empty
    ``key`` to order the whole table.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> None:
        self._key = list(key)
        self._order = list(order)
        self._key_hash = F.xxhash64(F.lit(0), *map(column, key))
        self._place = sort_key([self._key_hash, *order])
        self._large_keys, self._slice = self._plan_slices(df)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, which together with the key determines a row's shuffle partition."""
        return df.withColumn("_slice", self._slice)

    def with_columns(self, df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column per named window function."""
        slice_key = [*self._key, "_slice"]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self._order)
        local_df = self.sliced(df).withColumns(
            {n: f.local(slice_window) for n, f in functions.items()}
        )
        if not self._large_keys:
            return local_df.drop("_slice")
        # Safe to broadcast: one row per slice, and the slice count depends only on cluster size.
        carried_df = self._carried(df, functions)
        joined_df = lookup_join(
            local_df, carried_df, slice_key, small=True, nulls_match=True
        )
        combined_cols = [
            function.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, function in functions.items()
        ]
        return joined_df.select(*map(column, df.columns), *combined_cols)

    def _plan_slices(self, df: DataFrame) -> tuple[list[int], Column]:
        """Return the hashes of the skewed keys and an expression for each row's slice index."""
        spark, total_rows = df.sparkSession, df.count()
        num_slices = _SLICES_PER_TASK * parallelism(spark)
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS))
        )
        rows_per_slice = max(total_rows // num_slices, min_slice_rows, 1)
        if total_rows <= 2 * rows_per_slice:
            return [], F.lit(0)

        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sort_keys_df = df.select(
            self._key_hash.alias("key_hash"), self._place.alias("place")
        )
        sorted_samples = F.sort_array(F.collect_list("place"))
        boundary_samples = F.filter(
            sorted_samples, lambda _, index: (index + 1) % samples_per_slice == 0
        )
        skewed_hashes, boundary_count, boundaries = (
            sort_keys_df.sample(fraction=samples_per_slice / rows_per_slice, seed=0)
            .withColumn("sampled", F.count("*").over(Window.partitionBy("key_hash")))
            .filter(F.col("sampled") > 2 * samples_per_slice)
            .agg(
                F.collect_set("key_hash"),
                F.size(boundary_samples),
                F.to_json(boundary_samples, _MICROSECOND_TIMESTAMP_OPTIONS),
            )
            .first()
        )
        boundaries = F.from_json(
            F.lit(boundaries),
            ArrayType(sort_keys_df.schema["place"].dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        slice_index = bucket_index(self._place, boundaries, boundary_count)
        return skewed_hashes, F.when(
            self._key_hash.isin(skewed_hashes), slice_index
        ).otherwise(0)

    def _carried(
        self, df: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        """Compute the values carried into each slice of a skewed key from its other slices."""
        order = sort_key(self._order)
        summaries_df = (
            self.sliced(df.filter(self._key_hash.isin(self._large_keys)))
            .groupBy(*self._key, "_slice")
            .agg(
                *(
                    function.summary(order).alias(name)
                    for name, function in functions.items()
                )
            )
        )
        key_window = Window.partitionBy(*self._key).orderBy("_slice")
        carried_cols = [
            function.carry(F.col(name), key_window).alias(f"_carried_{name}")
            for name, function in functions.items()
        ]
        return summaries_df.select(*self._key, "_slice", *carried_cols)
