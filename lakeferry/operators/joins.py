"""Equi-joins that handle skewed keys on the left side.

The right side is measured and broadcast if it is small enough. Otherwise both sides are shuffled,
and the left side's skewed keys are salted across tasks in proportion to their row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from lakeferry.functions.columns import all_of, column, key_hash, fill_null, quoted
from lakeferry.session import parallelism
from lakeferry.workspace import checkpoint_eagerly

BROADCAST_SETTING = "spark.lakeferry.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16
_BUCKETS_PER_TASK = 64


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_in_broadcast(df: DataFrame) -> bool:
    """Check whether ``df``, uncompressed, fits within ``spark.lakeferry.maxBroadcastBytes``."""
    return df.agg(broadcast_fits(df)).first()[0]


def broadcast_fits(df: DataFrame) -> Column:
    """Return the :func:`fits_in_broadcast` expression, to compute alongside other aggregates."""
    return broadcast_bytes(df) <= broadcast_limit(df.sparkSession)


def broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.schema)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
            )
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    small: bool | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a broadcast or salted join on ``join_keys``; ``how`` is left, inner, semi or anti.

    ``small`` is a precomputed :func:`fits_in_broadcast` result for ``right`` or a superset of it.
    Set ``nulls_match`` to compare keys with null-safe equality.
    """
    if small is None:
        small = fits_in_broadcast(right)
    if small:
        return join_on(
            left, F.broadcast(right), join_keys, how, nulls_match=nulls_match
        )
    left, right = _salt_skewed_keys(left, right, join_keys)
    return join_on(
        left, right, [*join_keys, "_salt"], how, nulls_match=nulls_match
    ).drop("_salt")


def join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool,
) -> DataFrame:
    """Join on identically named columns, preserving the left side's keys and column order."""
    aliases = {name: f"_right_{index}" for index, name in enumerate(join_keys)}
    join_condition = all_of(
        (
            column(name).eqNullSafe(F.col(alias))
            if nulls_match
            else column(name) == F.col(alias)
        )
        for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _salt_skewed_keys(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides to split the left side's skewed hash buckets.

    A bucket is skewed if it exceeds the average rows per task. It gets one salt per task's worth of
    rows, and only right-side rows in skewed buckets are replicated. There are always fewer skewed
    buckets than tasks, which bounds the broadcast size.
    """
    num_tasks = parallelism(left.sparkSession)
    key_schema = left.select(*map(quoted, join_keys)).schema
    bucket = F.pmod(key_hash(key_schema), F.lit(num_tasks * _BUCKETS_PER_TASK))

    bucket_counts = checkpoint_eagerly(left.groupBy(bucket.alias("_bucket")).count())
    rows_per_task = bucket_counts.select(F.sum("count") / num_tasks).scalar()
    skewed_buckets = bucket_counts.select(
        "_bucket", F.ceil(F.col("count") / rows_per_task).alias("_salts")
    )
    skewed_buckets = F.broadcast(skewed_buckets.filter("_salts > 1"))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = df.withColumn("_bucket", bucket).join(
            skewed_buckets, "_bucket", "left"
        )
        return bucketed_df.withColumn("_salt", salt).drop("_bucket", "_salts")

    # Salt by input partition ID: unlike a random number it is stable across task retries, and
    # unlike a row hash it also distributes exact duplicates.
    num_salts = fill_null("_salts", 1)
    return (
        with_salt(left, F.pmod(F.spark_partition_id(), num_salts)),
        with_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
