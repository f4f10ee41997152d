"""Forecast the hourly volume of a change feed to size upserts and detect a stalled feed."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import fill_null
from lakeferry.functions.envelope import CAPTURE_TIME_COLUMN, captured_before
from lakeferry.functions.times import (
    HOUR_MILLIS,
    floor_multiple,
    from_epoch_millis,
    start_of_day_millis,
)

# Counts are clipped to these quantiles for their hour of day, which limits the effect of outliers
# such as an outage and the burst that follows it.
_WINSOR_QUANTILES = [0.1, 0.9]


def hourly_volume(
    changes: DataFrame, sequence_col: str, start: date, end: date
) -> DataFrame:
    """Count distinct captured changes as ``actual`` for each ``hour_start`` in ``[start, end)``."""
    hourly_counts = (
        changes.filter(~captured_before(start) & captured_before(end))
        .groupBy(floor_multiple(CAPTURE_TIME_COLUMN, HOUR_MILLIS).alias("hour"))
        .agg(F.count_distinct(sequence_col).alias("actual"))
    )
    hours = changes.sparkSession.range(
        start_of_day_millis(start), start_of_day_millis(end), HOUR_MILLIS, 1
    )
    all_hours_df = hours.toDF("hour").join(hourly_counts, "hour", "left")
    return all_hours_df.select(
        from_epoch_millis("hour").alias("hour_start"),
        fill_null("actual", 0).alias("actual"),
    )


def forecast_volume(volume: DataFrame, start: date) -> DataFrame:
    """Return the hours from ``start`` onwards with a ``forecast`` based only on earlier hours.

    The forecast is the winsorised mean for the same hour of day. Each window partition holds one
    row per day.
    """
    hour_window = Window.partitionBy(F.hour("hour_start"))
    is_future = F.col("hour_start").cast("date") >= start
    historical_count = F.when(~is_future, F.col("actual"))
    bounds = F.col("usual")
    winsorised = F.when(~is_future, F.greatest(bounds[0], F.least(bounds[1], "actual")))
    return (
        volume.withColumn(
            "usual", F.percentile(historical_count, _WINSOR_QUANTILES).over(hour_window)
        )
        .withColumn("forecast", fill_null(F.avg(winsorised).over(hour_window), 0.0))
        .filter(is_future)
        .drop("usual")
    )
