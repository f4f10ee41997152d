"""Daily exchange rates and USD-to-yuan conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.times import day_of
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.latest import get_latest_per_key, get_latest_with_aggregates
from lakeferry.workspace import checkpoint_eagerly

DOLLAR = "USD"

_QUOTE_ORDER_COLUMNS = ["updatetime", "rate_id"]


def _with_rate_day(rates: DataFrame) -> DataFrame:
    return rates.dropna(subset="updatetime").withColumn(
        "rate_day", day_of("updatetime")
    )


def closing_quotes(rates: DataFrame) -> DataFrame:
    """Return the latest quote per ``rate_name`` and ``rate_day``, with the count in ``quotes``."""
    group_cols = ["rate_name", "rate_day"]
    closing_df = get_latest_with_aggregates(
        _with_rate_day(rates), group_cols, _QUOTE_ORDER_COLUMNS, quotes=F.count("*")
    )
    return closing_df.select(
        *group_cols, "rate_id", "rate_code", "ratecn", "updatetime", "quotes"
    )


def closing_dollar_rates(rates: DataFrame) -> DataFrame:
    """Return the closing USD quotes as ``part_dt`` and ``ratecn``.

    A day has multiple rows if several rate names have a closing quote in USD.
    """
    usd_quotes = closing_quotes(rates).filter(F.col("rate_code") == DOLLAR)
    return usd_quotes.select(F.col("rate_day").alias("part_dt"), "ratecn")


def with_last_dollar_rate(
    df: DataFrame, as_of_date: Column, rates: DataFrame
) -> DataFrame:
    """Add ``rate_id``, ``rate_day`` and ``ratecn`` from the latest valid USD quote.

    Only quotes on or before ``as_of_date`` apply. Each closing quote is forward-filled until the
    next one, which turns the as-of join into an equi-join. The intermediate rate tables have at
    most one row per calendar day.
    """
    valid_quotes = _with_rate_day(rates).filter(
        (F.col("rate_code") == DOLLAR) & (F.col("ratecn") > 0)
    )
    closing_df = checkpoint_eagerly(
        get_latest_per_key(valid_quotes, ["rate_day"], _QUOTE_ORDER_COLUMNS).select(
            "rate_id", "rate_day", "ratecn"
        )
    )
    last_valid_date = F.coalesce(
        F.lead("rate_day").over(Window.orderBy("rate_day")) - 1, "rate_day"
    )
    date_ranges = closing_df.withColumn("_day", F.sequence("rate_day", last_valid_date))
    daily_rates = date_ranges.withColumn("_day", F.explode("_day"))
    last_quote_date = closing_df.select(F.max("rate_day")).scalar()
    keyed_df = df.withColumn(
        "_day",
        F.when(as_of_date > last_quote_date, last_quote_date).otherwise(as_of_date),
    )
    return lookup_join(keyed_df, daily_rates, ["_day"]).drop("_day")


def convert_to_yuan(usd_amount: Column) -> Column:
    """Convert a USD amount to yuan using ``ratecn``, returning null if the rate is zero or null."""
    return F.try_divide(usd_amount.cast("double"), F.col("ratecn").cast("double"))
