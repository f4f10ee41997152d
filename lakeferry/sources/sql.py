"""Run parameterized SQL queries and save results as scratch tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import quoted
from lakeferry.sources.catalog import create_database, to_sql_literal
from lakeferry.workspace import get_shared_folder, unique_name

SCRATCH_DATABASE = "scratch"


def run_query(
    spark: SparkSession, text: str, values: Sequence = (), **tables: DataFrame
) -> DataFrame:
    """Run the SQL ``text``, binding ``values`` to ``?`` and ``tables`` to ``{name}`` placeholders.

    Values are bound as parameters, never interpolated. Passing too few raises ``ValueError``.
    """
    # Use named parameters: Spark 4.1.2 binds a list of more than four values out of order.
    params = {
        f"p{index}": _to_sql_parameter(value) for index, value in enumerate(values)
    }
    if params:
        text = f"EXECUTE IMMEDIATE {to_sql_literal(text)} USING {', '.join(f':{name}' for name in params)}"
    try:
        return spark.sql(text, args=params, **tables)
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise ValueError(
                f"the query has more than {len(values)} parameters"
            ) from error
        raise


def query_relations(
    build_sql: Callable[..., str], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Query ``relations`` through temporary views, passing the view names to ``build_sql``."""
    spark = next(iter(relations.values())).sparkSession
    views = {name: unique_name(name) for name in relations}
    try:
        for name, df in relations.items():
            df.createTempView(views[name])
        return spark.sql(build_sql(**views))
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def _to_sql_parameter(value: object) -> object:
    """Convert a naive ``datetime`` to ``TIMESTAMP_NTZ`` so the local time zone is not applied."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")
    return value


def save_scratch_table(df: DataFrame, database: str = SCRATCH_DATABASE) -> str:
    """Save ``df`` under the shared folder as a new table in ``database``; return its name."""
    spark = df.sparkSession
    location = f"{get_shared_folder(spark)}/lakeferry/{database}.db"
    create_database(spark, database, location)
    name = unique_name("result")
    identifier = f"{quoted(database)}.{name}"
    df.write.format("parquet").option("path", f"{location}/{name}").saveAsTable(
        identifier
    )
    return identifier
