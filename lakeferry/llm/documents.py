"""Helpers for building document keys, applying text UDFs, and joining results to documents."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from lakeferry.functions.columns import ColumnOrName, column, fill_null
from lakeferry.operators.joins import lookup_join
from lakeferry.workspace import unique_name

DOCUMENT_KEY = ["doc_id", "text_hash"]

_ROWS_PER_CHUNK = 128


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return fill_null(text, "")


def content_hash() -> Column:
    """Return the SHA-256 of the text, which is the same for exact duplicates."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def document_key() -> dict[str, Column]:
    """Return the ``DOCUMENT_KEY`` expressions, which distinguish documents even if ids repeat."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64(text_or_empty())}


def isolate_inputs(docs: DataFrame, **inputs: Column) -> DataFrame:
    """Add ``inputs`` as named columns, aliasing the columns of ``docs`` to avoid collisions."""
    aliased = (
        column(name).alias(f"_carried_{index}")
        for index, name in enumerate(docs.columns)
    )
    return docs.select(*aliased, *(value.alias(name) for name, value in inputs.items()))


def restore(isolated_df: DataFrame, docs: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns aliased by :func:`isolate_inputs`, followed by ``result_columns``."""
    original_columns = (
        F.col(f"_carried_{index}").alias(name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in result_columns
    )
    return isolated_df.select(*original_columns, *result_columns)


def join_on_derived_key(
    docs: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``docs``; ``join_keys`` maps key columns to expressions on ``docs``."""
    left_df = isolate_inputs(docs, **join_keys)
    joined = lookup_join(left_df, lookup_df, list(join_keys), how, nulls_match=True)
    return restore(
        joined, docs, *(name for name in joined.columns if name not in left_df.columns)
    )


def make_arrow_udf(
    factory: Callable[[], Callable], result_type: str
) -> Callable[[Column], Column]:
    """Create an element-wise Arrow UDF from a function that ``factory`` builds once per task.

    Rows are converted to Python objects in small chunks, regardless of Spark's batch size.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or factory()
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                values = batch.slice(start, _ROWS_PER_CHUNK).to_pylist()
                yield pa.array([function(value) for value in values], arrow_type)

    return F.arrow_udf(apply, spark_type)


def apply_text_udf(
    factory: Callable[[], Callable[[bytes], object]],
    result_type: str,
    text: ColumnOrName = "text",
) -> Column:
    """Apply a UDF built by :func:`make_arrow_udf` to the UTF-8 bytes of each full text."""
    return make_arrow_udf(factory, result_type)(text_or_empty(text).cast("binary"))


def with_text_fields(
    docs: DataFrame,
    factory: Callable[[], Callable[[bytes], object]],
    schema: str,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Add the columns in ``schema``, computed by a UDF from the UTF-8 bytes of each full text."""
    # Spark would inline a deterministic UDF into filters on its result and process each text twice.
    text_udf = make_arrow_udf(factory, schema).asNondeterministic()
    result_col = unique_name("result")
    df = docs.withColumn(result_col, text_udf(text_or_empty(text).cast("binary")))
    field_names = df.schema[result_col].dataType.names
    return df.withColumns({name: F.col(result_col)[name] for name in field_names}).drop(
        result_col
    )
