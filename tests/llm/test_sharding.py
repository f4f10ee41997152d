"""Test shard assignment against a reference prefix sum over the sorted rows."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from lakeferry.llm.queries import balanced_shards
from lakeferry.llm.sharding import assign_shards, write_shards
from lakeferry.session import changed_settings
from tests.llm.samples import EDGE_CASE_ROWS, stored, with_extra_columns
from tests.support import to_multiset, collect_multiset


@pytest.fixture(autouse=True)
def many_ranges_and_batches(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with changed_settings(spark, settings):
        yield


def expected_shards(rows) -> list[tuple]:
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in rows]
    doc_stats = [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in encoded_rows]
    total_size = sum(row[1] for row in doc_stats)
    offset = 0
    slots = Counter()
    result = []
    for row in sorted(doc_stats, key=lambda row: (row[0] is not None, row[0], row[2])):
        shard = (2 * offset + row[1]) * 16 // (2 * total_size)
        result.append((*row, "bytes", shard, slots[shard], None, offset))
        slots[shard] += 1
        offset += row[1]
    return result


def test_corpus_is_split_into_balanced_shards(spark, folder, corpus):
    result = balanced_shards(spark, folder)
    assert collect_multiset(result) == to_multiset(*expected_shards(corpus))
    sizes = [size for _, size in result.groupBy("shard").sum("size").collect()]
    max_doc_size = max(len(text.encode()) + 1 for _, text in corpus)
    assert len(sizes) == 16 and all(
        abs(size - sum(sizes) / 16) <= max_doc_size for size in sizes
    )


def test_handles_edge_case_rows_and_row_larger_than_shard(spark, odd_docs, tmp_path):
    result = balanced_shards(spark, stored(tmp_path, documents=odd_docs))
    assert collect_multiset(result) == to_multiset(*expected_shards(EDGE_CASE_ROWS))


def test_duplicate_rows_are_distributed_evenly(spark):
    docs = spark.range(0, 1200, 1, 6).select(
        F.lit(1).alias("doc_id"), F.lit("same").alias("text")
    )
    result = assign_shards(docs, 4)
    assert collect_multiset(result, "shard", "slot") == to_multiset(
        *(divmod(rank, 300) for rank in range(1200))
    )


def test_write_shards_preserves_rows_with_column_name_collisions(
    spark, texts, tmp_path
):
    docs = with_extra_columns(texts(*"abcdef"), "rank", "part", "Shard")
    path = str(tmp_path / "shards")
    assert collect_multiset(write_shards(docs, path, 3)) == to_multiset(
        (0, 2, 4), (1, 2, 4), (2, 2, 4)
    )
    assert collect_multiset(
        spark.read.parquet(f"{path}/shard=1"), "slot", "text", "rank", "part"
    ) == to_multiset((0, "c", "rank", "part"), (1, "d", "rank", "part"))


def test_empty_input_produces_no_shards(texts, tmp_path):
    assert write_shards(texts(), str(tmp_path / "shards"), 3).count() == 0
