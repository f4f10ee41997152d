"""Test that operators that persist or number rows give the same result under task retries."""

import pytest

from lakeferry.llm.near_duplicates import near_duplicate_groups
from lakeferry.llm.phrase_index import PhraseIndex
from lakeferry.llm.secrets import RULES, SecretLedger
from lakeferry.llm.sharding import assign_shards
from tests.support import to_multiset, collect_multiset
from tests.test_retries import fail_first_attempt


@pytest.fixture
def docs(spark):
    """Return 40 documents: four copies each of ten distinct texts."""
    return fail_first_attempt(
        spark.range(0, 40, 1, 2).selectExpr("id doc_id", "'text ' || id % 10 text")
    )


def test_near_duplicate_groups(docs):
    result = near_duplicate_groups(docs)
    assert collect_multiset(result, "doc_id", "component_id") == to_multiset(
        *((n, n % 10) for n in range(40))
    )


def test_shard_assignment(docs):
    result = assign_shards(docs, 4).select("doc_id", "shard", "slot")
    assert collect_multiset(result) == to_multiset(
        *((n, *divmod(n, 10)) for n in range(40))
    )


def test_postings_and_ledger_entries_are_written_once(spark, docs, tmp_path):
    assert PhraseIndex.build(docs, str(tmp_path / "index")).postings.count() == 80
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    ledger.update(docs)
    assert ledger.entries().count() == 10 * len(RULES)
