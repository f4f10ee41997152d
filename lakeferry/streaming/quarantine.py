"""Quarantine (dead-letter) table for messages that could not be applied, and their reprocessing."""

from collections.abc import Collection

from lakeferry.lake.bookkeeping import POSITION_COLUMNS
from lakeferry.lake.layout import Lake
from lakeferry.lake.table import LakeTable
from lakeferry.operators.wire import (
    POSITION,
    get_invalid_messages,
    get_valid_records,
    decode_and_validate,
)
from lakeferry.sources.versioned import ROWS
from lakeferry.spec import MergeRule, TableSpec, month_rule
from lakeferry.workspace import checkpoint_eagerly


def get_quarantine_table(lake: Lake, spec: TableSpec) -> LakeTable:
    """Return the table of invalid messages for the topic of ``spec``, created on first write."""
    return lake.table(
        TableSpec(
            name=f"{spec.name}_quarantine",
            database=spec.database,
            key=POSITION,
            ordering="sent_at",
            partition="sent_month",
            derived_partition=month_rule("sent_at"),
            rule=MergeRule.INSERT_ONLY,
        )
    )


def reprocess_quarantined(
    lake: Lake, spec: TableSpec, expendable: Collection[str] = ()
) -> LakeTable:
    """Upsert the quarantined messages that can now be decoded, and leave the rest in quarantine.

    Uses the latest schema and reads malformed values in ``expendable`` fields as null. The target
    table is committed first, so a failure between the commits only reprocesses the same messages.
    """
    if spec.rule is MergeRule.ARRIVAL_WINS:
        raise ValueError(
            f"old messages would overwrite newer rows of {spec.qualified_name}"
        )
    required_columns = set(spec.roles).intersection(expendable)
    if required_columns:
        raise ValueError(
            f"the table cannot do without: {', '.join(sorted(required_columns))}"
        )

    table = lake.table(spec)
    quarantine = get_quarantine_table(lake, spec)
    if not quarantine.storage.exists():
        return table
    commit = quarantine.storage.existing_commit()
    schema = lake.registry.columns(spec.qualified_name)
    decoded_df = checkpoint_eagerly(
        decode_and_validate(
            quarantine.read(commit.number), schema, spec.key, expendable
        )
    )
    table.upsert(get_valid_records(decoded_df).withColumnsRenamed(POSITION_COLUMNS))
    table.sync_catalog()

    invalid_df = quarantine.prepared(get_invalid_messages(decoded_df), commit)
    quarantine.publish(
        commit, "release", {ROWS: commit.rows.only(()).plus(invalid_df, POSITION)}
    )
    return table
