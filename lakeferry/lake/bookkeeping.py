"""Internal metadata columns that lake tables hide from readers."""

# The commit that introduced the row, and the partition and offset of its source message, if any.
COMMIT_COLUMN = "_lake_commit"
POSITION_COLUMNS = {
    "topic_partition": "_lake_topic_partition",
    "topic_offset": "_lake_topic_offset",
}
# Records how a row was repaired; retained until a regular change overwrites the row.
REPAIR_COLUMN = "_lake_repair"

BOOKKEEPING_COLUMNS = (COMMIT_COLUMN, *POSITION_COLUMNS.values(), REPAIR_COLUMN)
