"""Archive the raw messages of a topic before its retention policy deletes them."""

from pyspark.sql import DataFrame

from lakeferry.functions.times import day_of
from lakeferry.lake.layout import Lake
from lakeferry.sources.versioned import VersionedTable
from lakeferry.streaming.runner import RUN_ONCE, StreamOptions, run_stream


def archive_topic(
    lake: Lake, name: str, messages: DataFrame, options: StreamOptions = RUN_ONCE
) -> VersionedTable:
    """Append streamed ``messages``, including malformed ones, to table ``name`` exactly once."""
    archive = lake.plain_table(name, "sent_day")
    dated_df = messages.withColumn("sent_day", day_of("sent_at"))
    run_stream(
        dated_df, archive, archive.folder / "checkpoints/topic", archive.append, options
    )
    return archive
