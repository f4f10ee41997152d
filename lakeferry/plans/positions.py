"""Store and read the offsets for resuming a topic after a full load covers its older messages."""

from datetime import date

from pyspark.sql import DataFrame

from lakeferry.lake.layout import Lake
from lakeferry.operators.topic_checks import find_resume_offsets


def store_positions(
    lake: Lake, topic: str, messages: DataFrame, loaded_until: date
) -> DataFrame:
    """Store and return each topic partition's first offset sent on or after ``loaded_until``."""
    lake.positions.store({topic: find_resume_offsets(messages, loaded_until)})
    return lake.positions.read(topic).drop("topic")


def read_stored_offsets(lake: Lake, topic: str) -> dict[int, int]:
    """Return the stored resume offsets by partition, for use as a load's ``stream_start``."""
    if not lake.positions.has(topic):
        raise LookupError(f"no positions are stored for {topic}")
    return dict(
        lake.positions.read(topic).select("topic_partition", "resume_offset").collect()
    )
