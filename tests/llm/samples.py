"""Synthetic text samples. All addresses, numbers and credentials here are fake test data."""

import hashlib
import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñu".split()


def prose(seed: int, count: int) -> str:
    """Generate ``count`` random words; texts from different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count))


def replace_words(text: str, seed: int, count: int) -> str:
    """Replace ``count`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), count):
        words[position] = f"new{seed}at{position}"
    return " ".join(words)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add literal columns to ``docs``, each with its own name as its value."""
    return docs.withColumns({name: F.lit(name) for name in names})


def stored(folder: Path, **tables: DataFrame) -> str:
    """Write each table to ``<name>.parquet`` in ``folder`` and return the folder path."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


TEXT_SUFFIX = "ann@mail.example.org token = 'abcdefgh1234' under the MIT License."
LONG_TEXT = f"{prose(1, 150_000)} {TEXT_SUFFIX}"

# Nulls in every column, texts without words, duplicate rows, a duplicate ID and a very long text.
EDGE_CASE_ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "en"),
    (4, f"{prose(2, 40)} {TEXT_SUFFIX}", "en"),
    (4, f"{prose(2, 40)} {TEXT_SUFFIX}", "en"),
    (4, prose(3, 40), "en"),
    (None, f"{prose(2, 40)} {TEXT_SUFFIX}", None),
    (None, prose(4, 30), "de"),
    (None, None, None),
    (5, f"😀 İÉ\xa0\u2003\x1c\x00\x85 漢字 K {TEXT_SUFFIX}", "zh"),
    (6, LONG_TEXT, "en"),
]
