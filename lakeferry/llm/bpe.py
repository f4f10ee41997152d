"""Byte-level BPE tokenization with tiktoken, using a local rank file and no special tokens."""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, column
from lakeferry.llm.documents import apply_text_udf, make_arrow_udf

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32 * 1024 * 1024

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a character that always ends a pre-token: the last one before whitespace, or the last in
# a run of letters or digits. The split pattern has no lookbehind, so splitting here does not
# change the encoding. Only character classes that are stable across Unicode versions are used.
SAFE_BOUNDARY = (
    r"\P{White_Space}(?=[\t-\r ])|[A-Za-z](?=[!-@\[-`{-~])|[0-9](?=[!-/:-~])"
)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer with column functions for encoding and decoding.

    Text longer than ``chunk_chars`` is encoded in chunks that end at a ``safe_boundary`` of
    ``pattern``. This bounds tiktoken's memory usage without changing the token ids.
    """

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN
    safe_boundary: str = SAFE_BOUNDARY
    chunk_chars: int = 32_768

    @classmethod
    def load(cls, path: str | Path | None = None, **options) -> "ByteBpe":
        """Read a rank file, by default from ``$TOKENIZER_DIR``; tasks get a copy of its content."""
        if path is None:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise ValueError(
                    f"give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR}"
                )
            path = Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        return cls(Path(path).read_bytes(), **options)

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode the full text as token ids; null or empty text yields an empty array."""
        return apply_text_udf(self._in_task(_Codec.encode), "array<int>", text)

    def count(self, text: ColumnOrName = "text") -> Column:
        """Count the tokens that :meth:`encode` produces without transferring the ids to the JVM."""
        return apply_text_udf(self._in_task(_Codec.count), "long", text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ``ids`` to raw bytes, which may end with an incomplete UTF-8 sequence.

        The result is null if ``ids`` is null or contains a null or out-of-vocabulary id.
        """
        return make_arrow_udf(self._in_task(_Codec.try_decode), "binary")(column(ids))

    def round_trip(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of ``packed_ids`` (little-endian int32) and their ``decoded`` bytes."""
        return apply_text_udf(
            self._in_task(_Codec.round_trip), "packed_ids binary, decoded binary", text
        )

    def _in_task(self, method: Callable) -> Callable[[], Callable]:
        settings = (self.rank_file, self.pattern, self.safe_boundary, self.chunk_chars)
        return lambda: partial(method, _Codec(*settings))


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each document in full, adding the ``token_ids`` and ``n_tokens`` columns."""
    ids = tokenizer.encode()
    return docs.withColumns({"token_ids": ids, "n_tokens": F.size(ids).cast("long")})


class _Codec:
    """A per-task tokenizer instance."""

    def __init__(
        self, rank_file: bytes, pattern: str, boundary: str, chunk_chars: int
    ) -> None:
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = self._encoding_by(pattern)
        self._unsplit_encoding = None
        self._pieces = regex.compile(pattern)
        self._boundary = regex.compile(boundary)
        self._chunk_chars = chunk_chars

    def encode(self, text: bytes) -> np.ndarray:
        chunks = [np.array(ids, "<i4") for ids in self._encode_chunks(text)]
        return np.concatenate(chunks) if chunks else np.empty(0, "<i4")

    def count(self, text: bytes) -> int:
        return sum(map(len, self._encode_chunks(text)))

    def try_decode(self, ids: Sequence[int | None] | None) -> bytes | None:
        if ids is None or None in ids:
            return None
        try:
            return self._encoding.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def round_trip(self, text: bytes) -> tuple[bytes, bytes]:
        ids = self.encode(text)
        return ids.tobytes(), self._encoding.decode_bytes(ids.tolist())

    def _encode_chunks(self, data: bytes) -> Iterator[list[int]]:
        text, start = data.decode(errors="replace"), 0
        while start < len(text):
            boundary = self._boundary.search(text, start + self._chunk_chars)
            end = boundary.end() if boundary else len(text)
            if end - start <= 2 * self._chunk_chars:
                yield self._encoding.encode_ordinary(text[start:end])
            else:
                yield self._encode_piecewise(text[start:end])
            start = end

    def _encode_piecewise(self, text: str) -> list[int]:
        """Pre-tokenize in Python, as tiktoken's regex overflows its stack on very long matches."""
        self._unsplit_encoding = self._unsplit_encoding or self._encoding_by(r"(?s).+")
        encode = self._unsplit_encoding.encode_ordinary
        return [
            token for piece in self._pieces.finditer(text) for token in encode(piece[0])
        ]

    def _encoding_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
