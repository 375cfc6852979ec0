"""Byte-level BPE encoding and decoding with the tiktoken library.

The vocabulary is a local rank file: a base64 token and its rank per line. The
session's driver reads it once and sends its bytes (about a megabyte) to the
tasks. Token ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from tidepool.llm.staging import add_column

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Texts longer than this many characters are encoded piece by piece.
PIECE_CHARS = 200_000
# The split pattern always ends a match between a visible character and a
# space or line end, and never looks back across that place.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")

# White space, as the split pattern knows it, in runs too long for its look ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")


@lru_cache(maxsize=4)
def load_encoding(rank_bytes: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per Python worker."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_bytes.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters, cut only where the
    pieces' tokens are the whole text's tokens. A text without such a place
    stays whole."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The token ids of ``text`` without special tokens; none for null."""
    text, parts, start = text or "", [], 0
    for run in LONG_SPACE.finditer(text):
        # One match of the pattern, which leaves the last character to what follows.
        end = run.end() if run.end() == len(text) else run.end() - 1
        parts += _encode_pieces(encoding, text[start:run.start()])
        parts.append(np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32))
        start = end
    parts += _encode_pieces(encoding, text[start:])
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _encode_pieces(encoding: tiktoken.Encoding, text: str) -> list[np.ndarray]:
    return [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text)]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, text: str, rank_file: str, column: str = "token_ids") -> DataFrame:
    """``df`` with the packed token ids of each text. Null and empty texts give
    no ids."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def prepare() -> Callable[[str | None], bytes]:
        encoding = load_encoding(ranks.value)
        return lambda t: encode_text(encoding, t).astype("<u4").tobytes()

    return add_column(df, text, column, BinaryType(), prepare)


def decode(df: DataFrame, ids: str, rank_file: str, column: str = "decoded") -> DataFrame:
    """``df`` with the raw bytes that packed token ids stand for; null ids give
    no bytes."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def prepare() -> Callable[[bytes | None], bytes]:
        encoding = load_encoding(ranks.value)
        return lambda packed: encoding.decode_bytes(np.frombuffer(packed or b"", "<u4").tolist())

    return add_column(df, ids, column, BinaryType(), prepare)
