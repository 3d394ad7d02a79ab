"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrays import Ragged, sizes_to_offsets, make_struct_array, to_blobs
from logloom.llm.frames import utf8, with_arrow_columns
from logloom.llm.pre_tokens import PRE_TOKEN_PATTERN, split_at_safe_boundaries


class ByteBpe:
    """A byte-level BPE tokeniser backed by a tiktoken rank file, which is read on the driver and broadcast.

    Texts longer than ``piece_chars`` characters are encoded in pieces, which produces the same token ids.
    Rows are processed independently, so document ids, duplicate rows and other columns pass through unchanged.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, piece_chars: int = 2**15
    ):
        self._rank_lines = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
        self._piece_chars = piece_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` for the full ``text``, and ``packed_ids``, the same ids as little-endian 32-bit integers.

        Null or empty text produces no tokens. Special token strings are encoded as ordinary text, and invalid
        UTF-8 is replaced with U+FFFD.
        """
        return with_arrow_columns(
            docs, self._encode_batch, "token_ids ARRAY<INT>, packed_ids BINARY", utf8()
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded``, the raw bytes of ``token_ids``, which may start or end within a multi-byte character.

        The result is null if the list is null, or contains a null or an out-of-vocabulary id.
        """
        return with_arrow_columns(
            df, self._decode_batch, "decoded BINARY", F.col("token_ids")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` and ``decode`` in a single UDF, so that a task does not chain two Python workers."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            token_ids, packed_ids = self._encode_batch(texts).flatten()
            return make_struct_array(
                token_ids=token_ids,
                packed_ids=packed_ids,
                decoded=self._decode_batch(token_ids).field(0),
            )

        return with_arrow_columns(
            docs,
            encode_and_decode,
            "token_ids ARRAY<INT>, packed_ids BINARY, decoded BINARY",
            utf8(),
        )

    def _encode_batch(self, texts: pa.Array) -> pa.StructArray:
        ids = [
            np.concatenate(list(self._encode_pieces(text.decode(errors="replace"))))
            for text in texts.to_pylist()
        ]
        id_lists = Ragged(
            np.concatenate(ids).astype("<i4"), sizes_to_offsets(list(map(len, ids)))
        )
        return make_struct_array(
            token_ids=pa.ListArray.from_arrays(id_lists.offsets, id_lists.values),
            packed_ids=to_blobs(id_lists),
        )

    def _encode_pieces(self, text: str) -> Iterator[np.ndarray]:
        for piece in split_at_safe_boundaries(text, self._piece_chars):
            if len(piece) <= 2 * self._piece_chars:
                pattern, parts = PRE_TOKEN_PATTERN.pattern, [piece]
            else:
                # A very long run of one character class would overflow the stack in tiktoken's regex engine.
                pattern, parts = r"[\s\S]+", PRE_TOKEN_PATTERN.findall(piece)
            encoding = _build_encoding(self._rank_lines.value, pattern)
            yield from (
                encoding.encode_to_numpy(part, disallowed_special=()) for part in parts
            )

    def _decode_batch(self, id_lists: pa.ListArray) -> pa.StructArray:
        encoding = _build_encoding(self._rank_lines.value, PRE_TOKEN_PATTERN.pattern)

        def decode(ids: np.ndarray) -> bytes | None:
            try:
                return encoding.decode_bytes(ids.tolist())
            except (KeyError, OverflowError):
                return None

        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        return make_struct_array(
            decoded=pa.array(
                list(map(decode, _as_ragged(id_lists))), pa.binary(), mask=is_null
            )
        )


def _as_ragged(id_lists: pa.ListArray) -> Ragged:
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return Ragged(id_lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes))


@lru_cache(maxsize=4)
def _build_encoding(rank_lines: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_lines.splitlines())
    }
    return tiktoken.Encoding(
        "byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
