"""Byte-level BPE encoding of text to token ids, and decoding back to bytes.

Each distinct piece is encoded with the `prefix_table` algorithm, and Arrow gathers the ids for a
whole block of texts at once. The vocabulary is broadcast, so there is no shuffle.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import (
    to_struct_array,
    limit_batch_bytes,
    make_text_udf,
    with_struct_fields,
)
from tonearm.llm.pieces import SHORT_PIECE_BYTES, pretokenize
from tonearm.llm.prefix_arrays import PrefixArrays
from tonearm.llm.prefix_table import PrefixEncoder
from tonearm.llm.vocabulary import read_ranks
from tonearm.llm.words import counts_to_offsets
from tonearm.operators.columns import with_computed

_BLOCK_BYTES = 8 * 1024**2


def encode(docs: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Add or replace ``token_ids`` by encoding ``text`` with the ranks in a ``.tiktoken`` file.

    There are no special tokens. Null text is treated as empty and produces no ids. Nothing is
    truncated, and duplicate rows are preserved. Invalid UTF-8 is encoded as U+FFFD.
    """
    encode_udf = make_text_udf(
        _build_codec(docs, ranks_file).encode_block, "array<int>", _BLOCK_BYTES
    )
    return with_computed(
        docs.drop("token_ids"), "token_ids", encode_udf(F.make_valid_utf8("text"))
    )


def round_trip(
    docs: DataFrame, ranks_file: str | Path, packed: bool = False
) -> DataFrame:
    """Run `encode` and `decode` in a single pass, which needs half as many Python workers.

    If ``packed`` is true, each row's ids are one binary value of little-endian uint32 integers,
    the format that training jobs read.
    """
    kernel = partial(_build_codec(docs, ranks_file).round_trip_block, packed=packed)
    return_type = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    round_trip_udf = make_text_udf(kernel, return_type, _BLOCK_BYTES)
    return with_struct_fields(docs, round_trip_udf(F.make_valid_utf8("text")))


def decode(df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids`` to bytes.

    The result is binary because a partial token sequence may end in the middle of a character. It
    is null if the array is null or contains a null or unknown id.
    """
    codec = _build_codec(df, ranks_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode_block, batches)

    limit_batch_bytes(df.sparkSession)
    decoded = F.arrow_udf(decode_batches, "binary")(
        F.col("token_ids").try_cast("array<int>")
    )
    return df.drop("decoded").withColumn("decoded", decoded)


def _build_codec(df: DataFrame, ranks_file: str | Path) -> "_Codec":
    ranks = read_ranks(ranks_file)
    broadcast = df.sparkSession.sparkContext.broadcast
    return _Codec(broadcast(ranks), broadcast(PrefixArrays(ranks)))


class _Codec:
    """Encodes and decodes blocks of texts."""

    def __init__(self, ranks: Broadcast, prefix_arrays: Broadcast):
        self._ranks, self._arrays = ranks, prefix_arrays

    def encode_block(self, texts: pa.Array) -> pa.Array:
        distinct_pieces, piece_indices, offsets = pretokenize(texts)
        encoded = self._encode_pieces(distinct_pieces).take(piece_indices)
        return pa.ListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)

    def decode_block(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def round_trip_block(self, texts: pa.Array, packed: bool) -> pa.Array:
        ids = id_lists = self.encode_block(texts)
        if packed:
            ids = pa.array(
                [
                    row_ids.values.to_numpy().astype("<u4").tobytes()
                    for row_ids in id_lists
                ]
            )
        return to_struct_array(
            {"token_ids": ids, "decoded": self.decode_block(id_lists)}
        )

    @cached_property
    def _prefix_encoder(self) -> PrefixEncoder:
        return PrefixEncoder(self._ranks.value)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null sentinel for unknown ids."""
        id_to_token = {rank: token for token, rank in self._ranks.value.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_long = pc.binary_length(pieces).to_numpy() > SHORT_PIECE_BYTES
        encoded_short = self._arrays.value.encode(pieces.filter(~is_long))
        encoded_long = [
            self._prefix_encoder.encode(piece)
            for piece in pieces.filter(is_long).to_pylist()
        ]
        indices = (
            np.where(
                is_long, len(encoded_short) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        return pa.concat_arrays(
            [encoded_short, pa.array(encoded_long, encoded_short.type)]
        ).take(indices)
