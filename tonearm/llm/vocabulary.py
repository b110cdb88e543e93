"""Load the vocabularies of byte-level BPE tokenizers.

Files are read on the driver and then broadcast, so executors don't need access to them.
"""

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Caps the broadcast size. Vocabularies of a million tokens fit within this limit.
MAX_FILE_BYTES = 64 * 1024**2
# Sentinel rank for pairs that can't be merged; greater than any real rank.
NO_MERGE_RANK = 2**31 - 1


class PairTable:
    """A vectorized lookup table keyed by pairs of ids."""

    _ODD_FACTOR = 2**31 + 0x3C6EF35F

    def __init__(self, values: dict[tuple[int, int], int]):
        self._keys = pd.Index(
            self._key(*np.array([*values], np.int64).reshape(-1, 2).T)
        )
        self._values = np.array([*values.values(), NO_MERGE_RANK])

    def get(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the value of each pair, or `NO_MERGE_RANK` if the pair is missing."""
        return self._values[self._keys.get_indexer(self._key(left_ids, right_ids))]

    def _key(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids * np.int64(self._ODD_FACTOR) + right_ids


class MergeList(NamedTuple):
    """The rank of each mergeable symbol pair, and the special tokens, which are never split."""

    ranks: dict[tuple[bytes, bytes], int]
    special_tokens: list[str]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(folder, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also token ids."""
    lines = (line.split() for line in _read(path).splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single bytes.")
    return ranks


def read_merges(path: str | Path) -> MergeList:
    """Read merges from a ``tokenizers`` JSON file. Raise unless it is plain byte-level BPE."""
    tokenizer = json.loads(_read(path))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_features = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(token["content"].split() != [token["content"]] for token in added_tokens),
    ]
    if any(unsupported_features):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    byte_decoder = _byte_alphabet()
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    ranks = {
        tuple(symbol.translate(byte_decoder).encode("latin-1") for symbol in pair): rank
        for rank, pair in enumerate(pairs)
    }
    return MergeList(ranks, [token["content"] for token in added_tokens])


def _read(path: str | Path) -> bytes:
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    return Path(path).read_bytes()


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 to the non-printing Latin-1 bytes they encode in JSON files."""
    non_printing = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printing, start=0x100))
