"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

As in the GPT-2 family, a piece is a contraction, a run of letters, digits or symbols with an
optional leading space, or whitespace. A few pieces make up most of a corpus, so each block of
texts is split with vectorized operations and each distinct piece is encoded only once.
"""

import re
import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from tonearm.llm.words import flatten_texts

# Pieces up to this size use the vectorized path. The rare longer ones are encoded individually.
SHORT_PIECE_BYTES = 32

# Letters and digits added after Unicode 16, which the tokenizer libraries don't support yet.
_NEWER_UNICODE_RANGES = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CHARS = "".join(
    re.sub(r"\w+", lambda match: chr(int(match[0], 16)), _NEWER_UNICODE_RANGES).split()
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SIGN, _LETTER, _DIGIT, _SPACE = range(4)


class Pieces(NamedTuple):
    """Dictionary-encoded pieces of a block of texts.

    Text ``t`` consists of the ``distinct`` pieces at indices ``order[bounds[t]:bounds[t + 1]]``.
    """

    distinct: pa.Array
    order: np.ndarray
    bounds: np.ndarray


def pretokenize(texts: pa.Array) -> Pieces:
    """Split valid UTF-8 texts into pieces. Nulls are treated as empty strings."""
    data, offsets = flatten_texts(texts.fill_null(""))
    piece_offsets = np.flatnonzero(_piece_start_mask(data, offsets))
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(piece_offsets) - 1, buffers
    ).dictionary_encode()
    return Pieces(
        pieces.dictionary,
        pieces.indices.to_numpy(),
        np.searchsorted(piece_offsets, offsets),
    )


def _piece_start_mask(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of piece starts, with one entry per byte plus one for the end of the data."""
    byte_values = np.frombuffer(data + b"\0", np.uint8)
    char_classes = _classify_bytes(data)
    is_text_start = np.zeros(len(byte_values), bool)
    is_text_start[offsets] = True
    is_start = is_text_start.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run that is followed by non-whitespace. If it
    # is a plain space, it becomes part of the next piece.
    after_space = (
        np.flatnonzero((char_classes == _SPACE) & is_start[1:] & ~is_text_start[1:]) + 1
    )
    last_space = after_space - 1
    is_start[after_space] = byte_values[last_space] != ord(" ")
    while (is_continuation := byte_values[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation
    is_start[last_space] = True

    apostrophes = np.flatnonzero(is_start & (byte_values == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(contraction[1:], start=1):
            matches = matches[
                (byte_values[matches + i] == byte) & ~is_text_start[matches + i]
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    table = _character_class_table()
    byte_values = np.frombuffer(data, np.uint8)
    char_classes = np.frombuffer(data.translate(table[:256].tobytes()), np.uint8).copy()
    non_ascii = np.flatnonzero(byte_values >= 0x80)
    code_points = np.frombuffer(
        byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[non_ascii] = table[code_points][
        np.cumsum(byte_values[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


@cache
def _character_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), _SIGN, np.uint8)
    patterns = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _SPACE: r"\p{White_Space}"}
    for char_class, pattern in patterns.items():
        for run in regex.finditer(f"{pattern}+", characters):
            table[run.start() : run.end()] = char_class
    for run in re.finditer(f"[{_NEWER_UNICODE_CHARS}]+", characters):
        table[run.start() : run.end()] = _SIGN
    return table
