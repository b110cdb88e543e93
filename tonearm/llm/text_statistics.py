"""Document-level statistics for a block of texts."""

from itertools import pairwise

import numpy as np
import pandas as pd

from tonearm.llm.words import WHITE_SPACE, Words, mix_hash

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Each code point in a word has exactly one byte that is neither whitespace nor a UTF-8
# continuation byte.
_WORD_CHARACTER_STARTS = [
    b for b in range(256) if b not in WHITE_SPACE and not 0x80 <= b < 0xC0
]


def byte_histograms(words: Words) -> np.ndarray:
    """Count the occurrences of each of the 256 byte values in each text."""
    data = np.frombuffer(words.data, np.uint8)
    texts = (data[start : end - 1] for start, end in pairwise(words.offsets.tolist()))
    return np.array([np.bincount(text, minlength=256) for text in texts])


def compute_base_counts(words: Words, histograms: np.ndarray) -> dict[str, np.ndarray]:
    """Count each text's words, word code points, symbols, duplicate lines and repeated words."""
    return {
        "n_words": words.counts,
        "word_chars": histograms[:, _WORD_CHARACTER_STARTS].sum(axis=1),
        "n_symbols": histograms[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_window_words(words),
    }


def duplicate_mask(
    hashes: np.ndarray, text_indices: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Flag duplicate hashes within each text, including the first occurrence if ``first_too``."""
    keys = pd.Series(hashes ^ mix_hash(text_indices), copy=False)
    return keys.duplicated(keep=False if first_too else "first").to_numpy()


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    is_duplicate = duplicate_mask(words.span_hashes(starts, ends), text_indices)
    return np.bincount(text_indices[is_duplicate], minlength=len(words.counts))


def _count_repeated_window_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = words.run_hashes(starts, REPEAT_WINDOW)
    starts = starts[duplicate_mask(hashes, words.owners[starts], first_too=True)]
    is_covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return words.per_text(is_covered)
