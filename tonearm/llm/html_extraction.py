"""Extract the main text of web pages as the maximum-scoring contiguous token range.

Words score positive and tags negative, so the article is the range with dense text and little
markup, which a single linear scan finds. See Pasternack and Roth, "Extracting article text from
the web with maximum subsequence segmentation" (WWW 2009).

Weights are learned from labelled pages, which are plentiful in a crawl: those with an
``<article>`` or ``<main>`` content marker. Spark counts how often each token kind occurs inside
the article. The weights are then applied to every page, marked or not. A marker adds only a small
bonus, so the main text may fall outside it or span several markers.
"""

import html as entities
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import limit_batch_bytes, make_row_udf
from tonearm.llm.page_tokens import (
    FURNITURE,
    INLINE_TAGS,
    INSET,
    LINK_TEXT,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    TEXT,
    Page,
    find_bare_text_indices,
    parse_page,
)

# Keyed by context, then by token kind. The size is fixed because unlisted tags share one kind.
Weights = dict[str, dict[str, float]]

_INSIDE, _OUTSIDE = "inside", "outside"
_ANYWHERE, _BARE = "anywhere", "bare"
_OTHER_TAG, _BARE_TEXT = "#box", "#bare"

# Prior probability that each token kind is inside an article, and the prior's pseudo-count.
_PRIOR_SHARES = {
    **dict.fromkeys(INLINE_TAGS | PARAGRAPH_TAGS, 0.97),
    **dict.fromkeys([*LIST_TAGS, "a", INSET], 0.9),
    **dict.fromkeys([FURNITURE, _OTHER_TAG], 0.15),
    TEXT: 0.9,
    LINK_TEXT: 0.1,
}
_PRIOR_BARE_SHARE = 0.1
_PRIOR_TOKENS = 200
# Clamp the estimates so that words always score above zero and tag penalties are nonzero but finite.
_WORD_SHARE_RANGE = (0.001, 1.0)
_TAG_SHARE_RANGE = (0.1, 0.999)
_TAG_SCALE = 4.0
# A page has no main text unless some range scores above roughly half of one article word.
_MIN_SCORE = 0.5
# Bonus, worth about ten words, for a range that starts and ends on content marker boundaries.
_CONTENT_MARKER_BONUS = 10.0

_OVERLONG_CHAR_REF = re.compile(r"&#0*+(\d{0,8}+)\d*+(?<=\d{9})")


def learn_weights(pages_df: DataFrame) -> Weights:
    """Learn weights from ``html`` pages with a content marker, falling back to the priors."""
    limit_batch_bytes(pages_df.sparkSession)
    counts_df = pages_df.select(F.make_valid_utf8("html").alias("html")).mapInArrow(
        _count_token_kinds, "kind string, inside long, outside long"
    )
    totals = counts_df.groupBy("kind").agg(F.sum("inside"), F.sum("outside")).collect()
    return weights_from_counts(
        {kind: (inside, outside) for kind, inside, outside in totals}
    )


def weights_from_counts(counts: dict[str, tuple[int, int]]) -> Weights:
    """Compute weights from each token kind's counts inside and outside articles."""
    default_weights = {
        kind: _token_weight(kind, *counts.get(kind, (0, 0)), prior)
        for kind, prior in _PRIOR_SHARES.items()
    }
    bare_weight = _token_weight(
        TEXT, *counts.get(_BARE_TEXT, (0, 0)), _PRIOR_BARE_SHARE
    )
    return {_ANYWHERE: default_weights, _BARE: {TEXT: bare_weight}}


def extract_main_text(pages_df: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace ``text`` with the main text of each full ``html`` page, one block per line.

    Menus, ads, comments and other declared boilerplate are removed even inside the article.
    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Null or empty pages, and pages without main text, produce an empty string. Ties go to the
    first range. Duplicate rows are preserved.
    """
    text = make_row_udf(partial(main_text, weights=weights), "string")(
        F.make_valid_utf8("html")
    )
    return pages_df.drop("text").withColumn("text", text)


def main_text(html: str | None, weights: Weights) -> str:
    page = parse_page(html or "")
    start, end = _find_main_range(page, _score_tokens(page, weights))
    blocks: list[list[str]] = [[]]
    for token in page.tokens[start:end]:
        if token.ends_block:
            blocks.append([])
        elif token.text:
            blocks[-1].append(_unescape_html(token.text))
    lines = (" ".join("".join(block).split()) for block in blocks if block)
    return "\n".join(filter(None, lines))


def max_sum_range(scores: list[float], min_score: float = 0.0) -> tuple[int, int]:
    """Return the maximum-sum range (Kadane), or an empty range if none exceeds ``min_score``."""
    best_range = (0, 0)
    best_sum = min_score
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum > best_sum:
            best_range, best_sum = (start, end), running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_range


def _token_weight(kind: str, inside: int, outside: int, prior: float) -> float:
    share = (inside + prior * _PRIOR_TOKENS) / (inside + outside + _PRIOR_TOKENS)
    is_word = kind in (TEXT, LINK_TEXT)
    min_share, max_share = _WORD_SHARE_RANGE if is_word else _TAG_SHARE_RANGE
    share = min(max(share, min_share), max_share)
    return share if is_word else _TAG_SCALE * log(share)


def _score_tokens(page: Page, weights: Weights) -> list[float]:
    """Score each token. Bare text outside a page's markers is often noise and has its own weight."""
    get_weight = weights[_ANYWHERE].get
    other_tag_weight = weights[_ANYWHERE][_OTHER_TAG]
    scores = [
        get_weight(token.kind, other_tag_weight) * token.count for token in page.tokens
    ]
    if page.marks:
        marker_starts = [marker.start for marker in page.marks]
        max_marker_ends = list(
            accumulate((marker.stop for marker in page.marks), max, initial=0)
        )
        for i in find_bare_text_indices(page.tokens):
            if i >= max_marker_ends[bisect_left(marker_starts, i)]:
                scores[i] = weights[_BARE][TEXT] * page.tokens[i].count
    return scores


def _find_main_range(page: Page, scores: list[float]) -> tuple[int, int]:
    """Find the best range, with a bonus for spanning a marker's first word to any marker's last."""
    best_range = max_sum_range(scores, _MIN_SCORE)
    text_indices = [
        i for i, token in enumerate(page.tokens) if token.text and token.count
    ]
    boundaries = []
    for marker in page.marks:
        first = bisect_left(text_indices, marker.start)
        end = bisect_left(text_indices, marker.stop)
        if first < end:
            boundaries += [
                (text_indices[first], True),
                (text_indices[end - 1] + 1, False),
            ]
    prefix_sums = [0.0, *accumulate(scores)]
    start = None
    best_sum = max(prefix_sums[best_range[1]] - prefix_sums[best_range[0]], _MIN_SCORE)
    for i, is_start in sorted(boundaries):
        if is_start:
            start = i if start is None or prefix_sums[i] < prefix_sums[start] else start
        elif (
            total := prefix_sums[i] - prefix_sums[start] + _CONTENT_MARKER_BONUS
        ) > best_sum:
            best_range, best_sum = (start, i), total
    return best_range


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str]] = Counter()
    for html in (
        html for batch in batches for html in batch["html"].to_pylist() if html
    ):
        tokens, _, article = parse_page(html)
        if article is None:
            continue
        for i, (kind, count, _, _) in enumerate(tokens):
            zone = _INSIDE if i in article else _OUTSIDE
            counts[zone, kind if kind in _PRIOR_SHARES else _OTHER_TAG] += count
        for i in find_bare_text_indices(tokens):
            counts[_INSIDE if i in article else _OUTSIDE, _BARE_TEXT] += tokens[i].count
    if kinds := sorted({kind for _, kind in counts}):
        columns = {
            zone: [counts[zone, kind] for kind in kinds] for zone in (_INSIDE, _OUTSIDE)
        }
        yield pa.record_batch({"kind": kinds} | columns)


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits. Truncate to eight, which is still beyond
    # the Unicode range.
    return entities.unescape(_OVERLONG_CHAR_REF.sub(r"&#0\1", text))
