"""Match many LIKE patterns against many texts without a cross join.

A text that matches a pattern must contain all of the pattern's literal substrings. Texts are
therefore indexed by n-grams of a few lengths, and each pattern is tested only against the texts
that contain its rarest n-gram. In a pattern, ``%`` matches any sequence of characters, ``_``
matches exactly one, and a backslash escapes the next character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.ranking import SortOrder, top_k_per_group
from tonearm.operators.skew import hot_keys_from_counts, salted_join
from tonearm.session import fits_broadcast, get_shuffle_partitions
from tonearm.workspace import materialize

NGRAM_LENGTHS = (1, 2, 3, 5, 8)

# N-grams are prefiltered on this many low bits of their hash, which bounds the broadcast size.
_PREFILTER_BITS = 23

_TOKEN = r"(?s)(\\?.)"
_LITERAL_RUN = r"(?:\\.|[^%_\\])++"


def like_to_regex(pattern: Column) -> Column:
    """Convert a LIKE pattern to an equivalent regular expression.

    Every ``%`` opens an atomic group, so an adversarial pattern such as ``%a%a%a%a%b`` can't cause
    catastrophic backtracking, as it would with ``like``.
    """

    def translate_token(token: Column) -> Column:
        literal = F.regexp_replace(F.right(token, F.lit(1)), r"\p{Punct}", r"\\$0")
        return (
            F.when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(literal)
        )

    body = F.array_join(
        F.transform(F.regexp_extract_all(pattern, F.lit(_TOKEN)), translate_token), ""
    )
    return F.concat(F.lit("(?s)^(?>"), body, F.lit(r"\z)"))


def top_k_like_matches(
    patterns: DataFrame,
    pattern_col: str,
    texts: DataFrame,
    text_col: str,
    order: SortOrder,
    k: int,
) -> DataFrame:
    """Return the top ``k`` matching texts for each distinct pattern, with their ``rank``."""
    index = _build_ngram_index(texts, text_col, order, k)
    rarest_ngrams = materialize(
        _select_rarest_ngrams(
            patterns.select(pattern_col).distinct(), pattern_col, index
        ),
        "anchors",
    )
    if fits_broadcast(rarest_ngrams):
        candidates = index.join(F.broadcast(rarest_ngrams), "_digest")
    else:
        candidates = _join_by_shuffle(index, rarest_ngrams, text_col)
    matches = candidates.filter(
        F.coalesce(F.contains(text_col, "_infix"), F.rlike(text_col, "_regex"))
    )
    return top_k_per_group(
        matches.select(pattern_col, *texts.columns), [pattern_col], order, k
    )


def _join_by_shuffle(
    index: DataFrame, rarest_ngrams: DataFrame, text_col: str
) -> DataFrame:
    """Prefilter the index to shuffle only the required n-grams, then join with hot keys salted."""
    hash_bucket = F.pmod("_digest", 1 << _PREFILTER_BITS)
    prefilter = F.broadcast(rarest_ngrams.select(hash_bucket.alias("_mesh")).distinct())
    filtered_index = materialize(
        index.join(prefilter, hash_bucket == F.col("_mesh"), "left_semi"), "used_grams"
    )
    hot_keys = hot_keys_from_counts(
        rarest_ngrams.groupBy("_digest").agg(F.sum("_texts").alias("count")), "_digest"
    )
    return salted_join(
        filtered_index, rarest_ngrams, "_digest", spread_by=text_col, hot=hot_keys
    )


def _explode_ngrams(text_col: str) -> Column:
    """Generate one row per distinct n-gram of size ``_length``, with its hash as ``_digest``."""
    starts = F.sequence(F.lit(1), F.length(text_col) - F.col("_length") + 1)
    digests = F.transform(
        starts, lambda start: F.xxhash64(F.substr(text_col, start, "_length"))
    )
    return F.explode(F.array_distinct(digests)).alias("_digest")


def _build_ngram_index(
    texts: DataFrame, text_col: str, order: SortOrder, k: int
) -> DataFrame:
    """Build an inverted index with one row per text and distinct n-gram.

    A wildcard-only pattern has only the empty n-gram. Whether it matches depends only on text
    length, so indexing the top ``k`` texts of each length under that n-gram is sufficient.
    """
    with_ngram_lengths = (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), *texts.columns)
        .withColumn("_length", F.explode(F.lit(list(NGRAM_LENGTHS))))
        .filter(F.col("_length") <= F.length(text_col))
    )
    top_k_by_length = top_k_per_group(
        texts.withColumn("_length", F.length(text_col)), ["_length"], order, k
    )
    empty_ngram_rows = top_k_by_length.select(*texts.columns, F.xxhash64(F.lit("")))
    return with_ngram_lengths.select(*texts.columns, _explode_ngrams(text_col)).union(
        empty_ngram_rows
    )


def _unescape(run: Column) -> Column:
    return F.regexp_replace(run, r"(?s)\\(.)", "$1")


def _select_rarest_ngrams(
    patterns: DataFrame, pattern_col: str, index: DataFrame
) -> DataFrame:
    """Return each pattern's rarest n-gram, its document frequency, and an infix or regex to match."""
    literal_runs = F.transform(
        F.regexp_extract_all(pattern_col, F.lit(f"(?s)({_LITERAL_RUN})")), _unescape
    )
    valid_lengths = F.filter(
        F.lit([0, *NGRAM_LENGTHS]), lambda length: length <= F.length("_run")
    )
    pattern_literals = patterns.withColumn(
        "_run", F.explode_outer(literal_runs)
    ).fillna({"_run": ""})
    ngram_frequency = F.struct(F.zeroifnull("count").alias("_texts"), "_digest")
    rarest_ngrams = (
        pattern_literals.withColumn("_length", F.array_max(valid_lengths))
        .select(pattern_col, _explode_ngrams("_run"))
        .join(index.groupBy("_digest").count().hint("merge"), "_digest", "left")
        .groupBy(pattern_col)
        .agg(F.min(ngram_frequency).alias("anchor"))
        .select(pattern_col, "anchor.*")
    )
    infix = F.regexp_extract(pattern_col, rf"(?s)^%({_LITERAL_RUN})%\z", 1)
    return rarest_ngrams.withColumns(
        {
            "_infix": F.when(infix != "", _unescape(infix)),
            "_regex": F.when(infix == "", like_to_regex(F.col(pattern_col))),
        }
    )
