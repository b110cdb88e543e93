"""Test encoding and token counting against the reference tokenizer libraries."""

import hashlib
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tonearm.llm import byte_bpe, queries
from tonearm.llm.pieces import pretokenize
from tonearm.llm.prefix_arrays import PrefixArrays
from tonearm.llm.prefix_table import PrefixEncoder
from tonearm.llm.tables import read_table
from tonearm.llm.token_counts import MergeArrays, count_tokens, with_token_counts
from tonearm.llm.vocabulary import read_merges, read_ranks, resolve_tokenizer_path

RANKS_FILE = resolve_tokenizer_path(queries.ENCODING_VOCABULARY)
JSON_FILE = resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def cut(texts):
    distinct_pieces, indices, offsets = pretokenize(pa.array(texts, pa.string()))
    pieces = distinct_pieces.cast(pa.string()).take(indices).to_pylist()
    return [pieces[start:end] for start, end in pairwise(offsets)]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding():
    return build_tiktoken_encoding(read_ranks(RANKS_FILE))


@pytest.fixture(scope="module")
def count():
    tokenizer = tokenizers.Tokenizer.from_file(str(JSON_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fragments = [
        *"aeinst  \n\t\r\xa0\u2003\x1c\x85'.-=0179éàß北🎵\u0301",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2_000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        " " * 5_000,
        "".join(rng.choices("acgt", k=20_000)),
        *random_texts,
    ]


def test_pretokenize_matches_byte_level_pretokenizer():
    pretokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    text = "".join(f"a{character}1{character}!" for character in characters)
    assert cut([text]) == [
        [text[start:end] for _, (start, end) in pretokenizer.pre_tokenize_str(text)]
    ]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("'slrevé1! \n\xa0\u2003", max_size=12), max_size=5))
def test_pretokenize_matches_split_pattern_within_each_text(texts):
    assert cut(texts) == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_token_ids_match_tiktoken_and_round_trip(spark, texts, encoding):
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, texts), RANKS_FILE), RANKS_FILE
    )
    assert rows(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_token_counts_match_tokenizers_library(spark, texts, count):
    actual = rows(
        with_token_counts(documents(spark, texts), JSON_FILE), "doc_id", "n_tokens"
    )
    assert actual == list(enumerate(map(count, texts)))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=30),
    parts=st.lists(st.text("abc", max_size=25), min_size=4, max_size=4),
)
def test_appends_and_edits_match_tiktoken_for_arbitrary_ranks(tokens, parts):
    """Random ranks cover tokens that outrank their own parts and tokens unreachable by merging."""
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoder = PrefixEncoder(ranks)
    reference_encode = build_tiktoken_encoding(ranks).encode_ordinary
    prefix, old, new, suffix = (part.encode() for part in parts)
    before = prefix + old + suffix
    after = prefix + new + suffix

    table = encoder.extend(encoder.table(prefix), before)
    assert (
        encoder.ids(before, table)
        == encoder.encode(before)
        == reference_encode(before.decode())
    )
    edited_table = encoder.edit(table, after, len(prefix), len(prefix + new))
    assert edited_table == encoder.table(after)
    assert encoder.ids(after, edited_table) == reference_encode(after.decode())

    pieces = [*filter(None, parts)]
    vectorized_ids = PrefixArrays(ranks).encode(pa.array(pieces, pa.binary()))
    assert vectorized_ids.to_pylist() == [*map(reference_encode, pieces)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    merges=st.lists(
        st.tuples(*[st.text("ab", min_size=1, max_size=2)] * 2), unique=True
    ),
    pieces=st.lists(st.text("ab", min_size=1, max_size=40), max_size=5),
)
def test_scalar_and_vectorized_counts_match_naive_bpe(merges, pieces):
    def count_tokens_naive(piece):
        symbols = list(piece)
        while pair := next(
            (pair for pair in merges if pair in pairwise(symbols)), None
        ):
            index = [*pairwise(symbols)].index(pair)
            symbols[index : index + 2] = ["".join(pair)]
        return len(symbols)

    ranks = {
        (left.encode(), right.encode()): rank
        for rank, (left, right) in enumerate(merges)
    }
    scalar_counts = [count_tokens(piece.encode(), ranks) for piece in pieces]
    vectorized_counts = MergeArrays(ranks).count(pa.array(pieces, pa.binary())).tolist()
    assert scalar_counts == vectorized_counts == [*map(count_tokens_naive, pieces)]


def test_edit_does_not_recompute_distant_table_entries():
    encoder = PrefixEncoder(read_ranks(RANKS_FILE))
    piece = "".join(random.Random(2).choices("aeinrst", k=3_000)).encode()
    table = [*encoder.table(piece)[:-1], "not computed again"]
    assert encoder.edit(table, b"xy" + piece, 0, 2)[-1] == "not computed again"


def test_decode_returns_null_for_unknown_ids(spark, encoding):
    id_lists = [
        None,
        [],
        encoding.encode_ordinary("né"),
        [5, None],
        [-1],
        [50_256],
        [2**31 - 1],
    ]
    ids_df = create_df(spark, "n int, token_ids array<int>", enumerate(id_lists))
    actual = [
        decoded
        for _, decoded in rows(byte_bpe.decode(ids_df, RANKS_FILE), "n", "decoded")
    ]
    assert actual == [None, b"", "né".encode(), None, None, None, None]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = create_df(spark, DOCS_SCHEMA, [(None, "a b")] * 2)
    docs_df = with_conflicting_columns(docs_df, "token_ids", "decoded", "n_tokens")
    for input_df, row_count in ((docs_df, 2), (docs_df.limit(0), 0)):
        decoded_df = byte_bpe.decode(byte_bpe.encode(input_df, RANKS_FILE), RANKS_FILE)
        actual = rows(
            with_token_counts(decoded_df, JSON_FILE), "decoded", "n_tokens", "key"
        )
        assert actual == [(b"a b", 2, "key")] * row_count


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("text", [None, "", "x" * 100, "<|endoftext|>"])
def test_handles_batch_without_short_pieces(spark, encoding, count, text):
    counts_df = with_token_counts(documents(spark, [text]), JSON_FILE)
    actual = rows(byte_bpe.encode(counts_df, RANKS_FILE), "token_ids", "n_tokens")
    assert actual == [(encoding.encode_ordinary(text or ""), count(text))]


def test_queries_match_reference_libraries(spark, sample_dir, encoding, count):
    def compute_count_and_digests(text):
        ids = encoding.encode_ordinary(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    docs = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(queries.token_round_trip(spark, sample_dir)) == [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in docs
    ]
    assert rows(queries.document_lengths(spark, sample_dir)) == [
        (doc_id, len(text.encode()), n_tokens := count(text), n_tokens > 1_024)
        for doc_id, text in docs
    ]
