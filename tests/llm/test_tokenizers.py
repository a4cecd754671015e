"""Tests for token counts and byte-level BPE against the ``tokenizers`` and ``tiktoken`` references."""

import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    generate_sentence,
    collect_column_values,
)
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tillroll.llm import byte_bpe, queries
from tillroll.llm.pretokenizer import PATTERN, split_words
from tillroll.llm.token_counts import CountingTransducer, token_count
from tillroll.llm.vocabularies import (
    read_merge_list,
    read_ranks,
    token_bounds,
    tokenizer_file,
)


@pytest.fixture(scope="module")
def merges():
    return read_merge_list(tokenizer_file(queries.TOKEN_COUNT_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def transducer(merges):
    return CountingTransducer(merges, capacity=500)


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(
        str(tokenizer_file(queries.TOKEN_COUNT_TOKENIZER_FILE))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(queries.BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def encode(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def hard_texts(ranks):
    """Generate adversarial texts: concatenated tokens, random code points and runs near length limits."""
    rng = random.Random(1)
    tokens = [token.strip() for token in ranks]
    concatenated = [
        b"".join(rng.choices(tokens, k=12)).decode(errors="ignore") for _ in range(400)
    ]
    code_points = [
        code_point for code_point in range(0x32400) if not 0xD800 <= code_point < 0xE000
    ]
    random_unicode = [
        "a".join(map(chr, rng.choices(code_points, k=30))) for _ in range(200)
    ]
    runs = [unit * n for unit in ("ab", *"a \n-é7") for n in (255, 256, 257, 3000)]
    special_token_texts = [
        "<|endoftext|>",
        "a <|endoftext|><|endoftext|> b's  <|endoftext|",
        " <|endoftext|>s",
    ]
    long_texts = [
        generate_sentence(1, 200_000),
        "z" * 100_000,
        "".join(rng.choices("etaoinshr", k=20_000)),
    ]
    return (
        EDGE_CASE_TEXTS
        + concatenated
        + random_unicode
        + runs
        + special_token_texts
        + long_texts
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("'''  \n\tsrelvd1.é\xa0\x1c🙂", max_size=12), min_size=1, max_size=4
    )
)
def test_pretokenizer_matches_regex(texts):
    words, sizes = split_words(pa.array(texts))
    expected = [regex.findall(PATTERN, text) for text in texts]
    assert [word.decode() for word in words.to_pylist()] == [
        w for matches in expected for w in matches
    ]
    assert sizes.tolist() == [len(matches) for matches in expected]


@settings(max_examples=300, deadline=None)
@given(word=st.text("aeinrst", max_size=30).map(str.encode) | st.binary(max_size=30))
def test_transducer_counts_are_correct_across_table_resets(merges, transducer, word):
    assert transducer.count(word) == len(token_bounds(word, merges.ranks.get)) - 1


def test_adversarial_text_counts_match_reference(spark, merges, count, hard_texts):
    counts = collect_column_values(documents(spark, hard_texts), token_count(merges))
    assert counts == [count(text) for text in hard_texts]


@pytest.mark.parametrize("common_words", [0, 3000])
def test_adversarial_text_token_ids_match_reference_and_round_trip(
    spark, ranks, encode, hard_texts, common_words
):
    ids = [None if i % 7 == 0 else i // 2 for i in range(len(hard_texts))]
    docs = documents(spark, hard_texts, ids)
    encoded_df = byte_bpe.encode(
        docs, ranks, keep=["doc_id", "words"], common_words=common_words
    )
    assert_same_rows(
        encoded_df.withColumn("decoded", byte_bpe.decode("token_ids", ranks)),
        [
            (doc_id, "extra", encode(text), (text or "").encode())
            for doc_id, text in zip(ids, hard_texts)
        ],
    )


def test_decoding_keeps_partial_characters_and_skips_unknown_ids(spark, ranks):
    rows = [(0, [ranks[b"\xc3"], None, -1, 10**6, ranks[b"\0"]]), (1, []), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert collect_column_values(df, byte_bpe.decode("ids", ranks)) == [
        b"\xc3\0",
        b"",
        None,
    ]


def test_invalid_utf8_counts_as_the_replacement_character(spark, merges, count):
    invalid_utf8_df = spark.sql("SELECT 0 AS doc_id, string(X'61FF62') AS text")
    assert collect_column_values(invalid_utf8_df, token_count(merges)) == [count("a�b")]


def test_empty_input_returns_no_rows(spark, merges, ranks):
    assert collect_column_values(documents(spark, []), token_count(merges)) == []
    assert byte_bpe.encode(documents(spark, []), ranks).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_merge_list(tokenizer_file("word_bpe_49k.json"))


def test_counts_sample_tokens_without_shuffle(spark, sample_root, count, capsys):
    expected = [
        (doc_id, len(text.encode()), n_tokens := count(text), n_tokens > 1024)
        for doc_id, text, *_ in by_hand.rows_of(sample_root, "documents")
    ]
    counts_df = queries.token_counts(spark, sample_root)
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_query_plan(counts_df, capsys)


def test_encodes_sample_without_shuffle(spark, sample_root, encode, capsys):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            hash_text(",".join(map(str, ids))),
            hash_text(text),
        )
        for doc_id, text, *_ in by_hand.rows_of(sample_root, "documents")
    ]
    encoded_df = queries.bpe_round_trip(spark, sample_root)
    assert_same_rows(encoded_df, expected)
    assert "Exchange" not in get_query_plan(encoded_df, capsys)
