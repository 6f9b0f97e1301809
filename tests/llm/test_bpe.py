import base64
import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from alertrisk.llm.bpe import Encoder, decode, encode
from alertrisk.llm.queries import (
    MULTILINGUAL_RANKS,
    TRAINING_TOKENIZER,
    token_round_trip,
)
from alertrisk.llm.vocabulary import Vocabulary, get_tokenizer_path
from alertrisk.llm.word_split import SPLIT_PATTERN, WordSplitter
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    edge_case_documents,
    to_ragged,
    load_documents,
    create_documents_df,
)
from tests.support import get_executed_plan

TEXT_FRAGMENTS = [
    *"''  \n\t\x1c\x85\u00a0\u3000stmdSa1½.é漢😀",
    "re",
    "ve",
    "ll",
    "the",
    "aaaaa",
    "=====",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(max_size=30), min_size=1, max_size=6)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tiktoken(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library():
    with open(get_tokenizer_path(MULTILINGUAL_RANKS), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def splitter():
    return WordSplitter()


@pytest.fixture(scope="module", params=["ranks", "special tokens", "ordinary text"])
def encoders(request, vocabulary, library):
    if request.param == "ranks":
        return Encoder(vocabulary), library.encode_ordinary
    path = get_tokenizer_path(TRAINING_TOKENIZER)
    use_special_tokens = request.param == "special tokens"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not use_special_tokens
    return (
        Encoder(Vocabulary.from_tokenizers(path, use_special_tokens)),
        lambda text: tokenizer.encode(text).ids,
    )


@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_word_splitter_matches_split_pattern(splitter, texts):
    data = "".join(texts).encode()
    starts = splitter.starts(to_ragged(texts)).tolist()
    words = [
        data[start:end].decode() for start, end in zip(starts, [*starts[1:], len(data)])
    ]
    assert words == [
        word for text in texts for word in regex.findall(SPLIT_PATTERN, text)
    ]


@given(TEXTS)
def test_token_ids_match_reference_tokenizers(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(reference_encode, texts)
    )


def test_rejects_ranks_without_valid_merges():
    with pytest.raises(ValueError, match="no merge"):
        Vocabulary.from_ranks(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
        )


def test_edge_cases_round_trip_without_shuffle(spark, vocabulary, library):
    documents = edge_case_documents()
    docs_df = create_documents_df(spark, documents)
    result_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert_preserves_columns(result_df, docs_df, "token_ids", "decoded")
    expected = (
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in documents
    )
    assert to_multiset(result_df, "doc_id", "token_ids", "decoded") == to_multiset(
        expected
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and encode(create_documents_df(spark, []), vocabulary).isEmpty()
    )


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark, vocabulary):
    assert (
        decode(spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"), vocabulary)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(Exception, match="out of bounds"):
        decode(spark.sql("SELECT array(99999) AS token_ids"), vocabulary).collect()


def test_query_encodes_once_and_hashes_ids_and_bytes(spark, data_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result_df = token_round_trip(spark, data_dir)
    assert get_executed_plan(result_df).count("run(") == 1
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(doc_id, text or "")
        for doc_id, text in load_documents(data_dir)
    )
