"""Tests for SentencePiece encoding and decoding against the library and exhaustive search."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from firstlight.llm import pieces
from firstlight.llm.corpus import tokenizer_path
from firstlight.llm.viterbi import Lattice
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_corpus_rows


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path(pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def enumerate_segmentations(word: str, vocabulary: dict) -> list[tuple[str, ...]]:
    prefixes = [
        word[:size] for size in range(1, len(word) + 1) if word[:size] in vocabulary
    ]
    segmentations = [
        (prefix, *rest)
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], vocabulary)
    ]
    return segmentations if word else [()]


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    multi_char_pieces = (
        "".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(30)
    )
    scores = {piece: -rng.uniform(1, 6) for piece in (*"abc", *multi_char_pieces)}
    words = {"".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(500)}
    expected = {
        w: max(
            enumerate_segmentations(w, scores),
            key=lambda seg: sum(map(scores.get, seg)),
        )
        for w in words
    }
    segmentations = Lattice(scores, is_bpe=False).segment(sorted(words))
    for word, segmentation in zip(sorted(words), segmentations, strict=True):
        assert "".join(segmentation) == word
        assert sum(map(scores.get, segmentation)) == pytest.approx(
            sum(map(scores.get, expected.pop(word)))
        )
    assert not expected


def test_ties_prefer_longer_last_piece_and_unknown_characters_are_separate_pieces():
    lattice = Lattice({"a": -1.0, "aa": -2.0}, is_bpe=False)
    assert list(lattice.segment(["a?a", "aaa"])) == [["a", "?", "a"], ["a", "aa"]]


def test_random_text_token_ids_match_sentencepiece(model_path, library):
    rng = random.Random(2)
    vocabulary = list(pieces.get_normal_pieces(library))
    edge_case_fragments = [
        " ",
        "   ",
        " " * 37,
        "\n",
        "\r\n",
        "\t",
        "🦩",
        "\x00",
        "<s>",
        "<0x0A>",
        "aaaaaaa",
        "1234",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([vocabulary, edge_case_fragments]))
            for _ in range(rng.randrange(12))
        )
        for _ in range(3000)
    ]
    codec = pieces.PieceCodec(model_path)
    encoded, encoded_empty = codec.encode([pa.array(texts), pa.array([""])])
    assert (
        encoded_empty.to_pylist()
        == next(codec.encode([pa.array([""])])).to_pylist()
        == [[]]
    )
    assert encoded.to_pylist() == library.encode(texts)
    assert codec.decode(encoded).to_pylist() == [
        text.replace(pieces.SPACE_MARK, " ") for text in texts
    ]


def test_corpus_token_ids_match_sentencepiece(spark, generated, library):
    encodings = [
        (doc_id, library.encode(text)) for doc_id, text in read_corpus_rows(generated)
    ]
    expected = [
        (doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in encodings
    ]
    assert_same_rows(pieces.piece_encodings(spark, generated), expected)


def test_edge_case_rows_round_trip(spark, model_path):
    encoded_df = pieces.encode_documents(
        documents(spark, [*EDGE_CASE_ROWS, (1, "a▁b")]), model_path
    ).cache()
    expected = [*((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS), (1, "a b")]
    assert_same_rows(pieces.decode_documents(encoded_df, model_path), expected)
    assert_same_rows(encoded_df.filter("NOT round_trip").select("doc_id"), [(1,)])
    encoded_df.unpersist()
    assert pieces.encode_documents(documents(spark, []), model_path).collect() == []


def test_decode_handles_null_special_and_invalid_token_ids(spark, model_path, library):
    hello_ids = library.encode("hello")
    partial_utf8_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [library.bos_id(), *hello_ids, partial_utf8_id]),
        (3, [*hello_ids, None, 10**6]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id BIGINT, token_ids ARRAY<INT>")
    expected = [(1, ""), (2, "hello�"), (3, "hello ⁇  ⁇ ")]
    assert_same_rows(pieces.decode_documents(encoded_df, model_path), expected)
