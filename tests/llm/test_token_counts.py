"""Tests that token counts from overlapping chunks match unchunked encoding."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firstlight.llm import token_counts
from firstlight.llm.corpus import tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_corpus_rows

FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        " ",
        "\x1c",
        "▁",
        "'s",
        "'ll",
        "'",
        "...",
        "==",
    ),
    *(
        "<|endoftext|>",
        "word",
        "the",
        "123",
        "é",
        "🦩",
        "中文",
        "，",
        "。",
        "a.b",
        "x/y",
    ),
]


def count_tokens_unchunked(tokenizer_file: str, rows: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    if tokenizer_file.endswith(".json"):
        tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    else:
        encodings = SentencePieceProcessor(
            model_file=tokenizer_path(tokenizer_file)
        ).encode(texts)
    return [
        (doc_id, len(text.encode()), len(encoding))
        for (doc_id, _), text, encoding in zip(rows, texts, encodings, strict=True)
    ]


def test_corpus_token_counts_match_reference_tokenizer(spark, generated):
    counts = count_tokens_unchunked(
        token_counts.VOCABULARY_FILE, read_corpus_rows(generated)
    )
    expected = [(*row, row[2] > 1024) for row in counts]
    assert_same_rows(token_counts.document_token_counts(spark, generated), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_small_chunks_match_unchunked_counts_on_adversarial_text(spark, name):
    rng = random.Random(8)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(200)))) for i in range(300)
    ]
    row_needing_wider_overlap = (
        1000,
        f"{generate_text(1, 40)} {'ab' * 300}{' ' * 300}{generate_text(2, 40)}",
    )
    rows += [
        row_needing_wider_overlap,
        *(row for row in EDGE_CASE_ROWS if len(row[1] or "") < 5000),
    ]
    result_df = token_counts.count_tokens(
        documents(spark, rows), tokenizer_path(name), 61, 40
    )
    assert_same_rows(result_df, count_tokens_unchunked(name, rows))


def test_handles_very_long_texts_and_empty_input(spark):
    path = tokenizer_path(token_counts.VOCABULARY_FILE)
    result_df = token_counts.count_tokens(documents(spark, EDGE_CASE_ROWS), path)
    assert_same_rows(
        result_df, count_tokens_unchunked(token_counts.VOCABULARY_FILE, EDGE_CASE_ROWS)
    )
    assert token_counts.count_tokens(documents(spark, []), path).collect() == []


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match="neither"):
        token_counts.count_tokens(
            documents(spark, []), tokenizer_path("byte_bpe_50k.tiktoken")
        )
