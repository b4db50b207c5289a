"""End-to-end tests for the corpus pipeline, using documents that exercise every stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from firstlight.llm import pieces
from firstlight.llm.corpus import read_corpus, tokenizer_path
from firstlight.session import staged
from tests.helpers import assert_same_rows
from tests.llm.corpora import CLASHING_COLUMNS, generate_text, write_corpus

BENCHMARK_QUESTION = generate_text(500, 20)
CLEAN_DOCS = {i: generate_text(i, 150) for i in range(30)}
LOW_QUALITY_DOCS = {
    100 + i: generate_text(100 + i, 150).replace(" ", "$$$ ") for i in range(20)
}
EMPTY_DOCS = dict(zip(range(200, 208), [None, ""] * 4, strict=True))
# This is a fake password used only for testing.
TEXT_WITH_SECRET = f"{generate_text(40, 150)}\npassword = correct-horse-9"
LONG_TEXT = generate_text(41, 20_000)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    extra_rows = [
        (300, LONG_TEXT),
        (301, f"{LONG_TEXT} Again."),
        (302, f"{generate_text(42, 100)}\n{BENCHMARK_QUESTION}"),
        (303, TEXT_WITH_SECRET),
        (0, CLEAN_DOCS[0]),
        (None, generate_text(43, 150)),
    ]
    rows = [
        *CLEAN_DOCS.items(),
        *LOW_QUALITY_DOCS.items(),
        *EMPTY_DOCS.items(),
        *extra_rows,
    ]
    labels = dict.fromkeys([*CLEAN_DOCS, *EMPTY_DOCS, 300, 301], 1) | dict.fromkeys(
        list(LOW_QUALITY_DOCS)[:15], 0
    )
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        labels=[
            {"doc_id": doc_id, "quality": label} for doc_id, label in labels.items()
        ],
        benchmark=[{"item_id": 1, "text": BENCHMARK_QUESTION}],
    )


def test_each_stage_removes_only_expected_rows(spark, planted):
    docs_df = read_corpus(spark, planted).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    )
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = staged(stage(spark, docs_df, planted))
        assert docs_df.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in removed_df.collect())
        )
    assert removed_ids_by_stage == [
        list(LOW_QUALITY_DOCS),
        [0, *list(EMPTY_DOCS)[1:], 301],
        [302],
        [],
    ]

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, planted)
    redacted_text = TEXT_WITH_SECRET.replace("correct-horse-9", "[SECRET]")
    expected = [
        *CLEAN_DOCS.items(),
        (200, ""),
        (300, LONG_TEXT),
        (303, redacted_text),
        (None, generate_text(43, 150)),
    ]
    assert_same_rows(
        pieces.decode_documents(encoded_df, tokenizer_path(pieces.MODEL_FILE)), expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
    assert result_df.collect() == []
