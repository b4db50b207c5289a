"""Tests for index-based benchmark contamination detection against brute-force n-gram search."""

import random

from firstlight.llm import decontamination
from tests.helpers import assert_same_rows, make_dataframe, session_settings
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_corpus_rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def test_corpus_contamination_matches_brute_force(spark, generated):
    reference = brute_force.build_contamination_report(
        read_corpus_rows(generated), read_corpus_rows(generated, "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            brute_force.sha256(",".join(items)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, items in reference
    ]
    result_df = decontamination.benchmark_contamination(spark, generated)
    assert_same_rows(result_df.drop("n_near_items"), expected)


def test_random_and_edge_case_rows_match_brute_force_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr("firstlight.llm.corpus.MAX_BROADCAST_BYTES", -1)
    rng = random.Random(4)

    def make_random_text(length: int) -> str:
        return " ".join(
            rng.choices(["a", "A,", "b", "É", "é", "aÉ", "AÉ", "7-b"], k=length)
        )

    rows = [
        *((i, make_random_text(rng.randrange(40))) for i in range(100)),
        *EDGE_CASE_ROWS,
    ]
    items = [(i, make_random_text(rng.randrange(2, 9))) for i in range(25)]
    items += [
        (None, "b b b"),
        (30, None),
        (31, " - "),
        (32, "END"),
        (33, generate_text(2, 9)),
        items[0],
    ]
    items += [(100, items[0][1]), (34, "never seen anywhere")]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = decontamination.measure_contamination(
            documents(spark, rows), make_dataframe(spark, BENCHMARK_SCHEMA, items), 4
        )
    expected = brute_force.build_contamination_report(rows, items, 4)
    assert_same_rows(result_df.select("doc_id", "n_words", "n_hit", "items"), expected)


def test_small_edits_produce_proximity_matches_but_no_exact_matches(spark):
    item = "one two three four five six"
    rows = [
        (1, f"So: {item.upper()}!"),
        (2, "one two three and also four five six"),
        (3, "one three two four five six"),
        (4, "one two three but far too late four five six"),
        (5, "one two three five six"),
    ]
    result_df = decontamination.measure_contamination(
        documents(spark, rows), make_dataframe(spark, BENCHMARK_SCHEMA, [(7, item)])
    )
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "items", "near_items"),
        [
            (1, 6, ["7"], []),
            (2, 0, [], ["7"]),
            (3, 0, [], ["7"]),
            (4, 0, [], []),
            (5, 0, [], []),
        ],
    )


def test_empty_benchmark_drops_no_rows(spark):
    input_df = documents(spark, [(1, "a b"), (None, None)])
    assert_same_rows(
        decontamination.drop_contaminated(
            input_df, make_dataframe(spark, BENCHMARK_SCHEMA, [])
        ),
        input_df,
    )


def test_empty_input_returns_no_rows(spark):
    benchmark_df = make_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert (
        decontamination.measure_contamination(
            documents(spark, []), benchmark_df
        ).collect()
        == []
    )
