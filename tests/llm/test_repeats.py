"""Tests for de Bruijn and suffix array repeat removal against brute-force n-gram counting."""

import random

import pytest

from firstlight.llm.de_bruijn import remove_repeated_windows, repeated_window_removal
from firstlight.llm.excision import build_removal_report
from firstlight.llm.suffix_array import long_repeat_removal, remove_long_repeats
from tests.helpers import assert_same_rows, session_settings
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_corpus_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

parametrize_removal_operators = pytest.mark.parametrize(
    "remove", [remove_repeated_windows, remove_long_repeats]
)


@pytest.mark.parametrize(
    ("query", "size"), [(repeated_window_removal, 35), (long_repeat_removal, 50)]
)
def test_corpus_repeat_removal_matches_brute_force(spark, generated, query, size):
    expected = brute_force.build_repeat_removal_report(
        read_corpus_rows(generated), size
    )
    assert_same_rows(query(spark, generated).drop("n_spans"), expected)


@parametrize_removal_operators
def test_overlapping_repeats_and_edge_case_rows_match_brute_force(spark, remove):
    """A three-word vocabulary forces frequent graph branching and interleaved suffixes."""
    rng = random.Random(3)
    small_vocab_rows = [
        (i, " ".join(rng.choices(["a", "ab", "b"], k=rng.randrange(90))))
        for i in range(200)
    ]
    periodic_rows = [(300, "z " * 500), (301, "x y " * 40), (302, "p q r s " * 3 + "p")]
    shared_passage_rows = [
        (
            400 + i,
            f"{generate_text(i + 9, 3)} {generate_text(7, 12)} {generate_text(i + 99, 3)}",
        )
        for i in range(90)
    ]
    rows = [*small_vocab_rows, *periodic_rows, *shared_passage_rows, *EDGE_CASE_ROWS]
    with session_settings(spark, MANY_PARTITIONS_CONF):
        actual = (
            build_removal_report(remove(documents(spark, rows), 9))
            .drop("n_spans")
            .collect()
        )
    assert_same_rows(actual, brute_force.build_repeat_removal_report(rows, 9))


@parametrize_removal_operators
def test_removes_repeated_spans_and_preserves_surrounding_whitespace(spark, remove):
    rows = [
        (1, "Keep\tthis: one two\nthree four. \n End"),
        (2, "one  two three four."),
        (3, "one two three"),
    ]
    assert_same_rows(
        remove(documents(spark, rows), 4),
        [
            (1, "Keep\tthis:  \n End", 7, 4, [(2, 6)]),
            (2, "", 4, 4, [(0, 4)]),
            (3, "one two three", 3, 0, []),
        ],
    )


@parametrize_removal_operators
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []
