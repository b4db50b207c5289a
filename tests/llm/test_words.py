"""Property-based tests comparing word arrays and structure counts with a pure-Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from firstlight.llm.batches import iter_text_slices
from firstlight.llm.structure import compute_structure_counts
from firstlight.llm.words import Words, window_hashes
from tests.llm import brute_force

text_batches = st.lists(
    st.text("aab#é🦩\x00\x1f    \n\t\r\x0b", max_size=60), min_size=1, max_size=5
)


@settings(deadline=None, database=None)
@given(text_batches)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    vocabulary, codes = words.dictionary()
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert vocabulary.take(codes).to_pylist() == brute_force.words(" ".join(texts))
    spans = zip(words.rows, words.starts, words.ends, strict=True)
    decoded_words = [
        texts[row].encode()[start:end].decode() for row, start, end in spans
    ]
    assert decoded_words == vocabulary.take(codes).to_pylist()


@settings(deadline=None, database=None)
@given(text_batches | st.lists(st.text("aa \n", max_size=80), min_size=1, max_size=3))
def test_structure_counts_match_brute_force(texts):
    words = Words(pa.array(texts))
    counts = compute_structure_counts(pa.array(texts), words, *words.dictionary())
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = list(zip(*(counts[name] for name in metric_names), strict=True))
    assert actual == [
        brute_force.compute_base_quality_metrics(text)[:5] for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(tokens, window_size):
    hashes = window_hashes(Words(pa.array([" ".join(tokens)])).hashes(), window_size)
    windows = brute_force.make_ngrams(tokens, window_size)
    assert (
        len(np.unique(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaaa", "", "bb", "c" * 25, "d"])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 5)
    ] == [
        ["aaaa", "", "bb"],
        ["c" * 25],
        ["d"],
    ]
    assert list(iter_text_slices(texts[:0])) == []
