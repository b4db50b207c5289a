"""Structural text statistics shared by the quality rules and the classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firstlight.llm.batches import (
    range_coverage_mask,
    lengths_to_offsets,
    strings_to_buffers,
    run_start_mask,
)
from firstlight.llm.words import Words

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”。！？')

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a run of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_finished_lines": "lines that end like a sentence",
    "n_plain_words": "words of letters only, apart from one mark of punctuation at the end",
    "n_letterless_words": "words without any letter",
    "n_capital_words": "words of two or more characters whose letters are all upper case",
    "n_echo_words": "words that equal the word before them",
    "n_exclamations": "exclamation marks",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
}


def compute_structure_counts(
    texts: pa.Array, words: Words, vocabulary: pa.Array, codes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute every metric in ``COUNTS`` for each text, given its dictionary-encoded words."""
    counts = {
        name: words.per_text(feature[codes])
        for name, feature in _compute_word_features(vocabulary).items()
    }
    doc_word_keys = words.rows * len(vocabulary) + codes
    unique_keys, local_codes, frequencies = np.unique(
        doc_word_keys, return_inverse=True, return_counts=True
    )
    key_rows = unique_keys // max(len(vocabulary), 1)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, key_rows, frequencies)
    line_counts = np.array(
        [_line_counts(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    )
    return counts | {
        "n_words": words.counts,
        "n_lines": line_counts[:, 0],
        "n_dup_lines": line_counts[:, 1],
        "n_finished_lines": line_counts[:, 2],
        "n_repeat_words": words.per_text(
            _repeated_window_mask(words, local_codes, frequencies)
        ),
        "n_echo_words": words.per_text(~run_start_mask(doc_word_keys)),
        "n_distinct_words": np.bincount(key_rows, minlength=len(texts)),
        "top_word_count": top_word_count,
    }


def _compute_word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = strings_to_buffers(vocabulary)

    def count_chars(chars: bytes) -> np.ndarray:
        byte_mask = np.zeros(256, bool)
        byte_mask[list(chars)] = True
        return np.diff(lengths_to_offsets(byte_mask[data])[offsets])

    def to_numpy_mask(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False)

    lengths = pc.utf8_length(vocabulary).to_numpy()
    trimmed = pc.ascii_rtrim(vocabulary, ".,;:!?")
    is_alphabetic = to_numpy_mask(pc.utf8_is_alpha(trimmed))
    has_letter = is_alphabetic.copy()
    has_letter[~is_alphabetic] = to_numpy_mask(
        pc.match_substring_regex(vocabulary.filter(~is_alphabetic), r"\pL")
    )
    return {
        "word_chars": lengths,
        "n_symbols": count_chars(SYMBOLS),
        "n_exclamations": count_chars(b"!"),
        "n_plain_words": is_alphabetic
        & (lengths - pc.utf8_length(trimmed).to_numpy() <= 1),
        "n_letterless_words": ~has_letter,
        "n_capital_words": to_numpy_mask(pc.utf8_is_upper(vocabulary)) & (lengths > 1),
    }


def _line_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_terminated = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_terminated


def _repeated_window_mask(
    words: Words, codes: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Flag words in repeated n-grams by extending prefixes word by word and pruning unique ones."""
    starts = words.window_starts(REPEAT_WINDOW)
    is_repeated_word = frequencies[codes] > 1
    for offset in range(REPEAT_WINDOW):
        starts = starts[is_repeated_word[starts + offset]]
    prefixes = codes[starts]
    for offset in range(1, REPEAT_WINDOW):
        extended_prefixes = prefixes * len(frequencies) + codes[starts + offset]
        _, prefixes, counts = np.unique(
            extended_prefixes, return_inverse=True, return_counts=True
        )
        is_duplicate = counts[prefixes] > 1
        starts = starts[is_duplicate]
        prefixes = prefixes[is_duplicate]
    return range_coverage_mask(starts, starts + REPEAT_WINDOW, len(words))
