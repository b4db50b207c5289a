"""Prefilter candidate passages before scoring them against licence templates.

By the Cauchy-Schwarz inequality, a passage and a template can reach cosine similarity c only if
their shared terms account for at least a fraction c^2 of each vector's squared norm. A passage that
fails either bound cannot match, so pruning it does not affect the results.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np

from firstlight.llm.batches import lengths_to_offsets, run_start_mask

PARAGRAPHS_PER_NOTICE = 5
# Compare a window only with templates whose word count is within this relative tolerance.
# Otherwise, short fragments such as "all rights" would be false positives for longer templates.
WINDOW_TOLERANCE = 0.2

_WORD = re.compile(r"[^\W_]+")
# Avoids pruning passages whose cosine similarity reaches the threshold only through rounding.
_EPSILON = 1e-6


class TemplateVectors:
    """TF-IDF ``weights`` for each template, and the number of licences containing each term.

    ``sizes`` holds the template word counts. Each template is compared with windows whose length
    is between ``least_words`` and ``most_words``.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        term_counts = [
            (name, Counter(_iter_terms(_tokenize(text)))) for name, text in templates
        ]
        self.licenses = [name for name, _ in term_counts]
        self.uses = Counter(
            term
            for term, _ in {(t, name) for name, counts in term_counts for t in counts}
        )
        self.weights = [
            {
                term: (1 + math.log(count)) * self.rarity(term)
                for term, count in counts.items()
            }
            for _, counts in term_counts
        ]
        self.lengths = [math.hypot(*weights.values()) for weights in self.weights]
        self.sizes = np.array([len(_tokenize(text)) for _, text in templates])
        tolerance = (self.sizes * WINDOW_TOLERANCE).astype(int)
        self.least_words, self.most_words = (
            self.sizes - tolerance,
            self.sizes + tolerance,
        )

    def rarity(self, term: str | None) -> float:
        """Return a term's smoothed inverse document frequency (IDF) across licences."""
        return 1 + math.log((1 + len(set(self.licenses))) / (1 + self.uses[term]))


class PassagePrefilter:
    """Finds all passages with enough term overlap with a template to reach ``min_cosine``."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_cosine: float) -> None:
        vectors = TemplateVectors(templates)
        self._codes = {
            term: term_id for term_id, term in enumerate(sorted(vectors.uses))
        }
        self._rarities = {term: vectors.rarity(term) for term in vectors.uses}
        self._unseen_rarity = vectors.rarity(None)
        self._acronyms = {
            word.lower()
            for _, text in templates
            for word in _WORD.findall(text)
            if word.isupper()
        }
        self._suited_to = {
            size: (vectors.least_words <= size) & (size <= vectors.most_words)
            for size in vectors.sizes.tolist()
        }
        self._least_share = max(min_cosine, 0) ** 2 - _EPSILON
        self._shares = np.zeros((len(templates), len(self._codes)))
        for template_id, weights in enumerate(vectors.weights):
            for term, weight in weights.items():
                share = (weight / vectors.lengths[template_id]) ** 2
                self._shares[template_id, self._codes[term]] = share

    def passages(self, text: str, is_license_file: bool) -> list[tuple[str, bool]]:
        """Return each candidate passage's normalised text and whether it is a sliding window.

        Candidates are lines, groups of consecutive paragraphs, and template-sized sliding windows
        over all words, so a notice is found regardless of the surrounding text.

        Outside licence files, an acronym on a line of its own must be uppercase: "Mit." is a
        German word.
        """
        words = _tokenize(text)
        term_ids = np.fromiter(
            map(self._codes.get, _iter_terms(words), repeat(-1)), np.int32
        )
        positions = np.flatnonzero(term_ids >= 0)
        overlap = self._shares[:, np.unique(term_ids[positions])].sum(axis=1)
        can_match = overlap >= self._least_share
        if not can_match.any():
            return []

        positions = positions[np.argsort(term_ids[positions], kind="stable")]
        is_bigram, first_positions = np.divmod(positions, len(words))
        hits = term_ids[positions], first_positions, first_positions + is_bigram

        def iter_candidates(
            bounds: np.ndarray, size: int, template_mask: np.ndarray
        ) -> Iterator[str]:
            for start in self._promising(hits, bounds, size, template_mask):
                yield " ".join(words[bounds[start] : bounds[start + size]])

        line_bounds, paragraph_bounds = _find_boundaries(text)
        text_blocks = set(iter_candidates(line_bounds, 1, can_match))
        for size in range(1, min(PARAGRAPHS_PER_NOTICE + 1, len(paragraph_bounds))):
            text_blocks.update(iter_candidates(paragraph_bounds, size, can_match))
        if not is_license_file and (
            standalone_acronyms := text_blocks & self._acronyms
        ):
            cased_lines = {" ".join(_WORD.findall(line)) for line in text.split("\n")}
            text_blocks -= {
                word for word in standalone_acronyms if word.upper() not in cased_lines
            }

        windows = set()
        word_bounds = np.arange(len(words) + 1)
        for size, size_mask in self._suited_to.items():
            if (template_mask := size_mask & can_match).any():
                windows.update(iter_candidates(word_bounds, size, template_mask))
        candidates = filter(self._is_known_enough, text_blocks | windows)
        return sorted((passage, passage not in text_blocks) for passage in candidates)

    def _is_known_enough(self, passage: str) -> bool:
        """Check whether template terms account for enough of the passage's squared norm.

        Each out-of-vocabulary term is counted only once.
        """
        counts = Counter(_iter_terms(passage.split()))
        known_terms = counts.keys() & self._rarities.keys()
        known_sq_norm = sum(
            ((1 + math.log(counts[term])) * self._rarities[term]) ** 2
            for term in known_terms
        )
        oov_sq_norm = (len(counts) - len(known_terms)) * self._unseen_rarity**2
        return known_sq_norm >= self._least_share * (known_sq_norm + oov_sq_norm)

    def _promising(
        self,
        hits: tuple[np.ndarray, ...],
        bounds: np.ndarray,
        size: int,
        template_mask: np.ndarray,
    ) -> np.ndarray:
        """Return start indices of ``size``-segment spans that overlap enough with a template.

        ``bounds`` splits the words into segments. ``hits`` holds the term id and the first and last
        word positions of each known term, sorted by id and position. A hit counts only for spans
        that contain it but not the same term's previous hit, so each span counts a term once.
        """
        term_ids, first_positions, last_positions = hits
        ends = np.searchsorted(bounds, first_positions, "right")
        previous_ends = np.where(run_start_mask(term_ids), 0, np.roll(ends, 1))
        starts = np.clip(
            np.searchsorted(bounds, last_positions, "right") - size, previous_ends, ends
        )
        n_bounds = len(bounds)
        meets_threshold = np.zeros(n_bounds, bool)
        for template_id in np.flatnonzero(template_mask):
            shares = self._shares[template_id, term_ids]
            deltas = np.bincount(starts, shares, n_bounds) - np.bincount(
                ends, shares, n_bounds
            )
            meets_threshold |= np.cumsum(deltas) >= self._least_share
        return np.flatnonzero(meets_threshold[:-size])


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _iter_terms(words: list[str]) -> Iterator[str]:
    yield from words
    yield from map(" ".join, pairwise(words))


def _find_boundaries(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return line and paragraph boundaries as word offsets. Wordless lines separate paragraphs."""
    word_counts = np.array([0, *(len(_tokenize(line)) for line in text.split("\n")), 0])
    starts = lengths_to_offsets(word_counts)[:-1]
    return np.unique(starts), np.unique(starts[word_counts == 0])
