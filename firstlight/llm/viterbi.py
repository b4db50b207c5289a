"""Batch subword segmentation that reuses computation across common prefixes.

The Viterbi forward pass finds the best last piece for every prefix of a word, which depends only
on that prefix. Iterating over sorted words is a depth-first traversal of their trie, so a stack
holds the forward states along the current branch: moving to the next word pops back to the longest
common prefix and pushes a state for each new character.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class _MemoCache(dict):
    """A dict that computes and caches the value for a string key on first access."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> object:
        return self.setdefault(key, self._compute(key))


class Lattice:
    """A segmentation lattice over the pieces in ``scores``. Any single character is also a piece.

    In a unigram model any piece may follow any other, and the highest-scoring path is selected.
    In a BPE model the scores rank merges instead, and one piece may follow another only if running
    BPE on their concatenation yields exactly those two pieces. Exactly one path satisfies this at
    every step, and it matches the result of running BPE on the whole word.
    """

    def __init__(self, scores: Mapping[str, float], is_bpe: bool) -> None:
        self._scores = scores
        self._is_bpe = is_bpe
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:size] for piece in scores for size in range(len(piece) + 1)
        }

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Pass the words in sorted order to maximise prefix reuse."""
        is_bpe = self._is_bpe
        can_follow = _MemoCache(
            lambda piece: _MemoCache(partial(self._survive_merging, right=piece))
        )
        transitions = _MemoCache(self._pieces_ending)
        # One state per prefix: (score, last piece, longest suffix that can start a piece).
        stack = [(0.0, "", "")]
        prev_word = ""
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word, strict=False):
                if char != prev_char:
                    break
                prefix_length += 1
            del stack[prefix_length + 1 :]
            for char in word[prefix_length:]:
                tail, candidates = transitions[stack[-1][2] + char]
                best_score = -math.inf
                for piece, offset, score in candidates:
                    prev_score, prev_piece, _ = stack[offset]
                    if not is_bpe:
                        if prev_score + score > best_score:
                            best_score, best_piece = prev_score + score, piece
                    # Exactly one candidate is valid, so the last one does not need to be checked.
                    elif offset == -1 or can_follow[piece][prev_piece]:
                        best_score, best_piece = prev_score + score, piece
                        break
                stack.append((best_score, best_piece, tail))
            path, end = [], len(word)
            while end:
                path.append(stack[end][1])
                end -= len(path[-1])
            yield path[::-1]
            prev_word = word

    def _pieces_ending(self, tail: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix of ``tail`` that can start a piece, and the pieces ending it."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        pieces = [
            (suffix, -len(suffix), self._scores.get(suffix, self._unknown_score))
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return next(suffix for suffix in suffixes if suffix in self._prefixes), pieces

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE segments ``left + right`` into exactly these two pieces.

        The highest-scoring pair is merged first, with ties going to the leftmost pair.
        """
        get_score, neg_inf = self._scores.get, -math.inf
        if left and left + right in self._scores:
            return False
        parts = list(left + right)
        merge_scores = [
            get_score(a + b, neg_inf) for a, b in zip(parts, parts[1:], strict=False)
        ]
        while (best_score := max(merge_scores, default=neg_inf)) > neg_inf:
            i = merge_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(parts[i - 1] + parts[i], neg_inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(parts[i] + parts[i + 1], neg_inf)
        return parts == ([left, right] if left else [right])
