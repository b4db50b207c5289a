"""Tokenizer libraries behind one interface, each with the places where its tokens must break.

A barrier is a place at which the tokenizer always starts a new token and across which it never
looks, judged from the two characters beside it alone. The tokens between two barriers are thus the
same in any text that has those characters.
"""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firstlight.llm.batches import (
    lengths_to_offsets,
    strings_to_buffers,
    buffers_to_strings,
    iter_text_slices,
)
from firstlight.llm.pieces import SPACE_MARK, get_normal_pieces, has_cross_word_pieces

_BYTES_PER_CALL = 1 << 15

_NEVER_MATCH = re.compile("(?!)")
_BEFORE_SPACE = re.compile(rf"(?<=[^\s{SPACE_MARK}]) ")
# The byte-level split pattern never continues a word into white space, nor a letter or digit into
# punctuation. The ranges are kana and the common Chinese characters, for texts without spaces.
_BYTE_LEVEL_BREAK = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[A-Za-z0-9ぁ-ゖァ-ヺ一-龥])[.,;:!?/+=，。、]"
)


class JsonEncoder:
    """A ``tokenizers`` model. Barriers are known for plain byte-level BPE."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        settings = json.loads(content)
        splitter = settings["pre_tokenizer"] or {}
        self._is_plain = (
            settings["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
            and not any(
                token["rstrip"]
                or token["single_word"]
                or _BYTE_LEVEL_BREAK.search(token["content"])
                for token in settings["added_tokens"]
            )
        )
        self.barrier = _BYTE_LEVEL_BREAK if self._is_plain else _NEVER_MATCH

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text. Equal stretches between barriers are encoded once."""
        data, text_offsets = strings_to_buffers(texts)
        is_border = np.zeros(len(data) + 1, bool)
        if self._is_plain:
            space, first_visible, last_visible = b" !~"
            is_visible = (data >= first_visible) & (data <= last_visible)
            is_border[1:-1] = is_visible[:-1] & (data[1:] == space)
        is_border[text_offsets] = True
        borders = np.flatnonzero(is_border)
        stretches = buffers_to_strings(data, borders).dictionary_encode()

        counts: list[int] = []
        for part in iter_text_slices(stretches.dictionary, _BYTES_PER_CALL):
            distinct = stretches.dictionary[part].to_pylist()
            counts += map(
                len,
                self._tokenizer.encode_batch_fast(distinct, add_special_tokens=False),
            )
        totals = lengths_to_offsets(
            np.array(counts, np.int64)[stretches.indices.to_numpy()]
        )
        return np.diff(totals[np.searchsorted(borders, text_offsets)])

    def token_starts(self, text: str) -> list[int]:
        """The character at which each token starts."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return [start for start, _ in encoding.offsets]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer


class PieceEncoder:
    """A ``sentencepiece`` model. Barriers are known if it keeps spaces and no piece spans one."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        model = SentencePieceProcessor(model_proto=content)
        keeps_spaces = model.normalize("a  b").endswith(f"a{SPACE_MARK * 2}b")
        is_plain = keeps_spaces and not has_cross_word_pieces(get_normal_pieces(model))
        self.barrier = _BEFORE_SPACE if is_plain else _NEVER_MATCH

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        return np.array([len(self._model.encode(text.as_py())) for text in texts])

    def token_starts(self, text: str) -> list[int]:
        """The character at which each token starts."""
        encoding = self._model.encode(text, return_type="offset_mapping")
        return [start for start, _ in encoding["offsets"]]

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)


Encoder = JsonEncoder | PieceEncoder


def load_encoder(path: str) -> Encoder:
    """Read a ``.json`` or ``.model`` file into an encoder that can be sent to tasks."""
    kinds = {".json": JsonEncoder, ".model": PieceEncoder}
    if Path(path).suffix not in kinds:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return kinds[Path(path).suffix](Path(path).read_bytes())
