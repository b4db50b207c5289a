"""SentencePiece encoding and decoding, with the same ids as the ``sentencepiece`` library.

The library loads the model and normalises text; segmentation uses a shared-prefix Viterbi search.
Each task reads several megabytes of text at a time, segments the distinct space-marked words in a
single trie traversal, and reassembles each document from its words. Deduplicating words across
tasks would shuffle every word in the corpus, which is far more expensive than the search.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from firstlight.llm.batches import (
    Batches,
    arrow_schema,
    group_batches,
    map_batches,
    lengths_to_offsets,
    strings_to_buffers,
    buffers_to_strings,
)
from firstlight.llm.corpus import read_corpus, select_texts, tokenizer_path
from firstlight.llm.viterbi import Lattice

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_TRIE_TEXT_BYTES = 12 << 20


class PieceCodec:
    """Encoder and decoder for a unigram or BPE SentencePiece model with no cross-word pieces.

    The model is serialised to tasks as raw file bytes, and its lookup tables are built lazily, once
    per task. User-defined symbols are treated like any other piece.
    """

    def __init__(self, model_path: str) -> None:
        self._model = Path(model_path).read_bytes()

    def encode(self, text_chunks: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Yield the piece id lists for each chunk of texts, sharing one trie across all chunks."""
        word_chunks, offsets = zip(*map(self._marked_words, text_chunks), strict=True)
        word_chunks = pa.chunked_array(word_chunks).unify_dictionaries().chunks
        pa.default_memory_pool().release_unused()
        ids_by_word = self._segment(word_chunks[0].dictionary)
        for words, word_offsets in zip(word_chunks, offsets, strict=True):
            ids = ids_by_word.take(words.indices)
            yield pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        dummy_prefix = (
            self._processor.normalize("a").removesuffix("a").replace(SPACE_MARK, " ")
        )
        texts = (
            row.as_py().decode(errors="replace")
            for row in pc.binary_join(surfaces, b"")
        )
        return pa.array(
            (text.removeprefix(dummy_prefix) for text in texts), pa.string()
        )

    def _marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words, including leading space marks, and each text's offsets into them."""
        data, text_offsets = strings_to_buffers(
            pa.array(map(self._processor.normalize, texts.to_pylist()))
        )
        first, second, third = SPACE_MARK.encode()
        marks = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marks] = True
        is_boundary[marks + len(SPACE_MARK.encode())] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return buffers_to_strings(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def _segment(self, words: pa.Array) -> pa.Array:
        """Segment each distinct word into a list of piece ids."""
        order = pc.sort_indices(words).to_numpy()
        ids = array("i")
        offsets = array("i", [0])
        get_id = self._ids.get
        for pieces in self._lattice.segment(word.as_py() for word in words.take(order)):
            piece_ids = list(map(get_id, pieces))
            ids.extend(self._with_fallback(pieces) if None in piece_ids else piece_ids)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(order)
        )

    def _with_fallback(self, pieces: list[str]) -> Iterator[int]:
        """Yield piece ids. Out-of-vocabulary runs use byte fallback, or else one unknown id."""
        for is_known, run in groupby(pieces, self._ids.__contains__):
            if is_known:
                yield from map(self._ids.get, run)
            else:
                ids = [self._byte_ids[byte] for byte in "".join(run).encode()]
                yield from ids[:1] if ids[0] == self._processor.unk_id() else ids

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return get_normal_pieces(self._processor)

    @cached_property
    def _byte_ids(self) -> list[int]:
        return [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def _lattice(self) -> Lattice:
        if has_cross_word_pieces(self._ids):
            raise ValueError("the model has pieces that span words")
        scores = {
            piece: self._processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # Unigram scores are log probabilities, while BPE scores are integer ranks.
        return Lattice(
            scores, is_bpe=all(score.is_integer() for score in scores.values())
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [b""] * len(self._processor)
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        unk_id = self._processor.unk_id()
        surfaces[unk_id] = self._processor.decode([unk_id]).encode()
        return pa.array(surfaces)


def get_normal_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each piece to its id, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = list(range(len(model)))
    special_flags = zip(*(check(piece_ids) for check in special_checks), strict=True)
    entries = zip(model.id_to_piece(piece_ids), piece_ids, special_flags, strict=True)
    return {piece: piece_id for piece, piece_id, flags in entries if not any(flags)}


def has_cross_word_pieces(pieces: dict[str, int]) -> bool:
    """Return whether any piece contains a space mark after a non-space character."""
    return any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` for every document.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false when
    normalisation changes the text or the text itself contains the space mark. The model file is
    read by the calling process, so executors do not need a copy.

    Null and empty texts have no tokens, and long texts are not truncated. Ties between
    segmentations go to the one with the longer last piece. Duplicate rows and null ids are
    preserved. Other columns are ignored.
    """
    codec = PieceCodec(model_path)
    schema = "doc_id BIGINT, token_ids ARRAY<INT>, n_tokens BIGINT, round_trip BOOLEAN"
    output_schema = arrow_schema(schema)

    def encode(batches: Batches) -> Batches:
        for batch_group in group_batches(batches, _TRIE_TEXT_BYTES):
            encoded = codec.encode([batch["text"] for batch in batch_group])
            for batch, ids in zip(batch_group, encoded, strict=True):
                round_trip = pc.equal(codec.decode(ids), batch["text"])
                columns = [batch["doc_id"], ids, ids.value_lengths(), round_trip]
                yield pa.record_batch(columns, schema=output_schema)

    return map_batches(select_texts(documents), encode, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    codec = PieceCodec(model_path)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return encoded.select("doc_id", decode("token_ids").alias("text"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(read_corpus(spark, data_dir), tokenizer_path(MODEL_FILE))
