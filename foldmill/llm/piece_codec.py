"""Encode texts as SentencePiece token ids with streaming Viterbi, and decode ids back to text.

The `sentencepiece` package is used only to read the model file and apply its normalisation rules.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foldmill.functions.jobs import broadcast
from foldmill.llm.batches import (
    byte_slices,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    run_slices,
)
from foldmill.llm.viterbi import ROOT, Lattice

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_BATCH_BYTES = 8 << 20
_BATCH_IDS = 1 << 20
_MAX_LANE_LENGTH = 128


class PieceCodec:
    """Column functions for tokenising with a unigram or BPE model, loaded from any path that Spark can read."""

    def __init__(self, spark: SparkSession, model_path: str):
        model = bytes(
            spark.read.format("binaryFile").load(model_path).first()["content"]
        )
        self._vocabulary = broadcast(spark, Vocabulary(model))

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as ids, without BOS or EOS tokens. Null stays null; empty text returns an empty array."""
        broadcast_vocab = self._vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            return broadcast_vocab.value.encode(texts)

        return F.arrow_udf(encode, "array<int>")(F.make_valid_utf8(text))

    def encode_verified(self, text: Column | str) -> Column:
        """Return a struct of `token_ids` and a `round_trip` flag that is true if they decode to the original text."""
        broadcast_vocab = self._vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            matches = [
                pc.equal(broadcast_vocab.value.decode(ids[rows]), texts[rows])
                for rows in byte_slices(texts)
            ]
            round_trip = (
                pa.chunked_array(matches, pa.bool_()).combine_chunks().fill_null(True)
            )
            return pa.StructArray.from_arrays(
                [ids, round_trip], ["token_ids", "round_trip"]
            )

        return F.arrow_udf(encode, "token_ids array<int>, round_trip boolean")(
            F.make_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text. Null stays null.

        Control ids are dropped, null or out-of-range ids decode as the unknown token, and invalid UTF-8 becomes U+FFFD.
        Decoding reverses encoding except for the model's normalisation, which always treats U+2581 as a space.
        """
        broadcast_vocab = self._vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(id_lists)

        return F.arrow_udf(decode, "string")(ids)


class Vocabulary:
    """Executor-side model that encodes and decodes one Arrow batch at a time."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_checks = (
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_byte,
            self._model.is_unused,
        )
        all_ids = range(self._model.get_piece_size())
        piece_ids = {
            self._model.id_to_piece(id): id
            for id in all_ids
            if not any(check(id) for check in special_checks)
        }
        self._byte_ids = np.array(
            [id for id in all_ids if self._model.is_byte(id)], np.int32
        )
        self._surfaces = pa.array(map(self._surface, all_ids), pa.large_binary())
        self._adds_space = self._model.normalize("a").startswith(SPACE_MARK)
        scores = {piece: self._model.get_score(id) for piece, id in piece_ids.items()}
        # BPE scores are merge ranks, whereas unigram scores are log probabilities.
        self._lattice = Lattice(
            scores, merges=all(score.is_integer() for score in scores.values())
        )
        self._joinable = _joinable_bytes(scores)
        self._node_ids = np.array(
            [piece_ids.get(text, self._model.unk_id()) for text in self._lattice.texts],
            np.int32,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        for rows in byte_slices(texts, _BATCH_BYTES // 2):
            normalised = [
                self._model.normalize(text) if text else ""
                for text in texts[rows].to_pylist()
            ]
            data, offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
            # No piece spans these boundaries, so all paths converge there and duplicate segments are searched once.
            is_boundary = np.ones(len(data) + 1, bool)
            is_boundary[1:-1] = ~self._joinable[
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ]
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            segments = unflatten_bytes(data, boundaries)
            id_chunks = [
                self._packed_ids(segments[batch])
                for batch in run_slices(boundaries[:-1] // _BATCH_BYTES)
            ]
            id_bytes, byte_offsets = flatten_bytes(
                pa.chunked_array(id_chunks, pa.large_binary()).combine_chunks()
            )
            ids.append(id_bytes.view(np.int32))
            counts.append(
                np.diff(byte_offsets[np.searchsorted(boundaries, offsets)]) // 4
            )
        ids = np.concatenate(ids)
        list_offsets = lengths_to_offsets(np.concatenate(counts))
        # Without byte fallback, consecutive unknown characters within a text collapse to a single id.
        unk_indices = np.flatnonzero(ids == self._model.unk_id())
        repeated_unk_indices = np.setdiff1d(
            unk_indices[1:][np.diff(unk_indices) == 1], list_offsets
        )
        list_offsets = (
            list_offsets - np.searchsorted(repeated_unk_indices, list_offsets)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, np.delete(ids, repeated_unk_indices), mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for rows in run_slices(lengths_to_offsets(counts)[:-1] // _BATCH_IDS):
            ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
            )
            data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
            text_bytes = unflatten_bytes(
                data, byte_offsets[lengths_to_offsets(counts[rows])]
            )
            decoded = (text.decode(errors="replace") for text in text_bytes.to_pylist())
            texts.append(
                pa.array(
                    (text.removeprefix(" " * self._adds_space) for text in decoded),
                    pa.string(),
                )
            )
        return pc.if_else(
            id_lists.is_valid(),
            pa.chunked_array(texts, pa.string()).combine_chunks(),
            None,
        )

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as a binary value of packed 32-bit integers."""
        dict_array = segments.dictionary_encode()
        data, offsets = flatten_bytes(dict_array.dictionary)
        is_char_start = data & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_char_start)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        nodes = self._best_paths(code_points, char_offsets[offsets])[
            char_offsets[1:] - 1
        ]
        ids = self._node_ids[nodes]
        use_byte_fallback = (
            (nodes != ROOT) & (ids == self._model.unk_id()) & (len(self._byte_ids) > 0)
        )
        ids[use_byte_fallback] = self._byte_ids[data[use_byte_fallback]]
        is_token = use_byte_fallback | (is_char_start & (nodes != ROOT))
        return unflatten_bytes(
            ids[is_token].view(np.uint8), 4 * lengths_to_offsets(is_token)[offsets]
        ).take(dict_array.indices)

    def _best_paths(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best-path piece that ends at each code point of the segments, or `ROOT` if there is none."""
        nodes = np.full(len(code_points), ROOT)
        lengths = np.diff(offsets)
        for i in np.flatnonzero(lengths > _MAX_LANE_LENGTH):
            for pos, piece in self._lattice.segment_alone(
                code_points[offsets[i] : offsets[i + 1]]
            ):
                nodes[offsets[i] + pos - 1] = piece
            lengths[i] = 0
        starts = offsets[np.argsort(-lengths)]
        n_active = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        for commit in self._lattice.segment(
            code_points[starts[:n_lanes] + pos] for pos, n_lanes in enumerate(n_active)
        ):
            nodes[starts[commit.lanes] + commit.place - 1] = commit.pieces
        return nodes

    def _surface(self, id: int) -> bytes:
        piece = self._model.id_to_piece(id)
        if self._model.is_byte(id):
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(id):
            return b""
        return (
            UNKNOWN_TEXT
            if self._model.is_unknown(id)
            else piece.replace(SPACE_MARK, " ")
        ).encode()


def _joinable_bytes(pieces) -> np.ndarray:
    """Build a lookup table, indexed by 16-bit byte pair, of the bytes that can be adjacent in a piece or character."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        joinable[pair] = True
    return joinable.ravel()
