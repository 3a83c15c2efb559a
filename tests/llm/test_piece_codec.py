"""Tests for streaming Viterbi against a full lattice search, and for token ids against SentencePiece."""

import itertools
import os
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.llm import queries
from foldmill.llm.piece_codec import PieceCodec, Vocabulary
from foldmill.llm.viterbi import UNKNOWN_PENALTY, Lattice
from tests.helpers import read_pandas, to_pandas
from tests.llm.prose import documents, prose

MIXED_TEXT = st.text("the ring\n.-=0é▁", max_size=60)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def processor(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def vocabulary(processor):
    return Vocabulary(processor.serialized_model_proto())


def get_committed_pieces(lattice, characters):
    """Yield the pieces of a single stream as they are committed. Unknown characters yield empty strings."""
    for commit in lattice.segment(
        np.array([ord(character)]) for character in characters
    ):
        yield from (lattice.texts[node] for node in commit.pieces)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.floats(-9, -0.1), min_size=1
    ),
    st.text("abcd", max_size=40),
)
def test_streaming_viterbi_score_matches_full_search(scores, text):
    all_scores = (
        dict.fromkeys(["", *"abcd"], min(scores.values()) - UNKNOWN_PENALTY) | scores
    )
    best = [0.0]
    for end in range(1, len(text) + 1):
        best.append(
            max(
                best[start] + all_scores[text[start:end]]
                for start in range(end)
                if text[start:end] in all_scores
            )
        )
    lattice = Lattice(scores, merges=False)
    pieces = list(get_committed_pieces(lattice, text))
    assert re.fullmatch("".join(piece or "." for piece in pieces), text)
    assert sum(all_scores[piece] for piece in pieces) == pytest.approx(best[-1])
    assert [
        lattice.texts[node]
        for _, node in sorted(lattice.segment_alone(np.array(list(text.encode()))))
    ] == pieces


def test_commits_pieces_incrementally_on_unbounded_stream():
    lattice = Lattice(
        {"a": -2.5, "b": -2.5, "c": -2.5, "ab": -1.5, "bc": -4.0, "ca": -4.5},
        merges=False,
    )
    assert list(
        itertools.islice(get_committed_pieces(lattice, itertools.cycle("abc")), 4)
    ) == ["ab", "c", "ab", "c"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(max_size=30) | MIXED_TEXT | st.text("aenrst", min_size=150), max_size=4
    )
)
def test_token_ids_match_sentencepiece_for_arbitrary_text(vocabulary, processor, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Return the serialized protobuf of a synthetic unigram model with `<unk>` followed by the given pieces."""

    def serialize_piece(text, score, kind):
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            kind,
        )
        return b"\x0a%c%b" % (len(body), body)

    return serialize_piece("<unk>", 0, kind=2) + b"".join(
        serialize_piece(*entry, kind=1) for entry in scores.items()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc ?", max_size=30) | st.just("abc" * 60), max_size=4))
def test_unigram_token_ids_match_sentencepiece(texts):
    model = build_unigram_model(
        {
            "▁": -1.3,
            "a": -2.1,
            "b": -2.6,
            "c": -3.3,
            "▁a": -2.9,
            "ab": -3.7,
            "bca": -4.15,
        }
    )
    expected = [
        sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)
        for text in texts
    ]
    assert (
        Vocabulary(model).encode(pa.array(texts, pa.string())).to_pylist() == expected
    )


def test_edge_case_texts_round_trip(spark, model_path, processor):
    texts = [
        None,
        "",
        " ",
        "  two  blanks ",
        "<s>\0\t🜁",
        " " * 500,
        "ab" * 20_000,
        prose(1, 50_000),
        "same",
        "same",
    ]
    codec = PieceCodec(spark, model_path)
    encoded_df = (
        documents(spark, texts)
        .withColumn("ids", F.lit("old"))
        .withColumn("ids", codec.encode("text"))
    )
    rows = (
        encoded_df.withColumn("decoded", codec.decode("ids"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in rows] == texts
    assert [row.ids for row in rows] == [None, *map(processor.encode, texts[1:])]
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_decodes_control_tokens_and_invalid_ids(spark, model_path, processor):
    word_id = processor.piece_to_id("▁word")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    id_lists = [
        [processor.bos_id(), word_id, processor.eos_id()],
        [word_id, invalid_byte_id],
        [word_id, None, -1, 10**6],
    ]
    decoded_df = create_local_df(spark, zip(id_lists), "ids array<int>").select(
        PieceCodec(spark, model_path).decode("ids")
    )
    assert [text for (text,) in decoded_df.collect()] == [
        "word",
        "word�",
        "word" + " ⁇ " * 3,
    ]


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, sample_dir, processor
):
    result = to_pandas(queries.piece_ids(spark, sample_dir)).merge(
        read_pandas(sample_dir, "documents")
    )
    assert list(map(list, result.token_ids)) == processor.encode(result.text.tolist())
    assert result.round_trip.all() and result.n_tokens.tolist() == list(
        map(len, result.token_ids)
    )
