"""Tests for language identification accuracy on held-out data and its error-correcting output code."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.llm import queries
from foldmill.llm.language_id import UNDETERMINED, LanguageIdentifier, make_codewords
from tests.helpers import read_pandas, to_pandas
from tests.llm.prose import SYLLABLES, documents, prose

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (prose(seed, 40, language), language)
        for language in SYLLABLES
        for seed in range(25)
    ]
    return LanguageIdentifier.fit(
        create_local_df(
            spark,
            [*rows, (None, "north"), ("123", "west"), (prose(0), None)],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    result = to_pandas(queries.document_languages(spark, sample_dir)).merge(
        read_pandas(sample_dir, "documents")
    )
    held_out = result[result.held_out]
    assert 0.2 < len(held_out) / len(result) < 0.3 and result.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (7, 32), (8, 28), (100, 17)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = make_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors(identifier):
    for language_idx, codeword in enumerate(identifier.codewords):
        margins = 3.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (identifier.decode(margins).argmax(axis=1) == language_idx).all()


def test_decode_downweights_unreliable_bits_per_language(identifier):
    first, second = identifier.codewords[:2]
    flipped_bits = np.flatnonzero(first != second)[:3]
    margins = 3.0 * first
    weights = np.ones_like(identifier.trust)
    margins[flipped_bits], weights[0, flipped_bits] = -margins[flipped_bits], 0.1
    assert identifier.decode(margins[None]).argmax() == 1
    assert replace(identifier, trust=weights).decode(margins[None]).argmax() == 0


def test_handles_edge_case_texts_and_column_name_collisions(spark, identifier):
    mixed_text = prose(1, 300, "west") + " " + prose(1, 90_000, "east")
    texts = [
        None,
        "",
        "12 + 3 = 15 €",
        prose(77, 8, "south").upper(),
        mixed_text,
        prose(78),
        prose(78),
    ]
    docs = documents(spark, texts).withColumns(
        {"score": F.lit("old"), "language": F.lit("mine")}
    )
    result = to_pandas(identifier.transform(docs), "doc_id")
    assert result.lang_pred.tolist() == [UNDETERMINED] * 3 + [
        "south",
        "east",
        "north",
        "north",
    ]
    assert result.score[:3].tolist() == [0, 0, 0] and (result.score[3:] > 0.5).all()
    assert not result.ambiguous.any() and set(result.language) == {"mine"}


def test_flags_indistinguishable_languages_as_ambiguous(spark):
    rows = [
        (prose(seed), language)
        for seed in range(9)
        for language in ("twin", "other twin")
    ]
    (row,) = (
        LanguageIdentifier.fit(create_local_df(spark, rows, LABELLED_SCHEMA))
        .transform(documents(spark, [prose(50)]))
        .collect()
    )
    assert row.ambiguous and row.score == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("rows", "answer"),
    [
        ([], UNDETERMINED),
        ([("word", "only")], "only"),
        ([(None, "one"), ("1", "two")], UNDETERMINED),
    ],
)
def test_handles_insufficient_training_data(spark, rows, answer):
    model = LanguageIdentifier.fit(create_local_df(spark, rows, LABELLED_SCHEMA))
    assert model.transform(documents(spark, ["text"])).first().lang_pred == answer
    assert model.transform(documents(spark, [])).collect() == []
