"""Tests for weighted SimHash against a reference implementation, and for block tables against brute-force search."""

import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.llm.fingerprints import (
    MAX_TERM_WEIGHT,
    as_hex,
    with_fingerprints,
    with_neighbour_counts,
)
from tests.llm.prose import documents, prose


def compute_reference_fingerprint(text):
    words = [
        word.encode()
        for word in re.split(
            f"[ \t-\r{re.escape(string.punctuation)}]", (text or "").lower()
        )
        if word
    ]
    bit_weights = np.zeros(64, int)
    for word, next_word in zip(words, [*words[1:], b""]):
        term_hash = xxhash.xxh64_intdigest(word, 42)
        term_hash = (
            xxhash.xxh64_intdigest(next_word, term_hash) if next_word else term_hash
        )
        signs = np.where(
            np.uint64(term_hash) >> np.arange(64, dtype="u8") & np.uint64(1), 1, -1
        )
        bit_weights += signs * min(len(word + next_word), MAX_TERM_WEIGHT)
    return sum(1 << bit for bit in range(64) if bit_weights[bit] > 0)


def test_fingerprints_match_reference_and_preserve_similarity(spark, capsys):
    base_text = prose("base", 400, "south")
    edge_cases = [None, "", "?!", "one", "ab cd", prose(1, 20_000)]
    texts = [
        base_text,
        base_text.upper(),
        base_text + " more",
        prose("other", 400, "south"),
        *edge_cases,
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (0, base_text), (None, "one")]
    ).withColumns({"word": F.lit(1), "total": F.lit(2)})
    result_df = with_fingerprints(docs_df, ["doc_id", "total"]).select(
        "doc_id", "total", as_hex("fingerprint")
    )
    expected = [compute_reference_fingerprint(text) for text in texts]
    assert result_df.orderBy("doc_id").collect() == [
        (doc_id, 2, f"{fingerprint:016x}")
        for doc_id, fingerprint in [(None, expected[7]), *enumerate(expected)]
    ]
    distances = [
        (expected[0] ^ fingerprint).bit_count() for fingerprint in expected[1:4]
    ]
    assert (
        distances[0] == 0
        and distances[1] <= 3
        and distances[2] > 16
        and expected[4:7] == [0, 0, 0]
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_block_tables_find_every_neighbour_once(spark, radius):
    rng = np.random.default_rng(radius)
    centres = rng.random((12, 64)) < 0.5
    bits = centres[rng.choice(12, 240, p=[0.45] + [0.05] * 11)] ^ (
        rng.random((240, 64)) < 0.03
    )
    fingerprints = np.packbits(bits, axis=1).view(np.int64).ravel()
    fingerprints_df = create_local_df(
        spark,
        [*enumerate(fingerprints.tolist()), (240, None)],
        "doc_id long, fingerprint long",
    )
    result_df = with_neighbour_counts(
        fingerprints_df.withColumn("n_near", F.lit("old")), radius, block_rows=16
    ).orderBy("doc_id")
    within_radius = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    expected = [
        *zip(within_radius.sum(axis=1) - 1, within_radius.argmax(axis=1)),
        (0, None),
    ]
    assert result_df.select("n_near", "first_near_id").collect() == expected


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        with_neighbour_counts(with_fingerprints(documents(spark, []))).collect() == []
    )
