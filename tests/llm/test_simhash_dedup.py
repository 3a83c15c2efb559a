"""Tests for SimHash grouping against all-pairs comparison, and for threshold allocation against exhaustive search."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from foldmill.llm import pigeonhole, tables
from foldmill.llm.components import spanning_links
from foldmill.llm.simhash_dedup import drop_near_duplicates, group_by_simhash
from foldmill.llm.tables import ScratchStore
from tests.llm.prose import documents, prose, find_connected_components


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        "u8",
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def test_groups_match_all_pairs_comparison(spark):
    base_words = prose("base", 900).split()
    variants = [
        " ".join([*base_words[:pos], "changed", *base_words[pos + 3 :]])
        for pos in range(0, 900, 30)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
        "a b",
        "a\x1cb c",
        "a b c d e",
        "A\tb\nc\x0bd\x0ce\r",
    ]
    texts = [
        *variants,
        *edge_cases,
        *map(prose, range(20)),
        *[prose("copy")] * 30,
        prose("long", 90_000),
    ]
    result = (
        group_by_simhash(documents(spark, texts).withColumn("node", F.lit(1)))
        .orderBy("doc_id")
        .collect()
    )
    fingerprints = list(map(plain_simhash, texts))
    assert [row.fingerprint % 2**64 for row in result] == fingerprints
    expected = find_connected_components(
        len(texts), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    assert [row.component_id for row in result] == expected
    assert len(set(expected)) < len(set(fingerprints))


@pytest.mark.parametrize("radius", [1, 4, 6])
def test_components_match_brute_force_for_skewed_and_correlated_fingerprints(
    spark, radius
):
    rng = np.random.default_rng(radius)
    bits = rng.random((150, 64)) < np.linspace(0.02, 0.5, 64)
    bits[:, 50:] = bits[:, [49]]
    bits = np.concatenate(
        [
            bits,
            bits ^ (rng.random(bits.shape) < radius / 64),
            bits[:1] ^ (rng.random((80, 64)) < 0.04),
        ]
    )
    fingerprints = np.unique(np.packbits(bits, axis=1).view(np.int64))
    edges = pigeonhole.hamming_links(
        spark.createDataFrame(pa.table({"node": fingerprints})),
        radius,
        ScratchStore(spark),
        8,
    )
    roots = dict(
        zip(
            *spanning_links(*(column.to_numpy() for column in edges.toArrow()))
            .to_pydict()
            .values()
        )
    )
    within_radius = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    expected = find_connected_components(
        len(fingerprints), lambda i, j: within_radius[i, j]
    )
    assert [roots.get(node, node) for node in fingerprints.tolist()] == fingerprints[
        expected
    ].tolist()


def test_does_not_broadcast_probes_or_large_index(spark, capsys, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 100)
    scratch = ScratchStore(spark)
    fingerprints = scratch.table(
        spark.range(500).select(F.xxhash64("id").alias("node"))
    )
    pigeonhole.hamming_links(fingerprints, 4, scratch).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 5)).cumsum(axis=2) ** 2
    feasible = [
        alloc
        for alloc in itertools.product(range(-1, 5), repeat=3)
        if sum(alloc) == 4 - 3 + 1
    ]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        total_costs = {
            alloc: sum(costs[part, query, t] for part, t in enumerate(alloc) if t >= 0)
            for alloc in feasible
        }
        assert total_costs[tuple(thresholds)] == pytest.approx(
            min(total_costs.values())
        )


def test_probe_plan_groups_correlated_bits_and_skips_their_partition(spark):
    rng = np.random.default_rng(0)
    bits = rng.random((40_000, 64)) < 0.5
    correlated_bits = np.arange(0, 64, 3)
    bits[:, correlated_bits] = bits[:, [0]]
    fingerprints = np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()
    plan = pigeonhole.ProbePlan.fit(
        spark.createDataFrame(pa.table({"node": fingerprints})), radius=4
    )
    assert sorted(plan.partitions[0]) == correlated_bits.tolist()
    assert (plan.thresholds(fingerprints)[0] == -1).all()


def test_large_corpus_uses_fewer_bit_partitions():
    assert [
        pigeonhole.choose_partition_count(n_rows, radius=4) for n_rows in (1e5, 1e10)
    ] == [3, 2]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        *((id, prose(1)) for id in (5, 5, None, 7)),
        (5, prose(2)),
        (None, prose(3)),
        (9, None),
        (8, ""),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, rows).withColumn("row_high", F.lit("mine"))
    ).collect()
    expected = [(8, ""), (5, prose(1)), (5, prose(2)), (None, prose(3))]
    assert len(deduplicated) == 4 and set(deduplicated) == {
        (*row, "mine") for row in expected
    }


def test_empty_input_returns_no_groups(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []
