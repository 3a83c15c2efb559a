"""Tests for best-fit packing against a brute-force bin search, and for packing invariants."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.llm import queries
from foldmill.llm.packing import CAPACITY, BestFitPacker, pack_sequences
from tests.helpers import read_pandas, to_pandas

ITEMS_SCHEMA = "doc_id long, n long, origin string, family long"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 20),
            st.sampled_from([0, 1, 2]),
            st.sampled_from([0, 1, 2, 4, 8]),
        )
    ),
    st.integers(1, 3),
)
def test_places_each_item_in_fullest_feasible_bin(items, max_per_source):
    packer = BestFitPacker(20, max_per_source)
    bins = {}
    for size, source, cluster in items:
        loads = {
            bin_id: sum(item[0] for item in bin_items)
            for bin_id, bin_items in bins.items()
            if sum(item[0] for item in bin_items) + size <= 20
            and sum(item[1] & source > 0 for item in bin_items) < max_per_source
            and not any(item[2] & cluster for item in bin_items)
        }
        bin_id, offset = packer.place(size, source, cluster)
        assert offset == max(loads.values(), default=0)
        assert loads[bin_id] == offset if loads else bin_id == len(bins)
        bins.setdefault(bin_id, []).append((size, source, cluster))


def test_skewed_sources_and_clusters_satisfy_constraints_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    rows = [
        (
            id,
            rng.choice([5, 5, 31, 100, 250]),
            rng.choice("aaabcdef"),
            id if id % 3 else 0,
        )
        for id in range(900)
    ]
    docs = create_local_df(spark, rows, ITEMS_SCHEMA)
    result, repartitioned_result = (
        to_pandas(
            pack_sequences(df, "n", "origin", "family", 100, 2, shard_rows=200),
            "bin_id",
            "bin_offset",
        )
        for df in (docs, docs.repartition(5))
    )
    assert result.equals(repartitioned_result)
    assert result.groupby("doc_id").n_tokens.sum().tolist() == [
        size for _, size, _, _ in rows
    ]
    assert result.groupby("doc_id").token_start.agg(sorted).tolist() == [
        list(range(0, row[1], 100)) for row in rows
    ]
    assert result.bin_offset.equals(
        result.groupby("bin_id").n_tokens.cumsum() - result.n_tokens
    )
    assert (result.bin_offset + result.n_tokens).max() == 100
    assert (
        result.value_counts(["bin_id", "source"]).max() == 2
        and result.value_counts(["bin_id", "cluster"]).max() == 1
    )


def test_distributes_duplicate_rows_evenly_across_shards(spark):
    docs = create_local_df(
        spark,
        [(id, 7, "a", id) for id in range(395)] + [(None, 9, "b", None)] * 605,
        ITEMS_SCHEMA,
    )
    result = to_pandas(
        pack_sequences(docs, "n", "origin", "family", 100, 2, shard_rows=100)
    )
    assert result.n_tokens.value_counts().to_dict() == {7: 395, 9: 605}
    duplicates_per_shard = result.doc_id.isna().groupby(result.bin_id // 2**32).sum()
    assert sorted(duplicates_per_shard) == [60] * 5 + [61] * 5


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, 0, None, None),
        (3, -4, None, None),
        (None, 3, None, None),
        *[(4, 2, "a", 7)] * 2,
    ]
    docs = create_local_df(spark, rows, ITEMS_SCHEMA).withColumns(
        {"size": F.lit("x"), "shard": F.lit("y"), "bin_id": F.lit("z")}
    )
    result = pack_sequences(docs, "n", "origin", "family", 10, 1).orderBy(
        "doc_id", "bin_id"
    )
    assert result.select("doc_id", "n_tokens", "bin_id").collect() == [
        (None, 3, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 2, 0),
        (4, 2, 1),
    ]
    assert pack_sequences(docs.limit(0), "n", "origin", "family").collect() == []


def test_packs_sample_documents_with_high_utilization(spark, sample_dir):
    result = to_pandas(queries.packed_documents(spark, sample_dir))
    docs = read_pandas(sample_dir, "documents")
    assert result.groupby("doc_id").n_tokens.sum().to_dict() == dict(
        zip(docs.doc_id, docs.text.str.encode("utf-8").map(bytes.split).map(len))
    )
    assert result.n_tokens.sum() > 0.95 * CAPACITY * result.bin_id.nunique()
    assert not result.merge(docs, on="doc_id").duplicated(["bin_id", "text"]).any()
