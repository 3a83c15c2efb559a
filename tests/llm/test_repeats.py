"""Tests for repeated span detection against brute-force sliding window counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldmill.llm import repeats
from foldmill.llm.batches import flatten_bytes, map_sorted_groups
from foldmill.llm.repeats import (
    remove_spans_as_bytes,
    remove_spans_as_text,
    with_repeated_spans,
)
from foldmill.llm.suffix_sort import find_anchor_runs, group_equal_windows
from tests.llm.prose import documents, prose


def get_sliding_windows(text: bytes, window_size: int) -> list[bytes]:
    return [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]


def assert_matches_brute_force(docs, window_size, **options):
    spans_df = with_repeated_spans(docs, window_size, **options)
    rows = spans_df.withColumn(
        "kept", remove_spans_as_bytes("text", "repeated_spans")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        map(tuple, docs.collect())
    )
    texts = [(row.text or "").encode() for row in rows]
    counts = Counter(
        window for text in texts for window in get_sliding_windows(text, window_size)
    )
    for row, text in zip(rows, texts):
        is_repeated = np.zeros(len(text), bool)
        for start, window in enumerate(get_sliding_windows(text, window_size)):
            if counts[window] > 1:
                is_repeated[start : start + window_size] = True
        expected_spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        assert list(map(list, row.repeated_spans)) == expected_spans.tolist()
        assert row.kept == np.frombuffer(text, np.uint8)[~is_repeated].tobytes()


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=14, max_size=80), st.integers(1, 14))
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(text, window_size):
    windows = get_sliding_windows(text.encode(), window_size)
    data = np.frombuffer(text.encode(), np.uint8)
    suffixes = np.arange(len(windows))
    repeated, group_starts = group_equal_windows(
        data, suffixes, np.zeros(len(windows)), window_size
    )
    assert [windows[suffix] for suffix in repeated] == sorted(
        w for w in windows if windows.count(w) > 1
    )
    assert [windows[suffix] for suffix in repeated[group_starts]] == sorted(
        {w for w in windows if windows.count(w) > 1}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=40), min_size=1, max_size=5), st.integers(1, 8))
def test_each_window_is_in_one_run_and_equal_windows_share_an_anchor(
    texts, anchor_bytes
):
    anchor_by_window, run_windows = {}, []
    for runs in find_anchor_runs(
        *flatten_bytes(pa.array(texts)), 8, anchor_bytes, seed=0
    ):
        for row, start, length, anchor, _ in zip(*runs):
            for window in get_sliding_windows(
                texts[row][start : start + length].encode(), 8
            ):
                assert anchor_by_window.setdefault(window, anchor) == anchor
                run_windows.append(window)
    assert run_windows == [
        window for text in texts for window in get_sliding_windows(text.encode(), 8)
    ]


def test_edge_case_texts_match_brute_force_with_200_byte_window(spark):
    passage = prose("passage", 80)
    long_text = prose("long", 30_000, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose(3)}<{passage[:200]}>{prose(4)}"),
        (4, f"[{passage[:200]}]"),
        (5, f"({passage[250:449]})"),
        (6, f"{{{passage[250:449]}}}"),
        (7, "x" * 200),
        (8, "y" * 201),
        (9, "again and " * 700),
        (10, long_text + long_text[65_000:66_000]),
        (11, prose("cut")[:150]),
        (12, prose("cut")[150:]),
        (13, prose("cut")),
        (14, prose("twice")),
        (14, prose("twice")),
        (14, prose("same id")),
        (None, prose("no id") + passage[:230]),
        (None, prose("no id either")),
    ]
    assert_matches_brute_force(documents(spark, rows), 200)


def test_splitting_skewed_buckets_preserves_all_repeats(spark, small_batches):
    shared_text = prose("hot", 12)
    texts = [
        f"{prose(seed, 4)} {shared_text} {prose(-seed, 4)}" for seed in range(1, 40)
    ] + [prose("copy", 9)] * 30
    assert_matches_brute_force(documents(spark, texts), 24, bucket_runs=12)


def test_duplicate_rows_respect_bucket_limit_and_still_match_other_documents(
    spark, monkeypatch
):
    def spy_map_sorted_groups(segments, keys, *args):
        max_bucket_sizes.append(
            segments.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        )
        return map_sorted_groups(segments, keys, *args)

    max_bucket_sizes, text = [], prose("repeated", 12)
    monkeypatch.setattr(repeats, "map_sorted_groups", spy_map_sorted_groups)
    rows = [
        *[(1, text)] * 200,
        *[(None, prose("thrice", 9))] * 3,
        (2, f"<{text[5:40]}>"),
        (3, prose(3, 12)),
    ]
    assert_matches_brute_force(documents(spark, rows), 24, bucket_runs=20)
    assert 0 < max(max_bucket_sizes) <= 20


def test_span_removal_keeps_valid_utf8_and_preserves_colliding_columns(spark):
    docs = documents(spark, ["aé shared é", "bũ shared è", None]).withColumns(
        dict.fromkeys(["start", "bytes", "row_high", "repeated_spans"], F.lit("mine"))
    )
    result = (
        with_repeated_spans(docs, 6)
        .withColumn("rest", remove_spans_as_text("text", "repeated_spans"))
        .orderBy("doc_id")
    )
    assert [
        (row.rest, row.start, row.bytes, row.row_high) for row in result.collect()
    ] == [
        (remaining_text, "mine", "mine", "mine") for remaining_text in ("a", "b", None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans(documents(spark, [])).collect() == []
