"""Find and remove duplicate substrings in a corpus using a depth-limited radix sort of suffixes.

Suffixes are sorted by their first `window` bytes only, most significant digit first. The groups that are
still tied at that depth are exactly the repeated windows.

1. The first digit is the window's anchor (minimizer), which adjacent suffixes share. Spark partitions on it, so a
   run of suffixes is shuffled as one record. Runs with a unique anchor are dropped before their bytes are shuffled.
2. The remaining digits are the window's bytes. Each task sorts its buckets on them, one pass per digit.
3. Skewed buckets are salted and sorted in parts. One representative of each distinct window in each part is then
   sorted again, with an anchor that spans the whole window, until no bucket needs splitting.

Hashes are only used to partition suffixes. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldmill.functions.frames import union_all, make_unique_column_names
from foldmill.llm.batches import (
    Batches,
    byte_slices,
    flatten_bytes,
    map_sorted_groups,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    run_slices,
)
from foldmill.llm.suffix_sort import find_anchor_runs, group_equal_windows
from foldmill.llm.tables import ROW_KEY, ScratchStore, row_key

WINDOW_BYTES = 200
BUCKET_RUNS = 1000

_PIECE_KEY = ["piece_high", "piece_low"]
_RUNS = (
    "piece_high long, piece_low int, start long, length long, anchor long, sites long"
)
_SEGMENTS = (
    "row_high long, row_low int, start long, anchor long, parts long, bytes binary"
)
_FINDINGS = "row_high long, row_low int, start long, stop long, bytes binary"
_SORT_BYTES = 1 << 20


def with_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_runs: int = BUCKET_RUNS,
) -> DataFrame:
    """Add `repeated_spans`: the maximal byte ranges (start, stop) covered by windows that occur more than once.

    Texts are compared in full, as UTF-8. Matches may overlap or occur within one document, but never cross document
    boundaries. Every occurrence is marked. `bucket_runs` sets the sort bucket size and does not affect the result.

    All rows are returned, including those with null or duplicate ids. Texts that are null, empty or shorter than
    `window` have no spans. Duplicate rows count as repeats of each other. Other columns are passed through,
    except that an existing `repeated_spans` is overwritten. Empty input produces an empty result.
    """
    if window < 1 or bucket_runs < 2:
        raise ValueError("window must be at least 1 and bucket_runs at least 2")
    texts = docs.select(
        *row_key(id_column, text_column),
        F.lit(0).cast("long").alias("start"),
        utf8_bytes(text_column).alias("bytes"),
    )
    spans = _merge_ranges(_find_repeated_ranges(texts, window, bucket_runs))

    docs = docs.drop("repeated_spans")
    join_keys = make_unique_column_names(ROW_KEY, docs.columns)
    keyed_docs = docs.select("*", *row_key(id_column, text_column, names=join_keys))
    joined = keyed_docs.join(
        spans.toDF(*join_keys, "repeated_spans"), join_keys, "left"
    ).drop(*join_keys)
    return joined.withColumn("repeated_spans", F.coalesce("repeated_spans", F.array()))


def utf8_bytes(text: Column | str) -> Column:
    """Return the UTF-8 bytes that span offsets refer to. Null text is treated as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def remove_spans_as_bytes(text: Column | str, spans: Column | str) -> Column:
    """Remove the spans and return the remaining UTF-8 bytes. Null text is treated as empty."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _remaining_parts(texts, span_lists)), pa.binary())

    return F.arrow_udf(remove_spans, "binary")(utf8_bytes(text), spans)


def remove_spans_as_text(text: Column | str, spans: Column | str) -> Column:
    """Remove the spans and any partially covered characters, returning valid text. Null text stays null."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = _remaining_parts(texts, span_lists)
        return pa.array(
            ("".join(part.decode(errors="ignore") for part in parts) for parts in rows),
            pa.string(),
        )

    return F.when(
        F.isnotnull(text), F.arrow_udf(remove_spans, "string")(utf8_bytes(text), spans)
    )


def _remaining_parts(texts: pa.Array, span_lists: pa.Array) -> Iterator[list[bytes]]:
    for value, spans in zip(texts, span_lists.to_pylist()):
        text = value.as_py()
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(text),
        ]
        yield [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]


def _find_repeated_ranges(texts: DataFrame, window: int, bucket_runs: int) -> DataFrame:
    """Return possibly overlapping (start, stop) ranges of repeated windows, re-sorting until no bucket is split."""
    scratch = ScratchStore(texts.sparkSession)
    pieces = texts
    anchor_bytes = max(1, window // 3)
    range_dfs = []
    for level in itertools.count():
        segments = _find_shared_segments(
            pieces, window, anchor_bytes, level, bucket_runs, scratch
        )
        salt = F.pmod(F.xxhash64(*ROW_KEY, "start", F.lit(level)), F.col("parts"))
        bucketed = segments.select(
            *ROW_KEY,
            "start",
            "bytes",
            F.xxhash64("anchor", salt).alias("bucket"),
            (F.col("parts") > 1).alias("split"),
        )
        results = scratch.table(
            map_sorted_groups(
                bucketed, ["bucket"], partial(_sort_buckets, window), _FINDINGS
            )
        )
        range_dfs.append(results.where("bytes IS NULL").drop("bytes"))
        pieces = results.where("bytes IS NOT NULL").drop("stop")
        anchor_bytes = window
        if pieces.isEmpty():
            return union_all(range_dfs)


def _find_shared_segments(
    pieces: DataFrame,
    window: int,
    anchor_bytes: int,
    seed: int,
    bucket_runs: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Return the bytes of each run whose anchor occurs at multiple positions, with its bucket's number of `parts`."""

    def extract_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in find_anchor_runs(
                *flatten_bytes(batch["bytes"]), window, anchor_bytes, seed
            ):
                piece_keys = batch.select(_PIECE_KEY).take(runs.row)
                yield pa.record_batch(
                    [*piece_keys.columns, *runs[1:]], [*_PIECE_KEY, *runs._fields[1:]]
                )

    keyed_pieces = pieces.select(
        "*", *row_key(*ROW_KEY, "start", F.length("bytes"), names=_PIECE_KEY)
    )
    runs = scratch.table(
        keyed_pieces.select(*_PIECE_KEY, "bytes").mapInArrow(extract_runs, _RUNS)
    )
    sizes = runs.groupBy("anchor").agg(
        F.sum("sites").alias("sites"), F.ceil(F.count("*") / bucket_runs).alias("parts")
    )
    shared_anchors = scratch.table(sizes.where("sites > 1").drop("sites"))
    run_list = F.collect_set(F.struct("start", "length", "anchor", "parts"))
    by_piece = runs.join(shared_anchors, "anchor").groupBy(*_PIECE_KEY)
    candidate_runs = scratch.table(
        by_piece.agg(
            run_list.alias("runs"), (F.count("*") > 2 * F.size(run_list)).alias("many")
        )
    )
    scratch.drop(runs, shared_anchors)
    return _with_runs(keyed_pieces, candidate_runs).mapInArrow(
        _extract_segments, _SEGMENTS
    )


def _with_runs(pieces: DataFrame, candidate_runs: DataFrame) -> DataFrame:
    """Join each piece to its candidate `runs`.

    Rows with the same id and text hash identically, so salting cannot separate them. Hot keys (flagged `many`) are
    reduced to two copies: these still match each other, and spans are reported under the key that all copies share.
    """
    regular_runs, hot_runs = (
        candidate_runs.where(condition).drop("many")
        for condition in ("NOT many", "many")
    )
    joined = pieces.join(regular_runs, _PIECE_KEY)
    if hot_runs.isEmpty():
        return joined
    deduplicated = (
        pieces.join(hot_runs, _PIECE_KEY, "left_semi")
        .distinct()
        .join(hot_runs, _PIECE_KEY)
    )
    return joined.unionByName(
        deduplicated.withColumn("copy", F.explode(F.lit([1, 2]))).drop("copy")
    )


def _extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in byte_slices(batch["bytes"]):
            pieces = batch[row_slice]
            data, offsets = flatten_bytes(pieces["bytes"])
            piece_indices = pc.list_parent_indices(pieces["runs"]).to_numpy()
            runs = pieces["runs"].flatten()
            starts = offsets[piece_indices] + runs.field("start").to_numpy()
            content = _substrings(
                data, starts, starts + runs.field("length").to_numpy()
            )
            locations = _to_document_offsets(pieces, offsets, starts)
            bucket_columns = {
                "anchor": runs.field("anchor"),
                "parts": runs.field("parts"),
            }
            yield pa.record_batch(locations | bucket_columns | {"bytes": content})


def _sort_buckets(window: int, segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Sort whole buckets in batches of roughly `_SORT_BYTES` bytes."""
    starts = lengths_to_offsets(pc.binary_length(segments["bytes"]).to_numpy())[:-1]
    bucket_starts = np.maximum.accumulate(
        starts * is_run_start(segments["bucket"].to_numpy())
    )
    for row_slice in run_slices(bucket_starts // _SORT_BYTES):
        yield from _sort_segments(window, segments[row_slice])


def _sort_segments(window: int, segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield repeated ranges (null `bytes`) and representative windows from split buckets (non-null `bytes`)."""
    # Deduplicate before sorting, since identical segments would stay tied through every pass.
    codes = segments["bytes"].dictionary_encode().indices.to_numpy()
    _, first_indices, segment_counts = np.unique(
        codes, return_index=True, return_counts=True
    )
    duplicates = segments.filter(segment_counts[codes] > 1)
    yield _build_range_batch(
        {name: duplicates[name] for name in [*ROW_KEY, "start"]},
        pc.binary_length(duplicates["bytes"]).to_numpy(),
    )

    distinct = segments.take(first_indices)
    data, offsets = flatten_bytes(distinct["bytes"])
    window_counts = np.diff(offsets) - window + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    tied, is_group_start = group_equal_windows(
        data, suffixes, np.repeat(distinct["bucket"].to_numpy(), window_counts), window
    )
    starts, stops = _covered_ranges(np.sort(tied), offsets, window)
    yield _build_range_batch(
        _to_document_offsets(distinct, offsets, starts), stops - starts
    )

    unresolved = suffixes[
        np.repeat(distinct["split"].to_numpy(zero_copy_only=False), window_counts)
    ]
    starts, stops = _covered_ranges(
        np.setdiff1d(unresolved, tied[~is_group_start], assume_unique=True),
        offsets,
        window,
    )
    yield _build_range_batch(
        _to_document_offsets(distinct, offsets, starts),
        stops - starts,
        _substrings(data, starts, stops),
    )


def _covered_ranges(
    suffixes: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range covered by each run of consecutive, ascending suffixes within a segment."""
    run_starts = np.flatnonzero(
        is_run_start(suffixes - np.arange(len(suffixes))) | np.isin(suffixes, offsets)
    )
    return (
        suffixes[run_starts],
        suffixes[run_starts] + np.diff(run_starts, append=len(suffixes)) + window - 1,
    )


def _to_document_offsets(
    pieces: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> dict[str, pa.Array]:
    """Map positions in the pieces' concatenated bytes to a document key and a `start` offset in that document."""
    piece_indices = np.searchsorted(offsets, positions, side="right") - 1
    starts = (
        pieces["start"].to_numpy()[piece_indices] + positions - offsets[piece_indices]
    )
    return {name: pieces[name].take(piece_indices) for name in ROW_KEY} | {
        "start": pa.array(starts)
    }


def _build_range_batch(
    locations: dict[str, pa.Array], lengths: np.ndarray, content: pa.Array | None = None
) -> pa.RecordBatch:
    content = pa.nulls(len(lengths), pa.binary()) if content is None else content
    return pa.record_batch(
        locations | {"stop": locations["start"].to_numpy() + lengths, "bytes": content}
    )


def _substrings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges and collect them into a sorted array."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_ranges = ranges.groupBy(*ROW_KEY, "start").agg(F.max("stop").alias("stop"))
    flagged = longest_ranges.withColumn("opens", F.col("start") > prev_max_stop)
    numbered = flagged.withColumn("span", F.count_if("opens").over(window_spec))
    spans = numbered.groupBy(*ROW_KEY, "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop")))
    )
