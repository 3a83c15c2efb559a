"""Pack documents into training sequences with best-fit bin packing, separating duplicates and mixing sources.

A document is split only if it exceeds the sequence length. Each full-length chunk becomes its own sequence, and
only the remainder is packed. Remainders are hash-partitioned into shards of bounded size to avoid skew from hot
sources, large duplicate clusters or heavily repeated rows. Each shard is packed in decreasing order of size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldmill.llm.tables import ScratchStore

CAPACITY = 2048
MAX_CHUNKS_PER_SOURCE = 4
SHARD_ROWS = 4096

_SHARD_SHIFT = 32


def pack_sequences(
    docs: DataFrame,
    size: Column | str,
    source: Column | str,
    cluster: Column | str,
    capacity: int = CAPACITY,
    max_per_source: int = MAX_CHUNKS_PER_SOURCE,
    id_column: str = "doc_id",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return one row per packed chunk: id, `source`, `cluster`, `token_start`, `n_tokens`, `bin_id` and `bin_offset`.

    `size` is the document length in tokens. A bin holds at most `capacity` tokens, `max_per_source` chunks per
    source and one chunk per cluster. Every token is placed exactly once. Bin ids are unique but not consecutive.
    They do not depend on input partitioning, because ties in size are broken by document id.

    Null sources and clusters are exempt from their limits. A null, zero or negative size produces one empty chunk.
    Rows with null ids and duplicate rows are packed normally. Other columns are ignored, and empty input
    returns an empty result.
    """
    if min(capacity, max_per_source, shard_rows) < 1:
        raise ValueError("capacity, per_source and shard_rows must be positive")
    items_df = docs.select(id_column, source, cluster, size).toDF(
        "id", "source", "cluster", "size"
    )
    items_df = items_df.withColumn(
        "size", F.greatest(F.col("size").cast("long"), F.lit(0))
    )
    sharded_df = _dealt(items_df, shard_rows)
    schema = f"{items_df.schema.toDDL()}, shard long, full_chunks long, first_full_bin long, bin long, bin_offset long"
    packed_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, max_per_source), schema
    )

    chunks_df = packed_df.selectExpr(
        "*", "explode(sequence(0, full_chunks - if(bin IS NULL, 1, 0))) AS chunk"
    )
    return chunks_df.selectExpr(
        "id",
        "source",
        "cluster",
        f"chunk * {capacity} AS token_start",
        f"least(size - chunk * {capacity}, {capacity}) AS n_tokens",
        f"shiftleft(shard, {_SHARD_SHIFT}) + if(chunk < full_chunks, first_full_bin + chunk, bin) AS bin_id",
        "if(chunk < full_chunks, 0, bin_offset) AS bin_offset",
    ).withColumnRenamed("id", id_column)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, as a size estimate for texts that are not yet tokenised."""
    return F.regexp_count(text, F.lit(r"\S+"))


@dataclass
class Bin:
    """A sequence being packed. Bitmaps track the sources that have reached their quota and the clusters present."""

    number: int
    room: int
    full_sources: int = 0
    clusters: int = 0
    by_source: Counter = field(default_factory=Counter)


class BestFitPacker:
    """Packer that indexes open bins by free capacity. Bit r of `_rooms` is set if any bin has r tokens free."""

    def __init__(self, capacity: int, max_per_source: int):
        self.capacity = capacity
        self.per_source = max_per_source
        self.opened = 0
        self._rooms = 0
        self._bins: dict[int, dict[int, Bin]] = defaultdict(dict)

    def place(self, size: int, source_bit: int, cluster_bit: int) -> tuple[int, int]:
        """Add an item to the best-fitting eligible bin, or open a new one. Return the bin number and item offset."""
        best_bin = self._take_tightest(size, source_bit, cluster_bit)
        if best_bin is None:
            best_bin, self.opened = Bin(self.opened, self.capacity), self.opened + 1
        offset = self.capacity - best_bin.room
        best_bin.room -= size
        best_bin.clusters |= cluster_bit
        best_bin.by_source[source_bit] += 1
        if best_bin.by_source[source_bit] == self.per_source:
            best_bin.full_sources |= source_bit
        self._bins[best_bin.room][best_bin.number] = best_bin
        self._rooms |= 1 << best_bin.room
        return best_bin.number, offset

    def _take_tightest(
        self, free_capacity: int, source_bit: int, cluster_bit: int
    ) -> Bin | None:
        """Pop the fullest bin with at least `free_capacity` tokens free and no source or cluster conflict, if any."""
        while capacity_mask := self._rooms >> free_capacity:
            free_capacity += (capacity_mask & -capacity_mask).bit_length() - 1
            for candidate in self._bins[free_capacity].values():
                if not (
                    candidate.full_sources & source_bit
                    or candidate.clusters & cluster_bit
                ):
                    del self._bins[free_capacity][candidate.number]
                    if not self._bins[free_capacity]:
                        self._rooms ^= 1 << free_capacity
                    return candidate
            free_capacity += 1
        return None


def _dealt(df: DataFrame, shard_rows: int) -> DataFrame:
    """Return distinct items with `shard` and per-shard `copies`. Duplicates share a hash, so assign them round-robin."""
    counts_df = ScratchStore(df.sparkSession).table(
        df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    n_shards = math.ceil((counts_df.agg(F.sum("copies")).first()[0] or 1) / shard_rows)
    salted_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, least(copies, {n_shards}) - 1)) AS turn"
    )
    shard = (
        F.pmod(F.xxhash64(*df.columns), F.lit(n_shards)) + F.col("turn")
    ) % n_shards
    return salted_df.select(
        *df.columns,
        shard.alias("shard"),
        F.expr(f"(copies - turn - 1) DIV {n_shards} + 1 AS copies"),
    )


def _pack_shard(items: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    items = items.drop_columns("copies").take(
        np.repeat(np.arange(len(items)), items["copies"].to_numpy())
    )
    items = items.sort_by(
        [(name, "ascending") for name in ("id", "size", "source", "cluster")]
    )
    sizes = items["size"].to_numpy()
    source_bits = _bits(items["source"])
    cluster_bits = _bits(items["cluster"])
    full_chunks, remainders = divmod(sizes, capacity)
    packer = BestFitPacker(capacity, max_per_source)
    placements = [(None, None)] * len(items)
    for i in (-remainders).argsort(kind="stable").tolist():
        if remainders[i] or not sizes[i]:
            placements[i] = packer.place(
                int(remainders[i]), source_bits[i], cluster_bits[i]
            )
    bin_ids, offsets = map(partial(pa.array, type=pa.int64()), zip(*placements))
    first_full_bins = packer.opened + full_chunks.cumsum() - full_chunks
    new_columns = {
        "full_chunks": full_chunks,
        "first_full_bin": first_full_bins,
        "bin": bin_ids,
        "bin_offset": offsets,
    }
    return pa.table(dict(zip(items.column_names, items.columns)) | new_columns)


def _bits(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value in the shard to a unique single-bit mask, and null to 0."""
    codes = values.combine_chunks().dictionary_encode().indices
    return [0 if code is None else 1 << code for code in codes.to_pylist()]
