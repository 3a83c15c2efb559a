"""Group near-duplicate documents by the Hamming distance between SimHash fingerprints of their word shingles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldmill.functions.frames import make_unique_column_names
from foldmill.llm.components import component_roots
from foldmill.llm.pigeonhole import BITS, hamming_links
from foldmill.llm.tables import ROW_KEY, ScratchStore, row_key

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Tokenize long texts in chunks that end on a word boundary, to avoid holding all words in memory at once.
_STRETCH = re.compile(rb".{1,262144}\S*", re.DOTALL)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id` (the smallest id in its connected component).

    All fingerprints within Hamming distance `max_distance` are linked; the search is exact. Fingerprints are
    deduplicated first, so a group of duplicates needs only one probe list regardless of its size.

    Texts are not truncated. Null, empty and blank texts have fingerprint zero and are linked as usual. Duplicate
    rows are preserved. Rows with a null id are also linked, but `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces an empty result.
    """
    rows, representatives = _find_groups_and_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return rows.join(representatives, "root").select(
        F.col("id").alias(id_column),
        F.col("node").alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group, choosing the smallest id and preserving all columns."""
    _, representatives = _find_groups_and_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    join_keys = make_unique_column_names(ROW_KEY, docs.columns)
    keys_to_keep = representatives.select(
        *(F.col("leader")[field].alias(name) for field, name in zip(ROW_KEY, join_keys))
    )
    keyed_docs = docs.select("*", *row_key(id_column, text_column, names=join_keys))
    # Avoid a broadcast: nearly every document is a representative, and the rows are shuffled by key anyway.
    return (
        keyed_docs.join(keys_to_keep.hint("merge"), join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def shingle_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(F.concat(text).cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_weights = np.zeros(BITS, np.int64)
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(
        np.packbits(bit_weights > 0, bitorder="little"), "little", signed=True
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, has_full_shingle = [], False
    for chunk in _STRETCH.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, has_full_shingle = words[len(words) - shingle_words + 1 :], True
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _find_groups_and_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their group's `root` fingerprint, and the representative row (`leader`) for each root."""
    scratch = ScratchStore(docs.sparkSession)
    fingerprint = shingle_simhash(text_column, shingle_words).alias("node")
    rows = scratch.table(
        docs.select(
            F.col(id_column).alias("id"), *row_key(id_column, text_column), fingerprint
        )
    )
    distinct_fingerprints = scratch.table(rows.select("node").distinct())
    roots = component_roots(
        hamming_links(distinct_fingerprints, max_distance, scratch), scratch
    )
    rows_with_roots = rows.join(roots.hint("merge"), "node", "left")
    grouped = scratch.table(
        rows_with_roots.withColumn("root", F.coalesce("root", "node"))
    )
    scratch.drop(rows, distinct_fingerprints)
    representative = F.min(
        F.struct(F.isnull("id").alias("unnamed"), "id", *ROW_KEY)
    ).alias("leader")
    return grouped, scratch.table(grouped.groupBy("root").agg(representative))
