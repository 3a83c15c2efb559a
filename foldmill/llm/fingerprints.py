"""SimHash fingerprints of weighted terms, and neighbour search within a Hamming radius.

Implemented entirely with DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldmill.llm.tables import ScratchStore, group_members_into_blocks

BITS = 64
RADIUS = 3
KEY_BLOCKS = 3
BLOCK_ROWS = 512
MAX_TERM_WEIGHT = 24

_SEPARATORS = r"[\s\p{Punct}]+"


def with_fingerprints(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",), text_column: str = "text"
) -> DataFrame:
    """Return `keep_cols` and the 64-bit SimHash `fingerprint` of each document's full text (Charikar 2002).

    Terms are lowercase word bigrams without ASCII punctuation. Each occurrence adds its weight to the bits that
    are set in its hash and subtracts it from the others. A fingerprint bit is set if its total is positive; ties
    give 0. The weight is the term's length in bytes, capped at `MAX_TERM_WEIGHT`. Length is a corpus-independent
    proxy for rarity, so identical texts get identical fingerprints in any corpus.

    Text that is null, empty or has no words gets fingerprint zero. Null ids are preserved. Rows are deduplicated
    on the text and `keep_cols`. Other columns are ignored, and empty input returns an empty result.
    """
    text = F.coalesce(text_column, F.lit(""))
    words = F.array_remove(F.split(F.lower(text), _SEPARATORS), "")
    aliases = [f"kept_{index}" for index in range(len(keep_cols))]
    tokenised = docs.select(*keep_cols, F.xxhash64(text), words).toDF(
        *aliases, "text_hash", "word"
    )
    bigrams = F.arrays_zip(
        "word", F.slice("word", 2, F.size("word")).alias("successor")
    )
    terms = tokenised.select(*aliases, "text_hash", F.inline_outer(bigrams)).selectExpr(
        *aliases,
        "text_hash",
        "xxhash64(word, successor) AS term",
        f"least(nvl(octet_length(word), 0) + nvl(octet_length(successor), 0), {MAX_TERM_WEIGHT}) AS weight",
    )
    # A bit's signed total is its set-bit weight minus the remaining weight, so only the former is summed per bit.
    set_bit_weights = [
        F.expr(f"sum((shiftright(term, {bit}) & 1) * weight) AS for_{bit}")
        for bit in range(BITS)
    ]
    weight_sums = terms.groupBy(*aliases, "text_hash").agg(
        F.sum("weight").alias("total"), *set_bit_weights
    )
    simhash_expr = " | ".join(
        f"if(for_{bit} > total - for_{bit}, shiftleft(1L, {bit}), 0L)"
        for bit in range(BITS)
    )
    return weight_sums.selectExpr(*aliases, simhash_expr).toDF(
        *keep_cols, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def with_neighbour_counts(
    fingerprinted: DataFrame,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `n_near` (count of other rows within `radius` bits) and `first_near_id` (minimum id, including its own).

    The input is read twice, so it should be materialised. Rows with identical fingerprints count as neighbours,
    and a null fingerprint has no neighbours. Existing columns with these two names are replaced.
    """
    scratch = ScratchStore(fingerprinted.sparkSession)
    grouped = fingerprinted.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    distinct_df = scratch.table(
        grouped.agg(F.count("*").alias("copies"), F.min(id_column).alias("first_id"))
    )
    near_counts = find_near_fingerprints(
        distinct_df, radius, scratch, block_rows=block_rows
    ).selectExpr(
        "fingerprint",
        "aggregate(near.copies, 0L, (n, more) -> n + more) AS n",
        "array_min(near.first_id) AS first_id",
    )
    counts = near_counts.unionByName(
        distinct_df.selectExpr("fingerprint", "copies - 1 AS n", "first_id")
    )
    totals = counts.groupBy("fingerprint").agg(
        F.sum("n").alias("n_near"), F.min("first_id").alias("first_near_id")
    )
    input_df = fingerprinted.drop("n_near", "first_near_id")
    joined = input_df.join(scratch.table(totals), "fingerprint", "left")
    return joined.select(
        input_df["*"], F.coalesce("n_near", F.lit(0)).alias("n_near"), "first_near_id"
    )


def find_near_fingerprints(
    df: DataFrame,
    radius: int,
    scratch: ScratchStore,
    key_blocks: int = KEY_BLOCKS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (fingerprint, near) rows that together list each neighbour within `radius` bits exactly once.

    `df` must contain distinct fingerprints. The bits are split into `radius + key_blocks` blocks, so neighbours
    match on at least `key_blocks` of them. Each combination of that many blocks is permuted to the front to form
    one table's prefix key (Manku, Jain and Das Sarma 2007). Increasing `key_blocks` gives more tables with longer
    keys, which suits larger corpora. Each `near` array is limited to roughly `block_rows` rows.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
        raise ValueError(f"radius and key_blocks must give from 1 to {BITS} blocks")
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _prefix_masks(radius + key_blocks, key_blocks)
        )
    )
    tables = df.select(
        F.struct("*").alias("member"), F.posexplode(masks).alias("table", "mask")
    )
    entries = tables.selectExpr("table", "member.fingerprint & mask AS key", "member")
    blocks = group_members_into_blocks(
        entries, ["table", "key"], scratch, block_rows, least=2
    )

    def is_first_match(member: Column) -> Column:
        diff_bits = member["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        in_earlier_table = F.exists(
            F.slice(masks, 1, F.col("table")),
            lambda mask: diff_bits.bitwiseAND(mask) == 0,
        )
        return F.bit_count(diff_bits).between(1, radius) & ~in_earlier_table

    candidates = entries.select("table", "key", "member.fingerprint").join(
        blocks, ["table", "key"]
    )
    matches = candidates.where(F.exists("members", is_first_match))
    return matches.select(
        "fingerprint", F.filter("members", is_first_match).alias("near")
    )


def _prefix_masks(num_blocks: int, key_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each table, selecting the bits of its prefix key."""
    boundaries = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [
        (1 << stop) - (1 << start) for start, stop in zip(boundaries, boundaries[1:])
    ]
    masks = map(sum, combinations(block_masks, key_blocks))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
