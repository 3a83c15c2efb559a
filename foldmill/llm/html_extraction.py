"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

A suffix array over a host's concatenated token streams finds long substrings shared by distinct pages.
Blocks covered by those substrings are removed as boilerplate, and the blocks between them are kept.

Large hosts are hash-partitioned into shards. A phrase that occurs on a given fraction of a host's pages reaches that
fraction in at least one shard, so the per-shard suffix arrays miss no candidates. A second pass counts the candidates
across the whole host (Savasere, Omiecinski and Navathe 1995), making the result independent of the partitioning.

Repetition alone cannot distinguish a syndicated article from a template, or detect an advert that changes on every
page. Markup that identifies the article or the page chrome therefore takes precedence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.llm.batches import Batches, byte_slices, lengths_to_offsets
from foldmill.llm.html_blocks import Zone, parse_page_blocks
from foldmill.llm.tables import ScratchStore, broadcast_if_small
from foldmill.llm.token_streams import TokenStream

SHARD_PAGES = 500

_HOST_PATTERN = r"^(?:[^:/?#]+://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_SHARD_KEYS = ["host", "shard"]
_BLOCK_LIST_TYPE = pa.list_(
    pa.struct({"tags": pa.string(), "text": pa.string(), "zone": pa.int8()})
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a block as boilerplate.

    Shared phrases of `phrase_tokens` tokens (tags and words) must span the fraction `cover` of the block. They must
    occur on at least two pages and on the fraction `least_share` of the host's pages. Within a marked article they
    must also meet `least_article_share` and `least_article_pages`, and most of the article must remain after removal.
    """

    phrase_tokens: int = 6
    cover: float = 0.7
    least_share: float = 0.05
    least_article_share: float = 0.8
    least_article_pages: int = 8


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return each page's id, URL, main `text`, and counts of the repeated and chrome blocks removed.

    The full HTML is parsed. Retained blocks are joined by blank lines in document order, with character references
    decoded and whitespace collapsed. Null or empty HTML produces empty text. Pages without a host are classified by
    markup alone. Duplicate rows are all returned with their text, because a page's rarest blocks are always kept.
    Null ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    sharded = _with_shards(
        pages.select(id_column, url_column, html_column).toDF("id", "url", "html"),
        shard_pages,
    )
    parsed_schema = f"{sharded.drop('html').schema.toDDL()}, blocks array<struct<tags string, text string, zone byte>>"
    # All three passes reuse this shuffle.
    parsed = sharded.mapInArrow(_parse_pages, parsed_schema).repartition(*_SHARD_KEYS)

    def find(shard: pa.Table) -> pa.Table:
        min_pages = max(
            rule.least_share * len(shard) * (1 - 1e-9),
            2 if shard["shards"][0].as_py() == 1 else 1,
        )
        stream = TokenStream(shard["blocks"].combine_chunks(), rule.phrase_tokens)
        return _build_host_table(
            shard,
            phrase=stream.shared_phrases(
                min_pages if shard["host"][0].as_py() else np.inf
            ),
        )

    def count(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        phrases = candidates["phrase"].combine_chunks()
        stream = TokenStream(shard["blocks"].combine_chunks(), rule.phrase_tokens)
        return _build_host_table(
            candidates, phrase=phrases, pages=stream.page_counts(phrases)
        )

    def strip(shard: pa.Table, template: pa.Table) -> pa.Table:
        return _strip_boilerplate(shard, template, rule)

    def cogroup_shards(phrases: DataFrame):
        replicated = phrases.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        return parsed.groupBy(*_SHARD_KEYS).cogroup(replicated.groupBy(*_SHARD_KEYS))

    candidates = (
        parsed.groupBy(*_SHARD_KEYS)
        .applyInArrow(find, "host string, shards long, phrase long")
        .distinct()
    )
    counts = cogroup_shards(candidates).applyInArrow(
        count, "host string, shards long, phrase long, pages long"
    )
    template = (
        counts.groupBy("host", "shards", "phrase")
        .agg(F.sum("pages").alias("pages"))
        .where("pages > 1")
    )
    schema = f"{sharded.select('id', 'url').schema.toDDL()}, text string, n_repeated_blocks long, n_chrome_blocks long"
    return (
        cogroup_shards(template)
        .applyInArrow(strip, schema)
        .withColumnsRenamed({"id": id_column, "url": url_column})
    )


def _with_shards(pages: DataFrame, shard_pages: int) -> DataFrame:
    """Add each page's host and shard. `host_pages` is null unless the host has multiple `shards`."""
    with_host = pages.withColumn(
        "host",
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)),
    )
    host_sizes = (
        with_host.groupBy("host")
        .agg(F.count("*").alias("host_pages"))
        .where(F.col("host_pages") > shard_pages)
    )
    large_hosts = broadcast_if_small(ScratchStore(pages.sparkSession).table(host_sizes))
    shards = F.coalesce(F.ceil(F.col("host_pages") / shard_pages), F.lit(1))
    columns = {
        "shards": shards,
        "shard": F.pmod(F.xxhash64(*pages.columns), shards),
        "html": F.make_valid_utf8("html"),
    }
    return with_host.join(large_hosts, "host", "left").withColumns(columns)


def _parse_pages(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in byte_slices(batch["html"]):
            blocks = [
                parse_page_blocks(html or "")
                for html in batch["html"][row_slice].to_pylist()
            ]
            yield batch[row_slice].drop_columns("html").append_column(
                "blocks", pa.array(blocks, _BLOCK_LIST_TYPE)
            )


def _build_host_table(group: pa.Table, **columns) -> pa.Table:
    first_row_indices = np.zeros(len(columns["phrase"]), int)
    return pa.table(
        {name: group[name].take(first_row_indices) for name in ("host", "shards")}
        | columns
    )


def _strip_boilerplate(
    pages: pa.Table, template: pa.Table, rule: TemplateRule
) -> pa.Table:
    block_lists = pages["blocks"].combine_chunks()
    blocks = block_lists.flatten()
    page_indices = pc.list_parent_indices(block_lists).to_numpy()
    host_pages = pc.max(pages["host_pages"]).as_py() or max(len(pages), 1)
    template = template.filter(
        template["pages"].to_numpy() >= rule.least_share * host_pages
    )
    support = TokenStream(block_lists, rule.phrase_tokens).block_coverage(
        template["phrase"].combine_chunks(),
        template["pages"].to_numpy() / host_pages,
        rule.cover,
    )

    def reduce_by_page(
        reducer: np.ufunc, values: np.ndarray, initial: float
    ) -> np.ndarray:
        results = np.full(len(pages), initial, values.dtype)
        reducer.at(results, page_indices, values)
        return results[page_indices]

    zones = blocks.field("zone").to_numpy()
    sizes = pc.binary_length(blocks.field("text")).to_numpy().astype(np.int64)
    is_content = zones == reduce_by_page(np.maximum, zones, Zone.BODY)
    is_repeated = support > reduce_by_page(
        np.minimum, np.where(is_content, support, 1), 1
    )
    min_article_support = max(
        rule.least_article_share, rule.least_article_pages / host_pages
    )
    is_sitewide = is_repeated & is_content & (support >= min_article_support)
    is_minority = 2 * reduce_by_page(np.add, sizes * is_sitewide, 0) < reduce_by_page(
        np.add, sizes * is_content, 0
    )
    is_repeated = np.where(
        is_content & (zones > Zone.BODY), is_sitewide & is_minority, is_repeated
    )

    keep_mask = is_content & ~is_repeated
    offsets = lengths_to_offsets(
        np.bincount(page_indices[keep_mask], minlength=len(pages))
    ).astype(np.int32)
    return pa.table(
        {
            "id": pages["id"],
            "url": pages["url"],
            "text": pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, blocks.field("text").filter(keep_mask)
                ),
                "\n\n",
            ),
            "n_repeated_blocks": np.bincount(
                page_indices[is_repeated], minlength=len(pages)
            ),
            "n_chrome_blocks": np.bincount(
                page_indices[~is_repeated & ~keep_mask], minlength=len(pages)
            ),
        }
    )
