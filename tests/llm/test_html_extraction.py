"""Tests for main text extraction on synthetic sites, and for the suffix array against brute-force results."""

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.llm import queries
from foldmill.llm.html_blocks import Zone, parse_page_blocks
from foldmill.llm.html_extraction import extract_main_text
from foldmill.llm.token_streams import TokenStream, suffix_array
from tests.helpers import read_pandas, to_pandas
from tests.llm.prose import prose

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages, **options):
    pages_df = create_local_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return to_pandas(extract_main_text(pages_df, **options), "page_id").text.tolist()


def wrap_in_divs(*blocks):
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_suffixes_are_sorted_to_given_depth(symbols, depth):
    order, ranks = suffix_array(np.array(symbols, int), depth)
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + depth]
    )
    assert len(set(ranks)) == len(
        {tuple(symbols[start : start + depth]) for start in order}
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_shared_phrases_are_counted_by_distinct_pages(pages, min_pages):
    stream = TokenStream(
        pa.array([[{"tags": "<p>", "text": " ".join(page)}] for page in pages]), 3
    )
    counts = Counter(
        phrase
        for page in pages
        for phrase in {f"<{page}"[i : i + 3] for i in range(len(page) - 1)}
    )
    shared_phrases = pa.array(stream.shared_phrases(min_pages))
    assert sorted(stream.page_counts(shared_phrases)) == sorted(
        count for count in counts.values() if count >= min_pages
    )


@pytest.mark.parametrize("shard_pages", [500, 7])
def test_detects_repeated_boilerplate_without_semantic_markup(spark, shard_pages):
    banner = prose("banner", 12)
    advert = prose("advert", 9)
    quote = prose("quote", 15)
    pages, expected = [], []
    for page_id in range(60):
        article = [
            prose(page_id, 30),
            f"{prose(-page_id - 1, 20)} {advert}",
            *[quote] * (page_id < 2),
        ]
        footer = f"{prose('footer', 25)} page {page_id}"
        pages.append(
            (
                f"https://One.example/{page_id}",
                wrap_in_divs(banner, *article, *[advert] * (page_id % 20 == 0), footer),
            )
        )
        expected.append("\n\n".join(article))
    pages.append(("https://two.example/", wrap_in_divs(banner, quote)))
    assert extract_page_texts(spark, pages, shard_pages=shard_pages) == [
        *expected,
        f"{banner}\n\n{quote}",
    ]


def test_keeps_shared_text_in_article_tags_unless_on_nearly_every_page(spark):
    promo_text = prose("plug", 10)
    syndicated_text = prose("agency", 40)
    articles = [[prose(i, 30), *[syndicated_text] * (i % 2)] for i in range(10)]
    pages = [
        (
            f"http://news.example/{i}",
            f"<article>{wrap_in_divs(*blocks, promo_text)}</article>",
        )
        for i, blocks in enumerate(articles)
    ]
    reprints = [[syndicated_text, f"edition {i}"] for i in range(10)]
    pages += [
        ("http://mirror.example/", f"<article>{wrap_in_divs(*blocks)}</article>")
        for blocks in reprints
    ]
    assert extract_page_texts(spark, pages) == [
        "\n\n".join(blocks) for blocks in [*articles, *reprints]
    ]


@pytest.mark.parametrize(
    ("page", "content"),
    [
        ("<p>a &amp;\n\t b&nbsp;&#233;<br>c<p>un<b>broken", ["a & b é c", "unbroken"]),
        (
            '<title>t</title><script>s = "</p><p>x"</script><style>p {}</style><!-- <p>no -->1 < 2',
            ["1 < 2"],
        ),
        (
            "<header>h</header><nav>n</nav><aside>s</aside><form>f</form><p>text</p><footer>f</footer>",
            ["text"],
        ),
        ('<div class="cookie-notice">c</div><p class="ad">a<p>text', ["text"]),
        (
            '<article>text</article><div id="comments"><article>reply</article></div>',
            ["text"],
        ),
        (
            '<div class="has-sidebar download">text</div><div role="banner">b</div><p hidden>h</p>',
            ["text"],
        ),
        (
            '<ul><li><a href="/">Home</a> | <li>see <a href="/x">this</a></ul>',
            ["see this"],
        ),
        ("<![broken]></div></b><table><tr><td>one<td>two</table>", ["one", "two"]),
    ],
)
def test_parses_blocks_and_assigns_zones(page, content):
    assert [
        block.text for block in parse_page_blocks(page) if block.zone >= Zone.BODY
    ] == content


def test_handles_edge_case_pages(spark):
    long_blocks = [prose(i, 300) for i in range(400)]
    duplicate_html = wrap_in_divs(prose(1), prose(2))
    rows = [
        (None, "b.example", "<p>"),
        (1, "a.example", None),
        (2, None, ""),
        (3, None, "bare text"),
    ]
    pages_df = create_local_df(
        spark,
        [
            *rows,
            (4, "::", wrap_in_divs(*long_blocks)),
            *[(5, "http://c.example/", duplicate_html)] * 2,
        ],
        PAGES_SCHEMA,
    )
    actual = (
        extract_main_text(pages_df.withColumns({"host": F.lit(1), "text": F.lit(2)}))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "bare text",
        "\n\n".join(long_blocks),
        *[f"{prose(1)}\n\n{prose(2)}"] * 2,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_sample_articles_with_single_text_shuffle(spark, sample_dir, capsys):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    result_df = queries.page_texts(spark, sample_dir)
    actual = {row.page_id: (row.text, row.n_chars) for row in result_df.collect()}
    pages = read_pandas(sample_dir, "pages")
    assert actual == {
        page_id: (text, len(text))
        for page_id, text in zip(pages.page_id, map(extract_article_text, pages.html))
    }
    result_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("MapInArrow") == 1
