"""Tests for main-text extraction on synthetic HTML and snapshot pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from market_lake.llm.html_extraction import extract_main_text, main_text
from market_lake.llm.queries import main_texts
from tests.compare import assert_rows_equal, get_data_dir

FIRST_PARAGRAPH = "The harbour reopened on Monday, the council said, after a winter of repairs to the wall."
SECOND_PARAGRAPH = "Boats, which had waited since March, came in one by one, and the market followed them."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, worth reading</a>'
    for n in range(20)
)


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav><ul>{LINKS_HTML}</ul></nav>",
        f"<div><ul>{LINKS_HTML}</ul></div>",
        f"<header><p>{SECOND_PARAGRAPH}</p></header><footer>{BODY_HTML * 3}</footer><aside>{BODY_HTML}</aside>",
        f'<div class="ad">{FIRST_PARAGRAPH}</div><div id="cookieNotice">{FIRST_PARAGRAPH}</div>',
        f'<section id=comments><article class="comment">{BODY_HTML * 5}</article></section>',
        f"<form><p>{FIRST_PARAGRAPH}</p><input name=q><button>Go</button></form>",
        f'<script>var t="</p>{BODY_HTML}";</script><style>p{{margin:0}}</style><!-- {BODY_HTML} -->',
        f'<div hidden>{BODY_HTML}</div><p style="display: none">{FIRST_PARAGRAPH}</p>',
    ],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    assert (
        main_text(f"<body>{furniture}<div>{BODY_HTML}</div>{furniture}") == ARTICLE_TEXT
    )
    assert (
        main_text(
            f"<article><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></article>"
        )
        == ARTICLE_TEXT
    )


def test_keeps_only_prose_siblings():
    page = f"<h1>Harbour</h1><div>{BODY_HTML * 2}</div><div>Back to top</div><div>{BODY_HTML}</div>"
    assert main_text(page) == "\n".join(
        ["Harbour", ARTICLE_TEXT, ARTICLE_TEXT, ARTICLE_TEXT]
    )


def test_ranks_containers_by_commas_and_links_with_ties_in_document_order():
    def build_page(*texts):
        return "".join(
            f"<table><td>-<div>{f'<p>{text}' * 3}</div></table>" for text in texts
        )

    no_commas = FIRST_PARAGRAPH.replace(",", ";")
    variant = FIRST_PARAGRAPH.replace("Monday", "Friday")
    assert main_text(build_page(no_commas, FIRST_PARAGRAPH)) == "\n".join(
        [FIRST_PARAGRAPH] * 3
    )
    assert main_text(
        build_page(f"<a>{FIRST_PARAGRAPH[:50]}</a>{FIRST_PARAGRAPH[50:]}", variant)
    ) == "\n".join([variant] * 3)
    assert main_text(build_page(variant, FIRST_PARAGRAPH)) == "\n".join([variant] * 3)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\tb<br>c <b>d</b>e &amp;lt; &#233;&#x1F600; 1 < 2",
            "a b c de &lt; é😀 1 < 2",
        ),
        (
            "<article><h1>T</h1><p><b>one<br><p>Of.</p><ul><li>x<li>y</ul>",
            "T\none\nOf.\nx\ny",
        ),
        (
            "<article><header><h1>T</h1><p>By us</p></header><p>text</article>",
            "T\ntext",
        ),
        ("<form><main><p>wrapped</p></main></form>", "wrapped"),
        ('<div class="has-sidebar"><P title="a>b">kept</span></P></div>', "kept"),
        ("<p>before<![foo[ x ]]> after<!-- never closed <p>gone", "before after"),
        (f"<p>&#{'9' * 5000};", "�"),
        ("<nav>only</nav><footer>furniture</footer>", ""),
    ],
)
def test_handles_blocks_entities_and_malformed_markup(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &#;x!-", "<p>", "</p>", "<a>", "<li>", "<td>", "<nav>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows_large_pages_and_column_name_collisions(spark):
    nested_page = "<div>" * 50_000 + FIRST_PARAGRAPH
    long_page = f"<article>{BODY_HTML * 5000}"
    rows = [
        (1, None),
        (None, ""),
        (3, BODY_HTML),
        (3, BODY_HTML),
        (4, nested_page),
        (5, long_page),
    ]
    pages_df = spark.createDataFrame(
        [(*row, 0) for row in rows], "id long, html string, text int"
    )
    expected = [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        FIRST_PARAGRAPH,
        "\n".join([ARTICLE_TEXT] * 5000),
    ]
    assert_rows_equal(
        extract_main_text(pages_df).drop("html"),
        zip((row[0] for row in rows), expected),
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_snapshot_pages(spark):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page.page_id, page.url, text, len(text)

    pages = spark.read.parquet(f"{get_data_dir('sf0.01')}/pages.parquet").collect()
    assert_rows_equal(
        main_texts(spark, get_data_dir("sf0.01")), map(build_expected_row, pages)
    )
