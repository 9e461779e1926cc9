"""Tests for extracting links from saved index pages. The pages and their URLs are synthetic."""

from datetime import UTC, datetime

from market_lake.queries import ingest, steps
from market_lake.schemas import INDEX_PAGES
from market_lake.sources.index_pages import (
    build_download_plan,
    get_latest_archive,
    find_missing_archives,
)
from tests.builders import archives, make_df
from tests.compare import assert_rows_equal, get_data_dir

BASE_URL = "https://example.org/ITR/"
LISTING_HTML = """
<a href="../">up</a> <a name="top"></a> <a href="">itr</a> <a data-href="itr_0.zip">soon</a>
<A HREF='itr_2023.zip'>one</A> <a title="a > b"
   href = itr_2023.zip>again</a>
<!-- <a href="itr_2019.zip"> --> <script>var old = '<a href="itr_2018.zip">';</script>
<a href="a&amp;b/&#105;tr_2022.zip">two</a> <a href="ITR_2024.zip">other case</a>
"""


def create_index_pages_df(spark, rows):
    rows_with_ids = [dict(page_id=page_id) | row for page_id, row in enumerate(rows)]
    defaults = dict(
        doc_type="ITR", base_url=BASE_URL, fetched_at=datetime(2024, 1, 1, tzinfo=UTC)
    )
    return make_df(spark, INDEX_PAGES, rows_with_ids, **defaults)


def test_download_plan_numbers_links_in_page_order(spark):
    assert_rows_equal(
        build_download_plan(
            create_index_pages_df(
                spark, [dict(html=LISTING_HTML), dict(html="<h1>Error")]
            ),
            2023,
        ),
        [
            (0, 1, "itr_2023.zip", f"{BASE_URL}itr_2023.zip", "itr_2023.zip", True),
            (0, 2, "itr_2023.zip", f"{BASE_URL}itr_2023.zip", "itr_2023.zip", True),
            (
                0,
                3,
                "a&b/itr_2022.zip",
                f"{BASE_URL}a&b/itr_2022.zip",
                "itr_2022.zip",
                False,
            ),
        ],
    )


def test_malformed_html_does_not_raise_or_drop_later_links(spark):
    link = '<a href="itr.zip">'
    cases = {
        f"<![foo[ x ]]>{link}": ["itr.zip"],
        f"{link}<!-- never closed {link}": ["itr.zip"],
        f"<!--> 1 < 2 <p title='{link}'>{link}<SCRIPT>{link}": ["itr.zip"],
        f'{"<p>" * 50_000}<a {"x=1 " * 50_000}href=itr.zip><a href="itr_cut': [
            "itr.zip"
        ],
        "<abbr href=itr><a/href='itr&#x2F;&sol;&#128512;&#0;&#99999999999;'>": [
            "itr//😀��"
        ],
        '<a href="&amp itr?a&copy=1&amp;lt;&unknown;&">': [
            "& itr?a&copy=1&lt;&unknown;&"
        ],
    }
    plan_df = build_download_plan(
        create_index_pages_df(spark, [dict(html=html) for html in cases]), 2023
    )
    expected = [
        (page_id, href)
        for page_id, hrefs in enumerate(cases.values())
        for href in hrefs
    ]
    assert_rows_equal(plan_df.select("page_id", "href"), expected)


def test_latest_archive_is_last_link_regardless_of_year(spark):
    latest_df = get_latest_archive(
        create_index_pages_df(spark, [dict(html=LISTING_HTML), dict(html="")])
    )
    assert_rows_equal(latest_df.drop("href", "url"), [(0, "itr", "itr_2022.zip")])


def test_find_missing_archives_uses_only_latest_page_per_base_url(spark):
    page_rows = [
        dict(html='<a href="itr_withdrawn.zip">'),
        dict(html=LISTING_HTML),
        dict(html=LISTING_HTML, base_url="https://example.org/old/"),
        dict(html="<h1>Error", base_url="https://example.org/old/"),
    ]
    archives_df = archives(spark, {"itr_2022.zip": b"", "ITR_2023.ZIP": b""})
    expected = [(f"{BASE_URL}itr_2023.zip", "itr_2023.zip", 2)]
    assert_rows_equal(
        find_missing_archives(create_index_pages_df(spark, page_rows), archives_df),
        expected,
    )


def test_link_queries_are_consistent(spark):
    snapshot = get_data_dir("sf0.01")
    plan_df = ingest.archive_download_plan(spark, snapshot)
    assert_rows_equal(plan_df.drop("in_year"), steps.index_links(spark, snapshot))
    last_url_by_page = {
        row.page_id: row.url for row in plan_df.orderBy("link_no").collect()
    }
    assert_rows_equal(
        ingest.latest_archive_link(spark, snapshot).select("page_id", "url"),
        last_url_by_page.items(),
    )
    missing_urls = {
        row.url for row in ingest.missing_archives(spark, snapshot).collect()
    }
    assert set() < missing_urls < {row.url for row in plan_df.collect()}
