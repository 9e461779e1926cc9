"""Find downloadable archives in saved index pages from the regulator's download site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    isnotnull,
    lower,
    posexplode_outer,
    reverse,
    substring_index,
)

from market_lake.functions.markup import extract_hrefs
from market_lake.operators.relational import first_per_key, desc_nulls_last


def _with_links(pages: DataFrame) -> DataFrame:
    """Add ``links``: the page's hrefs that contain its document type, in page order."""
    doc_type = lower("doc_type")
    links = F.filter(extract_hrefs("html"), lambda href: href.contains(doc_type))
    return pages.withColumns({"doc_type": doc_type, "links": links})


def _build_link_columns() -> list[Column]:
    url = concat("base_url", "href")
    return [
        col("href"),
        url.alias("url"),
        substring_index(url, "/", -1).alias("file_name"),
    ]


def extract_index_links(pages: DataFrame) -> DataFrame:
    """Extract links containing the page's document type, numbered in order, keeping duplicates."""
    links = _with_links(pages).select(
        "*", posexplode_outer("links").alias("index", "href")
    )
    return links.filter(isnotnull("href")).select(
        "page_id", (col("index") + 1).alias("link_no"), *_build_link_columns()
    )


def build_download_plan(pages: DataFrame, year: int | str) -> DataFrame:
    """Extend ``extract_index_links`` with ``in_year``, flagging the links to fetch for ``year``."""
    return extract_index_links(pages).withColumn(
        "in_year", col("href").contains(str(year))
    )


def get_latest_archive(pages: DataFrame) -> DataFrame:
    """Return each page's last link, which is usually, but not always, the latest archive."""
    last_link = explode(F.slice(reverse("links"), 1, 1))
    return (
        _with_links(pages)
        .withColumn("href", last_link)
        .select("page_id", "doc_type", *_build_link_columns())
    )


def find_missing_archives(pages: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return files listed in the latest fetch of each index page but not in the landing zone."""
    latest_pages = first_per_key(
        pages, ["base_url"], desc_nulls_last("fetched_at", "page_id")
    )
    listed_files = (
        extract_index_links(latest_pages)
        .groupBy("url", "file_name")
        .agg(count("*").alias("times_listed"))
    )
    missing_files = listed_files.join(
        landed_files.select("file_name"), "file_name", "left_anti"
    )
    return missing_files.select(*listed_files.columns)
