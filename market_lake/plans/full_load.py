"""Full load of the lake from landed files or pre-parsed historical data."""

import logging
from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from market_lake.execution import run_concurrently
from market_lake.operators.prices import distinct_bars
from market_lake.operators.relational import repartition_and_split_hot_keys, union_all
from market_lake.plans.filings import (
    SourceStep,
    import_raw,
    load_share_capital,
    load_statements_and_listings,
    rebuild_active_companies,
    store_refined_statements,
    store_trusted,
)
from market_lake.plans.panel import store_panel
from market_lake.plans.prices import load_prices, store_trusted_prices
from market_lake.sources.archives import Source
from market_lake.sources.lake import Lake
from market_lake.sources.landing import Landing
from market_lake.sources.price_store import write_ticker_prices
from market_lake.storage import Folder

log = logging.getLogger(__name__)


def build_lake(
    landing: Landing, lake: Lake, run_id: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the filings, share capital, prices and panel stages in order and return the stored panel.

    Each stage reads the output of earlier stages. Rerunning with the same ``run_id``, such as a
    scheduler's run date, skips completed stages. Without a ``run_id``, all stages run again and
    produce the same result.
    """
    stages = {
        "filings": partial(load_statements_and_listings, landing, lake, strict),
        "share_capital": partial(load_share_capital, lake),
        "prices": partial(load_prices, landing, lake, strict),
        "panel": partial(store_panel, lake),
    }
    checkpoint_dir = Folder(
        lake.spark, f"{lake.root}/_runs/run-{quote(run_id or '', safe='')}"
    )
    completed_stages = checkpoint_dir.names() if run_id else []
    for name, stage in stages.items():
        if name in completed_stages:
            log.info("skipping stage %s, which run %s has finished", name, run_id)
            continue
        log.info("starting stage %s", name)
        stage()
        if run_id:
            checkpoint_dir.write_text(name, "finished\n")
    return lake.panel.read()


def import_history(
    lake: Lake, filings: Mapping[Source, DataFrame], bars: DataFrame
) -> None:
    """Bootstrap a lake, including the panel, from pre-parsed filing records and price bars.

    The inputs are as cheap to read as the raw tables, so the other zones are built directly from
    them, concurrently with the raw writes.
    """

    def run_for_each_source(step: SourceStep) -> None:
        run_concurrently(
            lake.spark, *[partial(step, lake, *filing) for filing in filings.items()]
        )

    def store_prices_and_panel() -> None:
        store_trusted_prices(lake, bars)
        store_panel(lake)

    def build_trusted_and_refined() -> None:
        run_for_each_source(store_trusted)
        rebuild_active_companies(lake)
        run_concurrently(
            lake.spark, partial(store_refined_statements, lake), store_prices_and_panel
        )

    deduplicated_bars = union_all(
        map(distinct_bars, repartition_and_split_hot_keys(bars, ["stock"]))
    )
    run_concurrently(
        lake.spark,
        build_trusted_and_refined,
        partial(run_for_each_source, import_raw),
        partial(write_ticker_prices, deduplicated_bars, lake, gathered=True),
    )
