"""Load, refresh, export and query a lake of company filings and share prices."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from market_lake.plans.filings import load_document, load_filings, load_share_capital
from market_lake.plans.full_load import build_lake, import_history
from market_lake.plans.panel import store_indicators, store_panel
from market_lake.plans.prices import load_prices
from market_lake.plans.refresh import refresh_lake
from market_lake.plans.screening import RejectedInputError
from market_lake.plans.statements import read_trusted_accounts
from market_lake.queries.catalog import get_named_queries
from market_lake.session import build_session
from market_lake.sources.archives import DOCUMENT_TYPES
from market_lake.sources.csv_files import export_csv
from market_lake.sources.lake import ZONES, Lake, read_table
from market_lake.sources.landing import Landing
from market_lake.sources.snapshot import Snapshot
from market_lake.sources.tables import MissingTableError
from market_lake.streaming.jobs import stream_archive_accounts, stream_price_payloads
from market_lake.streaming.price_versions import stream_price_versions

_STREAMING_JOBS = {
    "archives": stream_archive_accounts,
    "payloads": stream_price_payloads,
    "price-versions": stream_price_versions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with a one-line message and a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.command == "queries":
        for name, query in sorted(get_named_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return
    spark = build_session()
    try:
        (_run_query if options.command == "query" else _run_job)(spark, options)
    except (AnalysisException, MissingTableError, RejectedInputError) as error:
        raise SystemExit(f"error: {error}") from error


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lake(spark, options.lake)
    landing = Landing(spark, options.landing) if "landing" in options else None
    match options.command:
        case "build":
            build_lake(landing, lake, options.run_id, options.strict)
        case "filings":
            load_filings(landing, lake, options.strict)
        case "document":
            load_document(
                landing.archives(), lake, options.doc_type, options.year, options.strict
            )
        case "share-capital":
            load_share_capital(lake)
        case "prices":
            load_prices(landing, lake, options.strict)
        case "indicators":
            store_indicators(lake, read_trusted_accounts(lake), strict=options.strict)
        case "panel":
            store_panel(lake)
        case "refresh":
            refresh_lake(landing.archives(), landing.payloads(), lake, options.strict)
        case "watch":
            start_stream = _STREAMING_JOBS[options.files]
            start_stream(
                landing, lake, options.files_per_batch, options.interval
            ).awaitTermination()
        case "import":
            snapshot = Snapshot(spark, options.snapshot)
            import_history(lake, snapshot.filings(), snapshot.bars())
        case "table":
            _output_result(read_table(lake, options.zone, options.name), options)
        case "sql":
            lake.create_views()
            _output_result(spark.sql(options.statement), options)
        case "compact":
            for table in lake.stored_tables().values():
                table.compact()
                print(table.location())
        case "superseded":
            for table in lake.stored_tables().values():
                for folder in table.superseded_folders():
                    print(folder)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_named_queries()[options.name]
    params = dict(options.set)
    allowed_params = list(inspect.signature(query).parameters)[2:]
    if params.keys() - set(allowed_params):
        raise SystemExit(
            f"error: {options.name} takes {', '.join(allowed_params) or 'no parameters'}"
        )
    _output_result(query(spark, options.snapshot, **params), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        export_csv(result, options.csv)
    elif options.parquet:
        result.write.parquet(options.parquet)
    else:
        result.show(truncate=40)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    lake, landing, snapshot, strict, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="the lake's root folder")
    landing.add_argument(
        "--landing", required=True, help="the folder of downloaded files"
    )
    snapshot.add_argument("--snapshot", required=True, help="a folder of input tables")
    strict.add_argument(
        "--strict", action="store_true", help="fail on bad input, don't report it"
    )
    format_group = output.add_mutually_exclusive_group()
    format_group.add_argument(
        "--csv", metavar="FOLDER", help="write CSV instead of printing some rows"
    )
    format_group.add_argument(
        "--parquet", metavar="FOLDER", help="write Parquet instead"
    )

    parser = argparse.ArgumentParser(prog="market-lake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str, *parents: argparse.ArgumentParser):
        return subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )

    build = add_command(
        "build", "run filings, share capital, prices and panel", landing, lake, strict
    )
    build.add_argument(
        "--run-id", help="skip the stages that an earlier run with this id finished"
    )
    add_command("filings", "rebuild the 14 filing tables", landing, lake, strict)
    document = add_command("document", "load one document type", landing, lake, strict)
    document.add_argument("doc_type", type=str.lower, choices=DOCUMENT_TYPES)
    document.add_argument(
        "--year", type=int, help="merge one year instead of rebuilding from all"
    )
    add_command("share-capital", "rebuild the trusted share counts", lake)
    add_command(
        "prices", "load the prices of the active tickers", landing, lake, strict
    )
    add_command(
        "indicators", "rebuild the indicators and report ambiguous cells", lake, strict
    )
    add_command("panel", "rebuild the market panel", lake)
    add_command(
        "refresh",
        "apply a folder of newly landed files to a lake",
        landing,
        lake,
        strict,
    )
    watch = add_command("watch", "stream newly landed files into a lake", landing, lake)
    watch.add_argument("files", choices=_STREAMING_JOBS)
    watch.add_argument(
        "--interval", help="such as '10 minutes'; by default, catch up and end"
    )
    watch.add_argument("--files-per-batch", type=int)
    add_command(
        "import", "start a lake from a snapshot's parsed history", snapshot, lake
    )
    table = add_command("table", "print or export a stored table", lake, output)
    table.add_argument("zone", type=str.lower, choices=ZONES)
    table.add_argument("name")
    sql = add_command("sql", "run Spark SQL on the stored tables", lake, output)
    sql.add_argument("statement", help="such as 'SHOW VIEWS' or 'FROM trusted_itr_dre'")
    add_command(
        "compact",
        "rewrite updated tables, and print every table's Parquet folder",
        lake,
    )
    add_command("superseded", "list the data folders that no table uses any more", lake)
    query = add_command("query", "run a named query on a snapshot", snapshot, output)
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
    )
    add_command("queries", "list the named queries")
    return parser
