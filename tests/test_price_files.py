"""Tests for price payloads and the raw price store. All malformed JSON is synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from market_lake.audits.landed_files import audit_payloads, price_fetch_plan
from market_lake.schemas import PAYLOADS
from market_lake.sources.payloads import parse_prices
from market_lake.sources.price_store import read_ticker_prices, write_ticker_prices
from tests.builders import (
    Q1,
    Q2,
    make_bar,
    bars,
    make_price_payload,
    make_df,
    payload_text,
    payloads,
    vendor_bar,
)
from tests.compare import assert_rows_equal

VALID_PAYLOAD = make_price_payload({"2023-01-02": 10.5})


def with_second_entry(entry, day="2023-01-03"):
    return payload_text(
        {"2023-01-02": vendor_bar(), day: entry, "2023-01-04": vendor_bar()}
    )


def test_audit_reports_payload_status_and_bar_counts(spark):
    without_volume = {
        key: value for key, value in vendor_bar().items() if key != "6. volume"
    }
    bad_volumes = [
        vendor_bar() | {"6. volume": volume} for volume in ("1.5", "9" * 19, None)
    ]
    bad_prices = map(
        vendor_bar, ("R$ 3", "NaN", "1d", "", " 1", "1 2", "1e999", True, [1])
    )
    bad_entries = [
        without_volume,
        *bad_volumes,
        *bad_prices,
        None,
        3,
        "{}",
        [vendor_bar()],
    ]
    texts_by_outcome = {
        ("ok", 1, 0): [
            *(VALID_PAYLOAD, f"\n {VALID_PAYLOAD}\n"),
            *(
                payload_text({"2023-01-02": vendor_bar(close)})
                for close in (1.5e-7, "1e100")
            ),
        ],
        ("corrupt", 0, 0): [
            *(
                VALID_PAYLOAD[:-1],
                VALID_PAYLOAD[:80],
                f"{VALID_PAYLOAD} x",
                f"{VALID_PAYLOAD}}}",
                VALID_PAYLOAD + VALID_PAYLOAD,
                f"[{VALID_PAYLOAD}]",
            ),
            *("", "null", "3", '"text"', "{'a': 1}", '{"a": NaN}', "<html>"),
            *(
                f'{VALID_PAYLOAD},"x":1',
                f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
                f'{{}}],"parts":[{{}},{VALID_PAYLOAD}',
                f"{VALID_PAYLOAD},{{}}]}}",
            ),
            '{"About":{}},"Time Series (Daily)":{}',
        ],
        ("no_series", 0, 0): [
            '{"message": "limit"}',
            "{}",
            *map(payload_text, ({}, [], 5, None, "x")),
        ],
        ("bad_bar", 2, 1): [
            *map(with_second_entry, bad_entries),
            *(
                with_second_entry(vendor_bar(), day)
                for day in ("2023-02-30", "2023-1-3", "")
            ),
        ],
    }
    cases = [
        (text, outcome) for outcome, group in texts_by_outcome.items() for text in group
    ]
    audit_df = audit_payloads(
        payloads(spark, [dict(json_text=text) for text, _ in cases])
    )
    actual = {
        row.payload_id: (row.status, row.good_bars, row.bad_bars)
        for row in audit_df.collect()
    }
    assert [
        (text, actual[payload_id]) for payload_id, (text, _) in enumerate(cases)
    ] == cases


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(rng=st.randoms(use_true_random=True))
def test_fuzzed_payloads_are_corrupt_unless_they_parse_as_one_json_object(spark, rng):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    fragments = [
        "",
        " ",
        "}",
        "]",
        "]}",
        ",",
        ',"x":1',
        '},{"seal":""',
        '],"parts":[{},',
    ]
    offsets = [rng.randint(0, len(VALID_PAYLOAD) + 40) for _ in range(300)]
    texts = [
        VALID_PAYLOAD[:offset]
        + rng.choice(fragments)
        + VALID_PAYLOAD[rng.choice([offset, *offsets[:2]]) :]
        for offset in offsets
    ]
    audit_rows = audit_payloads(
        payloads(spark, [dict(json_text=text) for text in texts])
    ).collect()
    assert {
        texts[row.payload_id] for row in audit_rows if row.status != "corrupt"
    } == set(filter(is_json_object, texts))


def test_parses_unquoted_numbers_and_large_volumes(spark):
    text = payload_text(
        {"2023-01-02": vendor_bar(12345678.5) | {"6. volume": 3_000_000_000}}
    )
    parsed_df = parse_prices(payloads(spark, [dict(json_text=text)]))
    expected = ("AAAA3", date(2023, 1, 2), *[12345678.5] * 5, 3_000_000_000, 0.0, 1.0)
    assert_rows_equal(parsed_df.drop("fetched_at", "payload_id"), [expected])


def test_latest_usable_payload_is_marked_current(spark):
    later = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        dict(json_text=VALID_PAYLOAD, fetched_at=later),
        dict(
            json_text=VALID_PAYLOAD,
            fetched_at=later,
            file_name="stock_price_AAAA3.json",
        ),
        dict(json_text=VALID_PAYLOAD),
        dict(json_text="{}", fetched_at=later),
        dict(json_text=VALID_PAYLOAD, file_name="stock_price_aaaa3.json.bak"),
    ]
    audit_rows = audit_payloads(payloads(spark, rows)).orderBy("payload_id").collect()
    assert [row.is_current for row in audit_rows] == [False, True, False, False, False]
    assert audit_rows[-1].stock is None


def test_fetch_plan_covers_every_listed_ticker_once(spark):
    payload_rows = [
        dict(json_text=VALID_PAYLOAD),
        dict(json_text="{"),
        dict(json_text="{}", file_name="stock_price_bbbb3.json"),
        dict(json_text=VALID_PAYLOAD, file_name="stock_price_zzzz3.json"),
    ]
    tickers = [dict(stock=stock) for stock in ("AAAA3", "aaaa3", "BBBB3", "CCCC3")]
    plan_df = price_fetch_plan(
        make_df(spark, "stock string", tickers),
        audit_payloads(payloads(spark, payload_rows)),
    )
    assert_rows_equal(
        plan_df,
        [
            (
                "AAAA3",
                "AAAA3.SA",
                "stock_price_aaaa3.json",
                "priced",
                1,
                date(2023, 1, 2),
            ),
            ("BBBB3", "BBBB3.SA", "stock_price_bbbb3.json", "unusable", 1, None),
            ("CCCC3", "CCCC3.SA", "stock_price_cccc3.json", "never_fetched", 0, None),
        ],
    )


def test_reads_and_overwrites_single_ticker_partition(spark, lake):
    other_bars = [make_bar(Q1, 2, f"0000{i}") for i in range(9)]
    write_ticker_prices(
        bars(spark, [make_bar(Q1, 1), make_bar(Q2, 1), *other_bars, other_bars[3]]),
        lake,
    )
    files_before = set(lake.raw_prices.read().inputFiles())

    write_ticker_prices(bars(spark, [make_bar(Q2, 5)]), lake)

    files_after = set(spark.read.parquet(lake.raw_prices.location()).inputFiles())
    (new_file,) = files_after ^ files_before
    assert "/stock=AAAA3/" in new_file
    assert_rows_equal(read_ticker_prices(lake, "aaaa3"), bars(spark, [make_bar(Q2, 5)]))
    assert_rows_equal(
        read_ticker_prices(lake, "00003"), bars(spark, [other_bars[3]] * 2)
    )
    assert_rows_equal(read_ticker_prices(lake, "zzzz3"), [])
