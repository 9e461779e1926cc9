"""Tests for license scanning against a reference search and on modified notices."""

import re

import pytest

from market_lake.llm.licenses import NOTICE_TEMPLATES, LicenseTemplate, scan_licenses
from market_lake.llm.queries import license_labels
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_text

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BSD_NOTICE = next(
    template.text for template in NOTICE_TEMPLATES if template.label == "bsd"
)


def reference_license_search(doc_id, text):
    words = re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({m[1] for m in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def test_license_name_detection_matches_reference_search(spark, snapshot_of):
    texts = [
        "MIT License",
        "cc by cc by CC-BY_cc;by",
        "The GNU\nGeneral_Public (License), or the Apache license; mit licenses; émit license",
        "license mit, by cc, gnu general license, mit license, apache",
        f"{generate_text(1, 60_000)} mit license {'cc by ' * 5000}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    snapshot_dir = snapshot_of(
        documents=create_documents_df(
            spark, rows, "words", "licenses", "n_words", "score"
        )
    )
    result_df = license_labels(spark, snapshot_dir)
    assert_rows_equal(
        result_df.drop("labels", "score"),
        [reference_license_search(*row) for row in rows],
    )
    assert {(row.n_base > 0, row.score) for row in result_df.collect()} == {
        (True, 1.0),
        (False, 0.0),
    }


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    texts = [
        f"Header. {BSD_NOTICE}",
        BSD_NOTICE.replace(
            "with or without modification", "with or without any further change"
        ),
        BSD_NOTICE.replace("are permitted", "are not permitted"),
        "Source and binary forms of this kind are permitted here.",
        "Licensed under CC BY-NC 4.0.",
    ]
    scanned_rows = (
        scan_licenses(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    matches = [
        [(match.word, match.label) for match in row.licenses] for row in scanned_rows
    ]
    assert matches == [
        [(5, "bsd")],
        [(4, "bsd")],
        [],
        [],
        [(2, "cc-by"), (2, "cc-by-nc")],
    ]
    assert scanned_rows[0].licenses[0].score == 1 > scanned_rows[1].licenses[0].score


def test_uses_rarest_corpus_words_as_anchors(spark):
    template = LicenseTemplate("own", "own", "alpha beta key", ("key",))
    rows = [
        (1, "alpha other key"),
        (2, "other beta key"),
        (3, "alpha"),
        (4, "alpha key key"),
    ]
    scanned_df = scan_licenses(create_documents_df(spark, rows), [template], anchors=1)
    assert_rows_equal(scanned_df.filter("size(licenses) > 0").select("doc_id"), [(2,)])


def test_accepts_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("blank", "blank", "--")]
        )
