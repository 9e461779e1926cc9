"""Detect licence notices using a positional index of their rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus, and each
template is indexed by its rarest words, its *anchors*. Each anchor found in a file yields a
candidate start position for its template. A candidate is accepted if enough of the template's other
anchors appear at their expected offsets and all of its key phrases appear verbatim.

The index is about the size of the templates, so it is embedded in the query plan as a literal.
Matching uses only row-level SQL expressions.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    left,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from market_lake.llm.columns import ascii_lower, let, to_valid_utf8, slice_array
from market_lake.operators.relational import quoted

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ENTRIES_SCHEMA = """array<struct<
    name: string, label: string, length: int, slack: int, phrases: array<string>,
    anchors: array<struct<word: string, offset: int, weight: double>>>>"""
_POSTINGS_SCHEMA = "map<string, array<struct<entry: int, offset: int>>>"


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a licence. Without ``key_phrases``, the entire text must match."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Standard names of the four most common licences.
NAME_TEMPLATES = (
    LicenseTemplate("gpl-name", "gpl", "GNU General Public License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("cc-by-name", "cc-by", "CC BY"),
    LicenseTemplate("mit-name", "mit", "MIT License"),
)

# Additional licence names, and the opening words of standard licence headers.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl-name", "agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl-name", "lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("cc-by-full-name", "cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc-name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd-name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("reservation", "all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc-grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        ("Mozilla Public License",),
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    text: str = "text",
    anchors: int = 6,
    min_agreement: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of (word, template, label, score) in text order.

    ``word`` is the zero-based word offset of the template's first key phrase. ``score`` is the
    fraction of anchor weight found at the expected positions, and is at least ``min_agreement``.
    Every verbatim occurrence, including overlapping ones, is reported with a score of 1 regardless
    of file length. Outside the key phrases, words may be substituted, and about one in four may be
    inserted or deleted.

    Matching ignores ASCII case and punctuation. A null or empty text has no words and no licences.
    When selecting anchors, IDF ties are broken by position in the template.
    """
    if not templates or not all(_tokenize(template.text) for template in templates):
        raise ValueError("licence templates must be given, and each must have words")
    words = regexp_extract_all(
        let(to_valid_utf8(text), ascii_lower), lit(_WORD_PATTERN), 0
    )
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    idf = _compute_idf(files.select(words.alias("words")), vocabulary)
    entries = [_build_index_entry(template, idf, anchors) for template in templates]

    def scan_words(file_words: Column) -> Column:
        licenses = _find_matches(file_words, entries, min_agreement)
        return struct(
            size(file_words).cast("long").alias("n_words"), licenses.alias("licenses")
        )

    passthrough_columns = [
        quoted(name)
        for name in files.columns
        if name.lower() not in ("n_words", "licenses")
    ]
    return files.select(*passthrough_columns, inline(array(let(words, scan_words))))


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(files: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word.

    An empty-string sentinel is appended to every file, so its count gives the number of files.
    """
    matched_words = array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    by_word = files.select(
        explode(array_append(matched_words, "")).alias("word")
    ).groupBy("word")
    doc_freq = defaultdict(int, by_word.count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _build_index_entry(
    template: LicenseTemplate, idf: Mapping[str, float], anchors: int
) -> dict:
    words = _tokenize(template.text)
    phrases = [_tokenize(phrase) for phrase in template.key_phrases] or [words]
    anchor_words = sorted(enumerate(words), key=lambda item: -idf[item[1]])[:anchors]
    total_idf = sum(idf[word] for _, word in anchor_words)
    return {
        "name": template.name,
        "label": template.label,
        "length": len(words),
        "slack": math.ceil(max(0, len(words) - sum(map(len, phrases))) / 4),
        "phrases": [f" {' '.join(phrase)} " for phrase in phrases],
        "anchors": [
            {"word": word, "offset": offset, "weight": idf[word] / total_idf}
            for offset, word in anchor_words
        ],
    }


def _find_matches(
    words: Column, entries: Sequence[dict], min_agreement: float
) -> Column:
    entry_lookup = from_json(lit(json.dumps(entries)), _ENTRIES_SCHEMA)

    def verify(candidate: Column) -> Column:
        entry = entry_lookup[pmod(candidate, lit(1 << 32)).cast("int")]
        return _verify_candidate(words, entry, shiftright(candidate, 32).cast("int"))

    scored_matches = transform(_find_candidates(words, entries), verify)
    accepted_matches = F.filter(
        scored_matches, lambda match: match.score >= min_agreement
    )
    return let(sort_array(accepted_matches), _deduplicate_matches)


def _find_candidates(words: Column, entries: Sequence[dict]) -> Column:
    """Return the distinct (start position, entry index) candidates, each packed into one integer.

    ``array_distinct`` deduplicates integers in linear time, but not structs.
    """
    postings = defaultdict(list)
    for entry_index, entry in enumerate(entries):
        for anchor in entry["anchors"]:
            postings[anchor["word"]].append(
                {"entry": entry_index, "offset": anchor["offset"]}
            )
    inverted_index = from_json(lit(json.dumps(postings)), _POSTINGS_SCHEMA)

    def generate_candidates(word: Column, position: Column) -> Column:
        packed = transform(
            inverted_index[word],
            lambda posting: (position - posting.offset) * (1 << 32) + posting.entry,
        )
        return when(word.isin(list(postings)), packed)

    return array_distinct(flatten(array_compact(transform(words, generate_candidates))))


def _verify_candidate(words: Column, entry: Column, start: Column) -> Column:
    """Return the scored match for ``entry`` near ``start``, or null if a key phrase is missing."""

    def add_anchor_weight(acc: Column, anchor: Column) -> Column:
        expected_position = start + anchor.offset
        nearby_words = slice_array(
            words, expected_position - entry.slack, expected_position + entry.slack + 1
        )
        return acc + when(
            array_contains(nearby_words, anchor.word), anchor.weight
        ).otherwise(0.0)

    window_start = greatest(start - entry.slack, lit(0))
    window_text = array_join(
        slice_array(words, window_start, start + entry.length + entry.slack), " "
    )
    passage = concat(lit(" "), window_text, lit(" "))
    before_phrase = left(passage, F.position(entry.phrases[0], passage) - 1)
    match = struct(
        (window_start + regexp_count(before_phrase, lit(" ")))
        .cast("long")
        .alias("word"),
        entry["name"].alias("template"),
        entry.label.alias("label"),
        F.round(aggregate(entry.anchors, lit(0.0), add_anchor_weight), 9).alias(
            "score"
        ),
    )
    return when(forall(entry.phrases, lambda phrase: passage.contains(phrase)), match)


def _deduplicate_matches(matches: Column) -> Column:
    """Keep the highest-scoring match for each (word, template) pair.

    An inserted word produces two candidate starts for the same notice. ``matches`` must be sorted,
    so that the last duplicate has the highest score.
    """

    def is_last(match: Column, index: Column) -> Column:
        next_match = get(matches, index + 1)
        return ~(
            next_match.word.eqNullSafe(match.word)
            & (next_match.template == match.template)
        )

    return F.filter(matches, is_last)
