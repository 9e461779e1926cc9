"""Column expressions that extract links from HTML and never fail on malformed input."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
# Match comments, scripts, anchors and other tags in one pattern, so that markup nested inside any
# of them is consumed and not mistaken for an anchor.
_MARKUP_PATTERN = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"
    r"|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
    rf"|<a(?=[\s/])({_ATTRIBUTES_PATTERN})>"
    rf"|<[a-z]{_ATTRIBUTES_PATTERN}"
)
_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|\S*+)"""
_ATTRIBUTE_PATTERN = (
    rf"(?i)href\s*+=\s*+({_VALUE_PATTERN})|[^\s/=]++(?:\s*+=\s*+{_VALUE_PATTERN})?"
)


def extract_hrefs(html: Column | str) -> Column:
    """Return the decoded ``href`` of each anchor that has one, in document order.

    As in a browser, an unclosed comment or script extends to the end of the page.
    """

    def extract_href(attributes: Column) -> Column:
        values = array_remove(
            regexp_extract_all(attributes, lit(_ATTRIBUTE_PATTERN), 1), ""
        )
        return regexp_replace(
            try_element_at(values, lit(-1)), r"""(?s)^(["'])(.*)\1\z""", "$2"
        )

    anchors = array_remove(regexp_extract_all(html, lit(_MARKUP_PATTERN), 2), "")
    return transform(
        F.filter(transform(anchors, extract_href), lambda value: value != ""),
        _decode_entities,
    )


def _decode_entities(value: Column) -> Column:
    decoded_pieces = transform(split(value, "(?=&)"), _decode_leading_entity)
    return when(value.contains("&"), array_join(decoded_pieces, "")).otherwise(value)


def _decode_leading_entity(piece: Column) -> Column:
    """Decode the HTML character reference at the start of ``piece``, if it is recognized."""
    reference = regexp_extract(
        piece, r"^&(#\d+;?|#[xX]\p{XDigit}+;?|\p{Alnum}++(?:;|(?!=)))", 1
    )
    named_entities = from_json(lit(json.dumps(html5)), "map<string, string>")
    decoded = when(
        reference.startswith("#"), _decode_numeric_entity(reference)
    ).otherwise(try_element_at(named_entities, reference))
    return coalesce(concat(decoded, substr(piece, length(reference) + 2)), piece)


def _decode_numeric_entity(reference: Column) -> Column:
    """Decode a reference such as ``#105;`` or ``#x69;``; an invalid code point becomes U+FFFD."""
    digits = regexp_extract(reference, r"^#[xX]?0*(\p{XDigit}{1,8})", 1)
    number = when(reference.rlike("^#[xX]"), conv(digits, 16, 10)).otherwise(digits)
    number = number.try_cast("long")
    is_valid_code_point = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    code_point = when(is_valid_code_point, number).otherwise(0xFFFD)
    return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
