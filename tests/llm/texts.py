"""Test helpers for generating synthetic text and small document DataFrames."""

import random
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

# Covers null and empty text, a null ID, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (9004, "the very same row"),
    (9004, "the very same row"),
    (9005, "one text of this id"),
    (9005, "ÀNOTHER one \x00 😀 K İ"),
]


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words of two or three syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate ``count`` synthetic words, grouped into sentences of up to eight words."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with string ``extra_columns`` to test name collisions."""
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"`{name}` string" for name in extra_columns),
        ]
    )
    padded_rows = [(*row, *["other"] * len(extra_columns)) for row in rows]
    return spark.createDataFrame(padded_rows, schema).coalesce(2)


def build_component_lookup(edges: Iterable[tuple[int, int]]) -> Callable[[int], int]:
    """Return a function that maps each ID to the smallest ID in its connected component."""
    parents = {}

    def find_root(node: int) -> int:
        return find_root(parents[node]) if node in parents else node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return find_root
