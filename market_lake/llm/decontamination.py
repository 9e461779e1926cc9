"""Detect benchmark items in documents by shingle overlap over item-sized windows, in pure SQL.

An item's *anchors* are its rarest shingles, chosen so that the remaining shingles can't reach the
threshold. Every matching window therefore contains an anchor, and scoring all windows around the
anchors gives no false negatives (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).

The SimHash radius search uses windows that start every *stride* words, where the stride is an
eighth to a quarter of the item's length. The window width is that length rounded down to whole
strides, minus one stride, so one window always falls inside a copy. The item is fingerprinted at
every offset where that window can fall. This lets items of similar length share the same windows.

Each fingerprint is split into four blocks. Two fingerprints within the Hamming radius differ by at
most a quarter of the radius in some block, so indexing every block and its bit-flipped variants
finds all such pairs (Norouzi, Punjani and Fleet, 2012). Each candidate's exact window is then
verified against the item's shingles. Both searches broadcast the index and shuffle only candidates.
"""

import math
from collections.abc import Sequence
from itertools import combinations, zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asc,
    bit_count,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from market_lake.execution import materialize
from market_lake.llm.columns import to_valid_utf8, slice_array
from market_lake.llm.links import broadcast_if_small
from market_lake.operators.relational import first_per_key, join_aggregate, union_all
from market_lake.session import apply_job_conf

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SIMILARITY_DECIMALS = 9
_BLOCKS, _BLOCK_BITS = 4, 16

# The 64 SimHash counters are bit-sliced: plane k holds bit k of every counter, so a few bitwise
# operations update them all. Seven planes limit a window to 127 words; longer items are searched
# with 96-word windows at all offsets.
_BIT_PLANES = [f"plane{bit}" for bit in range(7)]
_STRIDES, _MOST_STRIDES = (1, 2, 4, 8, 16), 6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    radius: int | None = None,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_index_rows: int = 2_000_000,
) -> DataFrame:
    """Return the best window per document and leaked item: key, item_id, start, end, similarity.

    Words are case-insensitive runs of letters and digits. Positions are zero-based and ``end`` is
    exclusive. Similarity is the fraction of the item's shingles found in the window, weighted by
    inverse frequency across items to downweight common phrasing. An item with fewer than
    ``shingle_words`` words is a single shingle. Every item-length window that reaches the threshold
    is found. Ties prefer windows with a shingle at the same offset as in the item, then the
    earliest window.

    Setting ``radius`` restricts the search to copies whose SimHash is within that Hamming distance
    of the item's. This finds all verbatim copies but may miss edited ones that reach the threshold.

    Texts and items that are null or have no words never match. Rows that share a key, including a
    null key, are treated as one document. An index larger than ``max_index_rows`` is broadcast in
    several parts, each requiring one scan of the documents.
    """
    apply_job_conf(docs.sparkSession)
    hashed_items = benchmark.select("item_id", hash_words("text").alias("words"))
    hashed_items = materialize(
        hashed_items.withColumn("item", xxhash64("words")).filter(size("words") > 0)
    )
    items = hashed_items.select("item", "words").distinct()
    item_shingles = materialize(_weighted_shingles(items, shingle_words))
    doc_words = docs.select(key, hash_words(text)).toDF("key", "words")
    if radius is None:
        regions = _find_anchor_regions(
            doc_words, item_shingles, threshold, max_index_rows
        )
        windows = _sliding_window_weights(regions, item_shingles)
    else:
        candidates = _find_simhash_candidates(doc_words, items, radius, max_index_rows)
        windows = _window_weights(candidates, item_shingles, shingle_words)

    similarity = F.round(col("held") / col("total"), _SIMILARITY_DECIMALS)
    matches = windows.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )
    order_by = [desc("similarity"), desc("aligned"), asc("start"), asc("end")]
    best_matches = first_per_key(matches, ["key", "item"], order_by)
    leaks = best_matches.join(hashed_items.select("item", "item_id").distinct(), "item")
    return leaks.select(col("key").alias(key), "item_id", "start", "end", "similarity")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop rows containing a benchmark item. Rows that share a key are checked independently."""
    version_key = struct(docs[key].alias("key"), xxhash64(docs[text]).alias("digest"))
    versions = docs.select(version_key.alias("version"), docs[text].alias("text"))
    contaminated = materialize(
        find_leaks(versions, benchmark, "version", **options).select("version")
    )
    return docs.join(
        broadcast_if_small(contaminated),
        version_key == contaminated.version,
        "left_anti",
    )


def hash_words(text: Column | str) -> Column:
    """Tokenize the text and return a 64-bit hash of each word, in order."""
    words = regexp_extract_all(lower(to_valid_utf8(text)), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word))


def simhash(hashes: Column) -> Column:
    """Compute the SimHash of up to 127 hashes: the bits set in more than half of them."""

    def add_hash(acc: Column, word_hash: Column) -> Column:
        return _pack_bit_planes(
            _add_bit_planes([acc[name] for name in _BIT_PLANES], [word_hash]),
            len(_BIT_PLANES),
        )

    initial = _pack_bit_planes(_majority_bias_planes(size(hashes)), len(_BIT_PLANES))
    return aggregate(hashes, initial, add_hash)[_BIT_PLANES[-1]]


def _majority_bias_planes(num_words: Column) -> list[Column]:
    """Initialize counters to ``63 - num_words // 2``, so a majority carries into the last plane."""
    bias = (63 - shiftright(num_words, 1)).cast("long")
    return [
        shiftright(shiftleft(bias, 63 - bit), 63) for bit in range(len(_BIT_PLANES))
    ]


def _add_bit_planes(
    longer: Sequence[Column], shorter: Sequence[Column]
) -> list[Column]:
    """Add two sets of bit-sliced counters with a ripple-carry adder."""
    planes = [longer[0].bitwiseXOR(shorter[0])]
    carry = longer[0].bitwiseAND(shorter[0])
    for left, right in zip_longest(longer[1:], shorter[1:]):
        half_sum = left if right is None else left.bitwiseXOR(right)
        planes.append(half_sum.bitwiseXOR(carry))
        carry = half_sum.bitwiseAND(carry)
        if right is not None:
            carry = carry.bitwiseOR(left.bitwiseAND(right))
    return [*planes, carry]


def _pack_bit_planes(planes: Sequence[Column], num_planes: int) -> Column:
    padded = [*planes, *[lit(0).cast("long")] * num_planes]
    return struct(
        *[plane.alias(name) for plane, name in zip(padded, _BIT_PLANES[:num_planes])]
    )


def _indices(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _shingle_at(place: Column) -> Column:
    return xxhash64(F.slice("words", place + 1, col("size")))


def _shingle_positions() -> Column:
    return _indices(size("words") - col("size") + 1)


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of ``size`` words, at position ``place``."""
    positions = df.withColumn("place", explode(_shingle_positions()))
    return positions.withColumn("shingle", _shingle_at(col("place")))


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles with first ``offset``, IDF ``weight`` and ``total``.

    ``total`` is the sum of the item's shingle weights.
    """
    length = size("words")
    sized_items = items.withColumns(
        {"length": length, "size": least(length, lit(shingle_words))}
    )
    by_shingle = _explode_shingles(sized_items).groupBy(
        "item", "length", "size", "shingle"
    )
    shingles = by_shingle.agg(F.min("place").alias("offset"))
    idf = log1p(items.count() / F.count("*")).alias("weight")
    weighted = join_aggregate(
        shingles, shingles.groupBy("shingle").agg(idf), ["shingle"]
    )
    return weighted.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("item"))
    )


def _split_index(
    entries: DataFrame, index_rows: int, max_index_rows: int
) -> list[DataFrame]:
    num_parts = max(1, math.ceil(index_rows / max_index_rows))
    part_id = pmod(xxhash64("item", "offset"), lit(num_parts))
    return [entries.filter(part_id == i) for i in range(num_parts)]


def _find_anchor_regions(
    doc_words: DataFrame,
    item_shingles: DataFrame,
    threshold: float,
    max_index_rows: int,
) -> DataFrame:
    """Return the words around each anchor match in a document, starting at position ``first``.

    A region spans three item lengths and starts at a multiple of the item length, so it contains
    every window around its anchor, and the anchors of one copy map to at most two regions.
    """
    most_common_first = Window.partitionBy("item").orderBy("weight", "shingle")
    cumulative_share = F.sum("weight").over(most_common_first) / col("total")
    anchors = item_shingles.withColumn("share", cumulative_share).filter(
        col("share") >= threshold - 10**-_SIMILARITY_DECIMALS
    )
    anchors = materialize(anchors.select("shingle", "item", "offset", "length", "size"))
    counts_by_size = dict(anchors.groupBy("size").count().collect())

    doc_shingles = _explode_shingles(
        doc_words.withColumn("size", explode(lit(sorted(counts_by_size) or [1])))
    )
    position, length = col("place"), col("length")
    region_start = position - position % length - length
    region_cols = [
        size("words").alias("text_length"),
        greatest(region_start, lit(0)).alias("first"),
        slice_array(col("words"), region_start, region_start + 3 * length).alias(
            "words"
        ),
    ]
    region_dfs = (
        doc_shingles.join(broadcast(part.drop("size")), "shingle")
        .select("key", "item", "size", *region_cols)
        .distinct()
        for part in _split_index(anchors, sum(counts_by_size.values()), max_index_rows)
    )
    return union_all(map(materialize, region_dfs)).distinct()


def _sliding_window_weights(regions: DataFrame, item_shingles: DataFrame) -> DataFrame:
    """Compute a window's matched weight wherever it changes or the window aligns with the item.

    As the window slides, a shingle's weight is added when it enters and subtracted when it exits.
    A repeated shingle enters only after its previous occurrence has exited, so it counts once.
    """
    region_keys = ["key", "item", "region"]
    matches = (
        _explode_shingles(
            regions.withColumn("region", xxhash64("text_length", "first", "words"))
        )
        .withColumn("place", col("first") + col("place"))
        .select(*region_keys, "text_length", "place", "shingle")
        .join(item_shingles, ["item", "shingle"])
    )

    def make_event(
        window_start: Column, delta: Column, aligned: bool = False
    ) -> Column:
        return struct(
            window_start.alias("at"),
            delta.alias("change"),
            lit(aligned).alias("aligned"),
        )

    position = col("place")
    length = col("length")
    weight = col("weight")
    prev_position = lag(position).over(
        Window.partitionBy(*region_keys, "shingle").orderBy(position)
    )
    events = array(
        make_event(
            greatest(col("previous") + 1, position + col("size") - length), weight
        ),
        make_event(position + 1, -weight),
        make_event(position - col("offset"), lit(0.0), aligned=True),
    )
    return (
        matches.repartition(*region_keys)
        .withColumn("previous", prev_position)
        .select("*", inline(events))
        .groupBy(*region_keys, "text_length", "length", "total", "at")
        .agg(F.sum("change").alias("change"), F.max("aligned").alias("aligned"))
        .withColumn(
            "held", F.sum("change").over(Window.partitionBy(*region_keys).orderBy("at"))
        )
        .withColumn("start", greatest("at", lit(0)))
        .withColumn("end", least(col("at") + length, "text_length"))
    )


def _find_simhash_candidates(
    doc_words: DataFrame, items: DataFrame, radius: int, max_index_rows: int
) -> DataFrame:
    fingerprints = materialize(_item_fingerprints(items))
    shapes = (
        fingerprints.groupBy("stride", "strides")
        .count()
        .orderBy("stride", "strides")
        .collect()
    )
    flip_masks = _bit_flip_masks(radius // _BLOCKS)
    index_rows = sum(shape["count"] for shape in shapes) * _BLOCKS * len(flip_masks)
    windows = _window_fingerprints(
        doc_words, [shape[:2] for shape in shapes] or [(_STRIDES[-1], 1)]
    )
    return union_all(
        materialize(
            _probe_fingerprint_index(
                windows, _build_fingerprint_index(part, flip_masks), radius
            )
        )
        for part in _split_index(fingerprints, index_rows, max_index_rows)
    )


def _item_fingerprints(items: DataFrame) -> DataFrame:
    length = size("words")
    stride = greatest(
        lit(1), *[when(length + 1 >= 4 * step, step) for step in _STRIDES]
    )
    num_strides = least(((length + 1) / stride).cast("int") - 1, lit(_MOST_STRIDES))
    width = col("width")
    return (
        items.withColumns({"length": length, "stride": stride, "strides": num_strides})
        .withColumn("width", col("stride") * col("strides"))
        .withColumn("offset", explode(_indices(length - width + 1)))
        .withColumn("fingerprint", simhash(F.slice("words", col("offset") + 1, width)))
        .drop("words")
    )


def _window_fingerprints(
    doc_words: DataFrame, shapes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute every window's SimHash by summing the bit counts of stride-length *tiles*."""
    used_strides = sorted({stride for stride, _ in shapes})
    tile_planes = _BIT_PLANES[: used_strides[-1].bit_length()]

    def get_tile(step: int, tile_idx: Column) -> list[Column]:
        if step == 1:
            return [get("words", tile_idx)]
        return [
            get(f"tiles{step}", tile_idx)[name]
            for name in _BIT_PLANES[: step.bit_length()]
        ]

    def build_tiles(step: int) -> Column:
        def merge_halves(tile_idx: Column) -> Column:
            left_idx = shiftleft(tile_idx, 1)
            halves = get_tile(step // 2, left_idx), get_tile(
                step // 2, left_idx.bitwiseOR(1)
            )
            return _pack_bit_planes(_add_bit_planes(*halves), len(tile_planes))

        if step == 1:
            return transform(
                "words",
                lambda word_hash: _pack_bit_planes([word_hash], len(tile_planes)),
            )
        return transform(_indices((size("words") / step).cast("int")), merge_halves)

    for step in _STRIDES[: len(tile_planes)]:
        doc_words = doc_words.withColumn(f"tiles{step}", build_tiles(step))
    shape_structs = [
        struct(lit(s).alias("stride"), lit(n).alias("strides")) for s, n in shapes
    ]
    stride_tiles = coalesce(
        *[when(col("stride") == s, col(f"tiles{s}")) for s in used_strides]
    )
    windows = (
        doc_words.select("*", inline(array(*shape_structs)))
        .select("key", "words", "stride", "strides", stride_tiles.alias("tiles"))
        .withColumn("width", col("stride") * col("strides"))
        .withColumns(dict(zip(_BIT_PLANES, _majority_bias_planes(col("width")))))
        .withColumn("tile", explode(_indices(size("tiles") - col("strides") + 1)))
    )
    tile_counts = [coalesce(col("part")[name], lit(0)) for name in tile_planes]
    plane_sums = dict(
        zip(_BIT_PLANES, _add_bit_planes(list(map(col, _BIT_PLANES)), tile_counts))
    )
    for tile_offset in range(max(num_strides for _, num_strides in shapes)):
        next_tile = when(
            col("strides") > tile_offset, get("tiles", col("tile") + tile_offset)
        )
        windows = windows.withColumn("part", next_tile).withColumns(plane_sums)
    return windows.withColumnRenamed(_BIT_PLANES[-1], "fingerprint")


def _block_keys() -> Column:
    """Build one join key per fingerprint block, tagged with the block index and window width."""
    width_tag = shiftleft(col("width").cast("long"), _BLOCK_BITS + 2)
    return array(
        *[
            shiftright("fingerprint", block * _BLOCK_BITS)
            .bitwiseAND(2**_BLOCK_BITS - 1)
            .bitwiseOR(width_tag.bitwiseOR(block << _BLOCK_BITS))
            for block in range(_BLOCKS)
        ]
    )


def _bit_flip_masks(max_flips: int) -> list[int]:
    bit_combinations = (
        bits
        for n in range(max_flips + 1)
        for bits in combinations(range(_BLOCK_BITS), n)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _build_fingerprint_index(
    fingerprints: DataFrame, flip_masks: list[int]
) -> DataFrame:
    variants = fingerprints.withColumn("block", explode(_block_keys()))
    variants = variants.withColumn("flip", explode(lit(flip_masks)))
    block_key = col("block").bitwiseXOR(col("flip")).alias("block")
    return variants.select(
        block_key, col("fingerprint").alias("wanted"), "item", "offset", "length"
    )


def _probe_fingerprint_index(
    windows: DataFrame, index: DataFrame, radius: int
) -> DataFrame:
    """Return the item's implied start and the words there for each match within ``radius``."""
    start = col("tile") * col("stride") - col("offset")
    return (
        windows.withColumn("block", explode(_block_keys()))
        .join(broadcast(index), "block")
        .filter(bit_count(col("fingerprint").bitwiseXOR(col("wanted"))) <= radius)
        .select(
            "key",
            "item",
            "length",
            greatest(start, lit(0)).alias("start"),
            slice_array(col("words"), start, start + col("length")).alias("words"),
        )
    )


def _window_weights(
    candidates: DataFrame, item_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    shingles = transform(_shingle_positions(), _shingle_at)
    exploded_shingle = explode(array_distinct(shingles)).alias("shingle")
    end = (col("start") + size("words")).alias("end")
    window_hash = xxhash64("words")
    return (
        candidates.distinct()
        .withColumn("size", least("length", lit(shingle_words)))
        .select(
            "key", "item", "start", end, window_hash.alias("window"), exploded_shingle
        )
        .join(item_shingles, ["item", "shingle"])
        .groupBy("key", "item", "start", "end", "window", "total")
        .agg(F.sum("weight").alias("held"), lit(True).alias("aligned"))
    )
