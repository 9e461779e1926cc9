"""Groups of documents linked by the Jaccard similarity of their word shingles. No link is missed.

1. Equal shingle sets are linked by a digest, and one document stands for each.
2. PartEnum signatures are shuffled once, packed in arrays, to find those that several sets have.
   Most documents share too few for any link, and are done.
3. The others drop their most frequent signatures, as far as a similar set must still share one.
4. Each is compared with its *hub*, the best-connected document that it shares a signature with.
   That settles a group of near copies, however large, with one comparison for each member.
5. Large groups are cut, and small ones with similar hubs pooled, into bounded blocks. Blocks that
   share a signature are compared in a task, which returns only enough links to connect its finds.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    count,
    desc,
    explode,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from market_lake.execution import materialize, materialize_job
from market_lake.llm.batches import to_list_array, as_numpy, with_batch_columns
from market_lake.llm.columns import to_valid_utf8
from market_lake.llm.links import (
    broadcast_if_small,
    union_components,
    with_connected_components,
)
from market_lake.llm.part_enum import PartEnum, compute_shingle_sets
from market_lake.operators.relational import (
    first_per_key,
    join_aggregate,
    quoted,
    asc_nulls_last,
)

_SHINGLES_PER_BUCKET = 500_000
_BUCKETS_PER_FILE = 4

_Materializer = Callable[[DataFrame], DataFrame]


def cluster_by_jaccard(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 50_000,
) -> DataFrame:
    """For each row its integer key, ``n_shingles``, and ``component_id``, the least key it reaches.

    Two documents are linked if their similarity is ``threshold`` or more, compared without
    rounding; shingles are compared by 64-bit hashes (see ``shingle_sets``). A text that is null or
    without words is linked with nothing. So is a null key, whose component is null. Rows that share
    a key are in one component. A task compares two blocks of about ``block_shingles`` shingles.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    rows = docs.select(
        col(key).cast("long").alias("id"), to_valid_utf8(text).alias("text")
    )
    profiles = materialize(_compute_shingle_profiles(rows, shingle_words))
    filled = profiles.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    buckets = (
        1 + (filled.agg(F.sum("n_shingles")).first()[0] or 0) // _SHINGLES_PER_BUCKET
    )
    files = max(
        docs.sparkSession.sparkContext.defaultParallelism, buckets // _BUCKETS_PER_FILE
    )

    def store(step: DataFrame) -> DataFrame:
        """Write as many files as the corpus calls for, however many partitions shuffles have."""
        return materialize(step.coalesce(files))

    firsts = filled.groupBy("digest").agg(F.min("id").alias("first"))
    copy_links = store(join_aggregate(filled, firsts, ["digest"]).select("id", "first"))
    copies = store(_find_redundant_ids(copy_links))
    originals = rows.dropna().join(broadcast_if_small(copies), "id", "left_anti")
    shared = store(_find_shared_signatures(originals, shingle_words, scheme, buckets))
    postings = store(_prefix_filter_postings(shared, store))
    hubs = store(_assign_hubs(postings))
    sets = store(
        _with_shingles(rows.join(broadcast_if_small(hubs), "id"), shingle_words)
    )
    compared = store(_compare_with_hubs(sets, scheme.threshold))
    hub_links = compared.filter("joined").select("id", "hub")
    blocks = store(_blocks(compared, block_shingles))
    held = store(postings.join(blocks, "id").select("signature", "block").distinct())
    links = copy_links.union(hub_links).union(
        _find_block_edges(sets, blocks, held, scheme.threshold)
    )

    grouped = with_connected_components(profiles, links.coalesce(files)).coalesce(files)
    return grouped.select(col("id").alias(key), "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One row of each of the ``jaccard_groups``: of those with its key, the first in sort order.

    Rows with a null key are in no group, and all stay.
    """
    is_first = col(key) == col("component_id")

    def contested_keys() -> DataFrame:
        by_key = (
            cluster_by_jaccard(docs, key, **options)
            .dropna()
            .groupBy(key, "component_id")
            .count()
        )
        return by_key.filter(~is_first | (col("count") > 1))

    contested = materialize_job(docs.sparkSession, contested_keys)
    alone = docs.join(broadcast_if_small(contested.select(key)), key, "left_anti")
    repeated = docs.join(
        broadcast_if_small(contested.filter(is_first).select(key)), key, "left_semi"
    )
    columns = list(map(quoted, docs.columns))
    return alone.union(first_per_key(repeated, [key], asc_nulls_last(*columns))).select(
        columns
    )


def _compute_shingle_profiles(rows: DataFrame, words: int) -> DataFrame:
    def profile(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            hashes, sizes = compute_shingle_sets(texts, words)
            sets = np.split(hashes, np.cumsum(sizes))[:-1]
            yield sizes, pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())

    schema = "n_shingles bigint, digest binary"
    return with_batch_columns(rows, col("text"), profile, schema).drop("text")


def _find_redundant_ids(copy_links: DataFrame) -> DataFrame:
    """The ids that stand for no set. An id with several texts may stand for just one of them."""
    stands = copy_links.groupBy("id").agg(
        F.max(col("id") == col("first")).alias("stands")
    )
    return stands.filter(~col("stands")).select("id")


def _with_shingles(rows: DataFrame, words: int) -> DataFrame:
    def shingle(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            hashes, sizes = compute_shingle_sets(texts, words)
            yield (to_list_array(hashes.view(np.int64), sizes),)

    shingled = with_batch_columns(rows, col("text"), shingle, "shingles array<bigint>")
    return shingled.drop("text").distinct()


def _find_shared_signatures(
    rows: DataFrame, words: int, scheme: PartEnum, buckets: int
) -> DataFrame:
    """Rows of (signature, id, needed) for the signatures that occur more than once.

    A batch sends no more than two entries of a signature to its bucket. Further ones are known to
    be shared already and are spread over all buckets, so a hot signature overloads none.
    """
    names = ["signature", "id", "needed", "known"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures, owners, needed = scheme.signatures(
                *compute_shingle_sets(batch["text"], words)
            )
            order, known = signatures.argsort(kind="stable"), np.zeros(
                len(signatures), bool
            )
            known[order[2:]] = signatures[order[2:]] == signatures[order[:-2]]
            homes = (signatures + owners * known) % buckets
            order, (used, lengths) = homes.argsort(kind="stable"), np.unique_counts(
                homes
            )
            entries = (
                signatures,
                as_numpy(batch["id"])[owners],
                needed.astype(np.int32),
                known,
            )
            packed = [to_list_array(values[order], lengths) for values in entries]
            yield pa.record_batch([used, *packed], ["bucket", *names])

    def keep_shared(bucket: pa.Table) -> pa.Table:
        entries = pa.table({name: pc.list_flatten(bucket[name]) for name in names})
        found = np.unique_all(as_numpy(entries["signature"]))
        is_shared = (found.counts > 1)[found.inverse_indices] | as_numpy(
            entries["known"]
        )
        return entries.filter(is_shared).drop_columns("known")

    schema = """bucket bigint, signature array<bigint>, id array<bigint>, needed array<int>,
        known array<boolean>"""
    packed = rows.mapInArrow(pack, schema).groupBy("bucket")
    return packed.applyInArrow(keep_shared, "signature bigint, id bigint, needed int")


def _prefix_filter_postings(shared: DataFrame, store: _Materializer) -> DataFrame:
    """The shared signatures of each set and band, less the ``needed - 1`` most frequent.

    Similar sets share ``needed`` signatures, so both keep the rarest of these. ``surplus`` is the
    number that a set keeps.
    """
    enough = (
        shared.groupBy("id", "needed").count().filter(col("count") >= col("needed"))
    )
    enough = store(enough.drop("count"))
    kept = shared.join(
        broadcast_if_small(enough), ["id", "needed"], "left_semi"
    ).distinct()
    own = Window.partitionBy("id", "needed")
    return (
        join_aggregate(kept, kept.groupBy("signature").count(), ["signature"])
        .withColumn("place", row_number().over(own.orderBy(desc("count"), "signature")))
        .filter((col("place") >= col("needed")) & (col("count") > 1))
        .select("signature", "id", count("*").over(own).alias("surplus"))
    )


def _assign_hubs(postings: DataFrame) -> DataFrame:
    best = F.max(struct("surplus", "id")).alias("best")
    leaders = postings.groupBy("signature").agg(best, count("*").alias("holders"))
    led = join_aggregate(postings, leaders.filter(col("holders") > 1), ["signature"])
    return led.groupBy("id").agg(F.max("best").id.alias("hub"))


def _compare_with_hubs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Each id's size and hub, whether it is ``joined`` to that, and the hub's ``min_hash``."""
    hub_sets = sets.select(
        col("id").alias("hub"), col("shingles").alias("hub_shingles")
    )
    common = size(array_intersect("shingles", "hub_shingles")).cast("long")
    sizes = size("shingles").cast("long") + size("hub_shingles")
    return (
        sets.join(hub_sets, "hub")
        .groupBy("id", "hub")
        .agg(
            F.max(_meets_jaccard_threshold(common, sizes, threshold)).alias("joined"),
            F.sum(size("shingles")).alias("size"),
            F.min(col("hub_shingles")[0]).alias("min_hash"),
        )
    )


def _blocks(compared: DataFrame, block_shingles: int) -> DataFrame:
    """Each id's block: its area, whether all of that is joined to one hub, and a piece of it.

    A large group is an area of its own. Small groups whose hubs have the same MinHash share one
    and stay whole in it, or each of many small, similar groups would be sent to every other.
    """
    group = ["hub", "joined"]
    is_large = col("group_size") > block_shingles
    groups = compared.groupBy(*group).agg(
        F.sum("size").alias("group_size"), F.min("min_hash").alias("min_hash")
    )
    area = when(is_large, xxhash64(*group)).otherwise(col("min_hash"))
    groups = groups.withColumn("area", area).drop("min_hash")
    areas = groups.groupBy("area").agg(
        (F.min("joined") & (count("*") == 1)).alias("settled"),
        ceil(F.sum("group_size") / block_shingles).alias("pieces"),
    )
    placed = compared.join(join_aggregate(groups, areas, ["area"]), group)
    piece = pmod(xxhash64(when(is_large, col("id")).otherwise(col("hub"))), "pieces")
    return placed.select(
        "id", struct("area", "settled", piece.alias("piece")).alias("block")
    )


def _find_block_edges(
    sets: DataFrame, blocks: DataFrame, held: DataFrame, threshold: Fraction
) -> DataFrame:
    """The links in and between blocks that share a signature and aren't of one settled area."""
    # Areas are paired before their pieces are, so that a settled area's pieces never meet.
    areas = held.select("signature", "block.area").distinct()
    others = held.select("signature", "block.area", col("block").alias("other"))
    tiles = (
        held.join(areas, "signature")
        .filter(~col("block.settled") | (col("area") != col("block.area")))
        .join(others, ["signature", "area"])
        .filter(col("block") <= col("other"))
        .select(array_distinct(array("block", "other")).alias("tile"))
        .distinct()
    )

    def link(tile: pa.Table) -> pa.Table:
        ids = as_numpy(tile["id"])
        shingles = tile["shingles"].combine_chunks()
        codes = (
            shingles.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        sizes = np.diff(shingles.offsets).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        roots = np.arange(len(ids))
        marks = np.zeros(len(codes), np.int32)
        for row in range(1, len(ids)):
            own = codes[starts[row] : starts[row] + sizes[row]]
            marks[own] = 1
            common = np.add.reduceat(marks[codes[: starts[row]]], starts[:row])
            marks[own] = 0
            earlier = np.flatnonzero(
                _meets_jaccard_threshold(common, sizes[:row] + sizes[row], threshold)
            )
            union_components(roots, earlier, np.full(len(earlier), row))
        return pa.table({"id": ids, "root": ids[roots]}).filter(ids != ids[roots])

    members = (
        tiles.withColumn("block", explode("tile"))
        .join(blocks, "block")
        .join(sets, "id")
    )
    by_tile = members.select("tile", "id", "shingles").groupBy("tile")
    return by_tile.applyInArrow(link, "id bigint, root bigint")


def _meets_jaccard_threshold(common, summed_sizes, threshold: Fraction):
    """Whether intersection over union reaches the threshold, for columns and arrays alike."""
    return (
        common * threshold.denominator >= (summed_sizes - common) * threshold.numerator
    )
