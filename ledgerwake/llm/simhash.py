"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Two 64-bit fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` of their eight
bytes. The index holds a posting list for each (position, byte). Pairs that share at least that many
posting lists become candidates and are verified by Hamming distance.

A single index over the corpus would put 1/256 of all fingerprints on each posting list. It is
therefore sharded by the values at a few byte positions, using several masks chosen so that any pair
with ``8 - d`` matching bytes shares a shard. Shards are searched in tiles of bounded size, and each
tile returns a spanning forest instead of all matching pairs.

A large group of near duplicates skews its shards. These shards are first salted into buckets and
searched per bucket, which takes linear work and connects nearly all of the group. Connected members
need no further comparison with each other, so only fingerprints outside the largest component are
compared with the rest of their shard. The resulting components are still exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerwake.llm.corpus import DOCUMENT_KEY, identity
from ledgerwake.llm.workers import make_row_udf, prepare_workers
from ledgerwake.operators.components import connected_components
from ledgerwake.operators.joins import lookup_join
from ledgerwake.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 1024

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_SHARD_KEY = ("mask", "shard")
# A task indexes tiles in batches sized to hold about this many pairs in the worst case.
_PAIR_BATCH_SIZE = 250_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, ignoring other columns.

    Fingerprints are connected if at most ``max_distance`` bits differ, and a component's id is its
    minimum ``doc_id``. Long texts are never truncated. Text that is null or has no words gets
    fingerprint 0 and is matched like any other. Duplicate rows are preserved. Rows with null ids
    contribute edges but no component id, so a component with only null ids has a null id.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    component_ids = grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(grouped, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the earliest row of each ``near_duplicate_groups`` group, with all its columns.

    Exactly one row per group is kept, even with duplicate rows or ids. Null ids sort last.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    earliest = grouped.groupBy("component").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("identity")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(col("doc.doc_id").desc())
    )
    numbered = docs.select(struct("*").alias("doc"), *identity()).withColumn(
        "copy", row_number
    )
    deduped = numbered.filter("copy = 1").join(
        earliest.select("identity.*"), list(DOCUMENT_KEY), "left_semi"
    )
    return deduped.select("doc.*")


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than a
    shingle is treated as a single shingle.
    """
    words = (text or b"").lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_bytes: int = 2,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges that connect near-duplicate distinct values of ``fingerprint``.

    The edges yield the same components as all pairs within ``max_distance`` would.
    ``shard_bytes`` and ``tile_size`` only affect how the work is partitioned, not the components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BYTES - 1}")
    prepare_workers(fingerprints.sparkSession)
    min_matching_bytes = _FINGERPRINT_BYTES - max_distance
    # A pair needs a matching byte outside the shard mask, or it would share no posting list.
    masks = _shard_masks(min_matching_bytes, min(shard_bytes, min_matching_bytes - 1))
    sharded = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn(
            "mask", explode(array(*(lit(mask).cast("bigint") for mask in masks)))
        )
        .withColumn("shard", expr("fingerprint & mask"))
    )
    skewed_sizes = sharded.groupBy(*_SHARD_KEY).count().filter(col("count") > tile_size)
    skewed_shards = materialize(skewed_sizes, "crowded-shards")
    unskewed = lookup_join(sharded, skewed_shards, _SHARD_KEY, "left_anti").withColumn(
        "tile", lit(0)
    )
    skewed = materialize(
        lookup_join(sharded, skewed_shards, _SHARD_KEY, "inner"), "crowds"
    )
    return _links_in_tiles(unskewed, max_distance).union(
        _find_skewed_shard_edges(skewed, max_distance, tile_size)
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``component`` (its group's min fingerprint)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint_udf = make_row_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprint_col = fingerprint_udf(col("text").cast("binary")).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", *identity(), fingerprint_col), "fingerprints"
    )
    # Use a longer shard key once the average shard would no longer fit in a tile.
    num_tiles = fingerprints.count() // TILE_SIZE
    edges = find_fingerprint_edges(
        fingerprints, max_distance, max(2, -(-num_tiles.bit_length() // 8))
    )
    return _with_component(fingerprints, connected_components(edges))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows, components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _shard_masks(min_matching_bytes: int, width: int) -> list[int]:
    """Choose ``width``-byte masks so that any ``min_matching_bytes`` positions contain one."""
    uncovered = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_matching_bytes)
    ]
    candidates = [
        set(candidate) for candidate in combinations(range(_FINGERPRINT_BYTES), width)
    ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(
                candidate <= positions for positions in uncovered
            ),
        )
        uncovered = [positions for positions in uncovered if not best <= positions]
        mask = bytes(255 * (position in best) for position in range(_FINGERPRINT_BYTES))
        masks.append(int.from_bytes(mask, "little", signed=True))
    return masks


def _find_skewed_shard_edges(
    skewed: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Find the edges in shards whose member ``count`` exceeds the tile size."""
    salted = skewed.withColumn("tile", _lot(ceil(col("count") / tile_size)))
    partial_components = connected_components(_links_in_tiles(salted, max_distance))
    members = materialize(
        _with_component(skewed.drop("count"), partial_components), "crowds"
    )
    return _links_in_tiles(
        _assign_tiles_skipping_core_pairs(members, tile_size), max_distance
    ).union(partial_components)


def _assign_tiles_skipping_core_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Assign tiles so that every pair in a shard shares one, unless both members are in the core.

    The core is the shard's largest ``component`` so far. Core and non-core members are hashed into
    separate buckets of half a tile, with non-core buckets numbered first. Each non-core bucket
    forms a tile with every other bucket.
    """
    component_sizes = members.groupBy(*_SHARD_KEY, "component").count()
    shard_stats = component_sizes.groupBy(*_SHARD_KEY).agg(
        F.max(struct("count", "component")).alias("core"), F.sum("count").alias("size")
    )
    layout = shard_stats.filter("size > core.count").selectExpr(
        *_SHARD_KEY,
        "core.component as core",
        f"ceil(2 * core.count / {tile_size}) as core_lots",
        f"ceil(2 * (size - core.count) / {tile_size}) as stray_lots",
    )
    in_core, core_buckets, non_core_buckets = map(
        expr, ("component = core", "core_lots", "stray_lots")
    )
    bucket = when(in_core, non_core_buckets + _lot(core_buckets)).otherwise(
        _lot(non_core_buckets)
    )
    paired_buckets = sequence(
        lit(0), non_core_buckets - 1 + when(in_core, 0).otherwise(core_buckets)
    )
    return (
        lookup_join(members, layout, _SHARD_KEY, "inner")
        .withColumn("lot", bucket)
        .withColumn("partner", explode(array_remove(paired_buckets, col("lot"))))
        .withColumn("tile", sort_array(array("lot", "partner")))
    )


def _lot(num_buckets: Column) -> Column:
    """Return a hash bucket that varies by mask, so that one mask's buckets connect another's."""
    return pmod(xxhash64("mask", "fingerprint"), num_buckets)


def _links_in_tiles(tiled: DataFrame, max_distance: int) -> DataFrame:
    tiles = tiled.groupBy(*_SHARD_KEY, "tile").agg(
        collect_list("fingerprint").alias("members")
    )
    candidate_tiles = tiles.filter("size(members) > 1").select("mask", "members")
    search = partial(_search_tiles, max_distance=max_distance)
    return candidate_tiles.mapInArrow(search, "one bigint, other bigint")


def _search_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        _, starts = np.unique(
            np.cumsum(sizes**2 // 2) // _PAIR_BATCH_SIZE, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            members = batch["members"][start:end].flatten().to_numpy()
            tile_ids = np.repeat(np.arange(start, end), sizes[start:end])
            left, right, matching_bytes = _count_matching_bytes(
                members, tile_ids, batch["mask"].to_numpy()[tile_ids]
            )
            is_candidate = matching_bytes >= _FINGERPRINT_BYTES - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count((members[left] ^ members[right]).view("u8"))
                <= max_distance
            )
            roots = members[
                _find_component_roots(len(members), left[is_match], right[is_match])
            ]
            is_non_root = roots != members
            yield pa.record_batch(
                {"one": members[is_non_root], "other": roots[is_non_root]}
            )


def _count_matching_bytes(
    members: np.ndarray, tile_ids: np.ndarray, masks: np.ndarray
) -> tuple:
    """Return the index pairs that share a posting list in a tile, and their matching byte counts.

    Masked bytes are identical within a tile, so they are counted without being indexed.
    """
    member_idx, byte_idx = np.nonzero(
        masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    )
    byte_values = members.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        member_idx, byte_idx
    ]
    posting_keys = (
        tile_ids[member_idx] * _FINGERPRINT_BYTES + byte_idx
    ) * 256 + byte_values
    order = np.argsort(posting_keys, kind="stable")
    posting_keys = posting_keys[order]
    member_idx = member_idx[order]

    entries = np.arange(len(posting_keys))
    pairs_per_entry = (
        np.searchsorted(posting_keys, posting_keys, side="right") - entries - 1
    )
    first = np.repeat(entries, pairs_per_entry)
    second = (
        first
        + 1
        + np.arange(len(first))
        - (np.cumsum(pairs_per_entry) - pairs_per_entry)[first]
    )
    pairs, counts = np.unique(
        member_idx[first] * len(members) + member_idx[second], return_counts=True
    )
    left, right = np.divmod(pairs, len(members))
    return left, right, counts + np.bitwise_count(masks.view("u8"))[left] // 8


def _find_component_roots(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Map each index below ``size`` to the minimum index in its connected component."""
    roots = np.arange(size)
    while (unmerged := roots[one] != roots[other]).any():
        one = roots[one[unmerged]]
        other = roots[other[unmerged]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
