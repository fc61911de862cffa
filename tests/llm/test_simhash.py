import random
import re
from itertools import combinations

import pytest
import xxhash

from ledgerwake.llm import queries, simhash
from ledgerwake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_edges,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, make_text_df


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxhash.xxh64(' '.join(s).encode(), 42).intdigest():064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def test_fingerprint_is_bitwise_majority_of_shingle_hashes():
    for text in [*EDGE_CASE_TEXTS, "a b c d e", "a a a a a a b", make_prose(1, 3000)]:
        assert fingerprint(text and text.encode()) % 2**64 == reference_fingerprint(
            text
        )


def test_groups_match_all_pairs_reference(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = reference_components(fingerprints, edges)

    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "shard_bytes", "tile_size"),
    [
        (4, 2, 1024),
        (4, 2, 16),
        (4, 3, 16),
        (4, 4, 64),
        (2, 2, 32),
        (7, 2, 64),
        (0, 2, 64),
    ],
)
def test_components_match_reference_across_shard_and_tile_sizes(
    spark, distance, shard_bytes, tile_size
):
    rng, values = random.Random(distance), set()
    for cluster_size in [300, *[2] * 200]:
        centre = rng.getrandbits(64)
        values.add(centre)
        for _ in range(cluster_size - 1):
            # Flip each bit in a different byte to minimise the number of bytes a pair shares.
            flipped_bytes = rng.sample(
                range(8), rng.choice([2, distance, distance + 1])
            )
            values.add(
                centre ^ sum(1 << 8 * byte + rng.randrange(8) for byte in flipped_bytes)
            )
    signed = [value - 2**63 for value in values]
    pairs = combinations(signed, 2)
    expected_edges = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]

    df = spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    edges = find_fingerprint_edges(df, distance, shard_bytes, tile_size).collect()

    assert reference_components(signed, edges) == reference_components(
        signed, expected_edges
    )


def test_dense_cluster_produces_linear_edge_count(spark):
    values = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges = find_fingerprint_edges(
        spark.createDataFrame(values, "fingerprint bigint"), 4
    )
    assert len(values) <= edges.count() < 20 * len(values)


def test_dense_cluster_takes_linear_work_and_links_nearby_outliers(spark, monkeypatch):
    member_counts = []
    original_links_in_tiles = simhash._links_in_tiles

    def spy_links_in_tiles(members, max_distance):
        member_counts.append(members.count())
        return original_links_in_tiles(members, max_distance)

    monkeypatch.setattr(simhash, "_links_in_tiles", spy_links_in_tiles)
    dense_cluster = range(2**13)
    # `near` has one neighbour in the cluster, `chained` links only to `near`, `isolated` to nothing.
    near = 0x0F << 13
    chained = 0xFF << 13
    isolated = 0x3F << 21
    values = [*dense_cluster, near, chained, isolated]
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")

    groups = reference_components(
        values, find_fingerprint_edges(df, 4, tile_size=128).collect()
    )

    assert groups == {**dict.fromkeys(values, 0), isolated: isolated}
    assert sum(member_counts) < 20 * len(values)


def test_deduplication_keeps_only_earliest_row_per_group(spark):
    text = make_prose(1, 2000)
    other_text = make_prose(2, 60)
    rows = [
        (7, text),
        (3, text + " more"),
        (None, text.upper()),
        (5, other_text),
        (5, other_text),
    ]
    rows += [(9, None), (8, " "), (None, "alone")]

    deduplicated = drop_near_duplicates(make_text_df(spark, rows)).collect()

    assert len(deduplicated) == 4
    assert set(deduplicated) == {
        (3, text + " more"),
        (5, other_text),
        (8, " "),
        (None, "alone"),
    }
