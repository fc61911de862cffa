"""Compare the generic operators with brute-force reference implementations."""

from itertools import groupby
from random import Random

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct, expr

from ledgerwake.operators import checks, ordered
from ledgerwake.operators.components import connected_components
from ledgerwake.operators.frames import create_literal_df
from ledgerwake.operators.joins import as_of_join
from ledgerwake.operators.latest import earliest_per_key, latest_per_key
from tests.made_up import at

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
keys = st.sampled_from([1, 1, 2, None])


@few_examples
@example([])
@given(
    st.lists(
        st.tuples(keys, st.integers(0, 11), st.sampled_from([None, 1, 2])), min_size=30
    )
)
def test_prefix_scan_matches_sequential_scan_per_key(spark, triples):
    records = [
        {"id": n, "key": k, "t": t, "v": v} for n, (k, t, v) in enumerate(triples)
    ]
    df = create_literal_df(spark, records, "id int, key int, t int, v int")
    measures = {
        "number": ordered.row_number(),
        "total": ordered.running_sum("t"),
        "before": ordered.previous_non_null("v"),
        "after": ordered.next_value("id"),
        "run": ordered.run_number("v"),
    }
    sliced_df = df.withColumn("slice", expr("if(key = 2, null, t div 3)"))
    result_df = ordered.prefix_scan(
        sliced_df, ["key"], ["t", "id"], "slice", **measures
    )

    def compute_expected(record: dict) -> tuple:
        same_key = [other for other in records if other["key"] == record["key"]]
        partition = sorted(same_key, key=lambda other: (other["t"], other["id"]))
        index = partition.index(record)
        prefix = partition[: index + 1]
        return (
            record["id"],
            index + 1,
            sum(other["t"] for other in prefix),
            next(
                (other["v"] for other in reversed(partition[:index]) if other["v"]),
                None,
            ),
            next((other["id"] for other in partition[index + 1 :]), None),
            sum(
                value is not None
                for value, _ in groupby(other["v"] for other in prefix)
            ),
        )

    assert sorted(result_df.select("id", *measures).collect()) == [
        compute_expected(r) for r in records
    ]


@few_examples
@given(
    st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 12))), min_size=20),
    st.lists(st.tuples(keys, st.integers(0, 12)), min_size=8),
)
def test_as_of_join_finds_latest_state_at_or_before_each_row(spark, lookups, changes):
    lookup_records = [
        {"id": n, "owner": key, "ts": None if t is None else at(t).isoformat()}
        for n, (key, t) in enumerate(lookups)
    ]
    states = [
        {"key": key, "since_ms": t, "position": n, "state": n}
        for n, (key, t) in enumerate(changes)
    ]
    joined_df = as_of_join(
        create_literal_df(spark, lookup_records, "id int, owner int, ts timestamp_ntz"),
        create_literal_df(
            spark, states, "key int, since_ms bigint, position int, state int"
        ),
        key="owner",
        at="ts",
        name="found",
    )

    def find_state_as_of(key: int | None, t: int | None) -> int | None:
        if key is None or t is None:
            return None
        candidates = [
            (since, n)
            for n, (k, since) in enumerate(changes)
            if k == key and since <= t
        ]
        return max(candidates)[1] if candidates else None

    expected = [(n, find_state_as_of(key, t)) for n, (key, t) in enumerate(lookups)]
    assert sorted(joined_df.select("id", "found").collect()) == expected


@pytest.mark.parametrize("cuts", [[], [5], [9, 2, 2, 7], list(range(0, 20, 2))])
def test_slice_id_counts_sampled_boundaries_at_or_before_row(spark, cuts):
    sample_df = create_literal_df(
        spark, [{"id": boundary} for boundary in cuts], "id bigint"
    )
    sliced_df = spark.range(-1, 21).select(
        "id", ordered.assign_slice(sample_df, ["id"])
    )
    assert sliced_df.collect() == [
        (n, sum(boundary <= n for boundary in cuts)) for n in range(-1, 21)
    ]


def test_only_hot_keys_in_sample_are_sliced(spark):
    df = spark.range(90_000).selectExpr(
        "id", "case id % 3 when 0 then -1 when 1 then id end key"
    )
    slice_id = ordered.assign_slice(ordered.sample_rows(df), ["id"], ["key"])
    counts_df = (
        df.groupBy("key")
        .agg(count_distinct(slice_id).alias("slices"))
        .filter("slices > 0")
    )
    slice_counts = dict(counts_df.collect())
    assert set(slice_counts) == {-1, None}
    assert min(slice_counts.values()) > 40


def test_deduplication_preserves_whole_rows_and_null_keys(spark):
    df = spark.sql(
        """select * from values (1, 1, 'old'), (1, 2, null), (1, 2, null), (null, 5, 'x'),
           (null, 6, 'y') as rows(key, position, value)"""
    )
    assert set(latest_per_key(df, ["key"]).collect()) == {(1, 2, None), (None, 6, "y")}
    assert set(earliest_per_key(df, ["key"]).collect()) == {
        (1, 1, "old"),
        (None, 5, "x"),
    }


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    rng = Random(3)
    chain = rng.sample(range(1000, 2000), 400)
    edges = list(zip(chain, chain[1:])) + [(5000, leaf) for leaf in range(3000, 3200)]
    edges += [(rng.randint(-100, 100), rng.randint(-100, 100)) for _ in range(90)]
    edges += [(7000, 7000), *edges[:20]]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )

    edges_df = create_literal_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    assert sorted(connected_components(edges_df).collect()) == expected


def test_key_checks_count_duplicates_nulls_and_orphans(spark):
    def make_id_df(*values: int | None):
        return create_literal_df(spark, [{"id": value} for value in values], "id int")

    models = {
        "parent": make_id_df(1, 2, 2, 2, None, None),
        "child": make_id_df(1, 3, 3, None),
        "empty": make_id_df(),
    }
    constraints = [
        checks.KeyConstraint("parent", "id"),
        checks.KeyConstraint("empty", "id"),
        checks.KeyConstraint("child", "id", parent="parent"),
    ]
    assert sorted(
        checks.run_key_checks(models, constraints).drop("column_name").collect()
    ) == [
        ("child", "relationships", 2, False),
        ("empty", "not_null", 0, True),
        ("empty", "unique", 0, True),
        ("parent", "not_null", 2, False),
        ("parent", "unique", 1, False),
    ]
