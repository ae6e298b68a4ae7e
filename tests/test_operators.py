"""Test the distributed operators against brute-force results on small and large data paths."""

import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id

from milekeeper.operators import ranks
from milekeeper.operators.changes import checksum, upsert
from milekeeper.operators.duplicates import flag_duplicates, keep_first
from milekeeper.operators.fill import forward_fill
from milekeeper.operators.graph import connected_components, resolve_chains
from milekeeper.operators.imputation import impute_by_medians
from milekeeper.operators.joins import skew_join
from milekeeper.operators.labels import merge_spellings
from tests.support import collect_sorted_rows


@pytest.fixture(params=[1_000_000, 7], ids=["one band", "many bands"])
def bands(request, monkeypatch):
    monkeypatch.setattr(ranks, "VALUES_PER_TASK", request.param)
    monkeypatch.setattr(ranks, "_MIN_BANDS", 2)


def test_forward_fill_handles_large_position_gaps(spark):
    positions = [-(2**63), -1, 0, 65_535, 65_536, 2**20, 2**40, 2**41, 2**62, 2**63 - 1]
    values = [None, "a", None, None, None, "b", None, None, None, "c"]
    df = spark.createDataFrame(
        list(zip(positions, values)), "at bigint, v string"
    ).repartition(4)
    assert [v for _, v in collect_sorted_rows(forward_fill(df, "v", "at"))] == [
        None,
        *"aaaabbbbc",
    ]


def test_values_at_ranks(spark, bands):
    rng = random.Random(2)
    groups = {
        "hot": [5] * 90 + [rng.randrange(-50, 50) for _ in range(180)],
        "one": [3],
    }
    groups["huge"] = [2**62 + rng.randrange(40) for _ in range(31)]
    df = spark.createDataFrame(
        [(g, v) for g in groups for v in groups[g]], "g string, v bigint"
    )
    histogram_df, boundaries = ranks.histogram(df, ["g"], "v")
    rank_exprs = {"least": "1", "third": "(n + 2) div 3", "most": "n"}
    assert collect_sorted_rows(
        ranks.values_at_ranks(histogram_df, "g", "v", rank_exprs, boundaries)
    ) == [
        (g, len(v), min(v), sorted(v)[(len(v) + 2) // 3 - 1], max(v))
        for g, v in sorted(groups.items())
    ]


def test_each_median_tier_includes_previously_imputed_values(spark, bands):
    rng = random.Random(3)
    rows = [
        [i, rng.choice([*"abc", None]), rng.choice([*"xy", None])] for i in range(150)
    ]
    for row in rows:
        non_null = row[1] != "c" and rng.random() < 0.6
        row.append(Decimal(rng.randrange(10**20)).scaleb(-10) if non_null else None)

    values = [row[3] for row in rows]
    for labels in (
        [row[1] for row in rows],
        [row[2] for row in rows],
        ["all"] * len(rows),
    ):
        medians = {
            label: statistics.median(non_null)
            for label in set(labels) - {None}
            if (
                non_null := [
                    v
                    for v, group in zip(values, labels)
                    if group == label and v is not None
                ]
            )
        }
        values = [
            medians.get(group) if v is None else v for v, group in zip(values, labels)
        ]

    df = spark.createDataFrame(
        rows, "id int, first string, second string, v decimal(28,10)"
    )
    imputed_df = impute_by_medians(df, "v", ["first", "second"])
    assert collect_sorted_rows(imputed_df, "id", "v") == list(enumerate(values))


def test_all_null_column_is_not_imputed(spark):
    df = spark.createDataFrame([("a", None)], "g string, v decimal(28,10)")
    assert collect_sorted_rows(impute_by_medians(df, "v", ["g"])) == [
        ("a", None, "none")
    ]


def test_positions_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(1000).selectExpr("id", "if(id % 3 = 0, 7, id % 50) AS tied")
    ranked_df, row_count = ranks.with_position(df, desc("tied"), "id")
    sorted_ids = sorted(range(1000), key=lambda i: (-(7 if i % 3 == 0 else i % 50), i))
    assert (collect_sorted_rows(ranked_df, "position", "id"), row_count) == (
        list(enumerate(sorted_ids, 1)),
        1000,
    )


def test_keep_first_uses_order_column_not_input_order(spark):
    rows = [(9, "a", "late"), (2, "a", None), (5, None, "x"), (7, None, "y")]
    df = spark.createDataFrame(rows, "at int, k string, v string")
    assert collect_sorted_rows(keep_first(df, ["k"], "at")) == [
        (2, "a", None),
        (5, None, "x"),
    ]


def test_flags_duplicates_among_eligible_rows_ignoring_case_and_accents(unbroadcast):
    rows = [
        (1, "café", False),
        (2, "CAFE", True),
        (3, "cafe\u0301", True),
        (4, "ca fe", True),
    ]
    df = unbroadcast.createDataFrame(rows, "at int, k string, ok boolean")
    flagged_df = flag_duplicates(df, ["k"], "at", among=col("ok"), labels=["k"])
    assert collect_sorted_rows(flagged_df.filter("is_repeat"), "at") == [(3,)]


def test_spelling_variants_merge_under_minimum_label(spark):
    totals = [("Québec", 1), ("quebec", 2), ("QUEBEC", 4), ("Quebec ", 8)]
    merged_df = merge_spellings(spark.createDataFrame(totals, "p string, n int"), ["p"])
    assert collect_sorted_rows(merged_df) == [("QUEBEC", 7), ("Quebec ", 8)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unbroadcast, how):
    skewed_df = unbroadcast.range(3000).selectExpr(
        "id", "elt(int(id % 4) + 1, 7, 8, NULL, id) + 0 AS k"
    )
    lookup_df = unbroadcast.range(1, 2000, 2).selectExpr("id AS k", "-id AS v")
    assert collect_sorted_rows(
        skew_join(skewed_df, lookup_df, "k", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "k", how))


def test_salted_join_spreads_hot_key_across_partitions(unbroadcast):
    session = unbroadcast.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(24_000).selectExpr("id", "if(id % 2 = 0, 7, id) AS k")
    joined_df = skew_join(skewed_df, session.range(24_000).selectExpr("id AS k"), "k")
    partition_sizes = Counter(
        partition for (partition,) in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1.2 * 24_000 / 8


def test_upsert_replaces_entire_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "c"), (5, "e")], "k int, v string"
    )
    source_df = spark.createDataFrame(
        [(2, None), (3, None), (4, "d"), (5, "E")], "k int, v string"
    )
    assert collect_sorted_rows(upsert(target_df, source_df, ["k"])) == [
        (1, "a", "kept"),
        (2, None, "unchanged"),
        (3, None, "updated"),
        (4, "d", "inserted"),
        (5, "E", "updated"),
    ]


def test_checksum_ignores_row_order_but_detects_content_changes(spark):
    def checksum_rows(*rows):
        return checksum(spark.createDataFrame(rows, "a int, b int"))

    assert checksum_rows((1, None), (2, 3)) == checksum_rows((2, 3), (1, None))
    assert (
        len(
            {
                checksum_rows((1, None)),
                checksum_rows((None, 1)),
                checksum_rows((1, None), (1, None)),
                checksum_rows(),
            }
        )
        == 4
    )


@pytest.mark.parametrize("length", [1, 3, 4, 15, 16, 300])
def test_resolves_chains_of_any_length_and_flags_cycles(spark, length):
    chain = random.Random(length).sample(range(10_000), length + 1)
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-4, -1)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *cycle], "source long, target long"
    )
    expected = [
        (node, chain[-1], length - i, False) for i, node in enumerate(chain[:-1])
    ]
    expected += [(node, None, None, True) for node, _ in cycle]
    assert collect_sorted_rows(resolve_chains(edges_df)) == sorted(expected)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    path = rng.sample(range(1000, 9000), 400)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [*zip(path, path[1:]), *[(leaf, -1) for leaf in range(-300, -1)]]

    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)

    edges_df = spark.createDataFrame(
        [*edges, (None, 5), (999, 999)], "source long, target long"
    )
    actual = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(component_by_node.values()))
    )
