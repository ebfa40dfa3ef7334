"""Test the generic operators against brute-force results, using data that spans block and tile boundaries."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillhouse.functions.measures import pro_rata
from tillhouse.operators import ordered
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import frequent_pairs


@pytest.fixture
def rng():
    return random.Random(7)


def test_running_totals_match_window_function(spark, rng):
    values = [
        (
            rng.choice("aab"),
            rng.choice([-1e9, -1.0, 0.0, 1e-9, rng.uniform(1, 1.02)]),
            n,
        )
        for n in range(300)
    ]
    df = spark.createDataFrame(values, "key string, x double, n long")
    window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            "running_n": F.sum("n").over(window.orderBy("x")),
            "total_n": F.sum("n").over(window),
        }
    )
    assert_same_rows(
        ordered.running_totals(
            df, ["key"], ordered.magnitude_block("x"), ["x"], {"n": "n"}
        ),
        expected_df,
    )


def test_forward_fill_propagates_across_all_null_blocks(spark, rng):
    values = [
        (rng.choice("ab"), n * 9_000, n if rng.random() < 0.1 else None)
        for n in range(-20, 300)
    ]
    df = spark.createDataFrame(values, "key string, place long, value int")
    expected_df = df.withColumn(
        "value",
        F.last("value", ignorenulls=True).over(
            Window.partitionBy("key").orderBy("place")
        ),
    )
    assert_same_rows(ordered.forward_fill(df, ["key"], "place", "value"), expected_df)


def test_consecutive_values_are_paired_for_any_gap_size(spark, rng):
    values = [
        rng.choice([-1, 1]) * rng.getrandbits(rng.choice([3, 23, 45, 63]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [("many", value) for value in values] + [("one", 5)] * 2, "key string, x long"
    )
    expected = [("many", *pair) for pair in pairwise(sorted(set(values)))]
    assert (
        sorted(ordered.consecutive_value_pairs(df, ["key"], "x").collect()) == expected
    )


def test_percentiles_match_numpy(spark, rng):
    groups = {
        "spread": [round(rng.gauss(0, 30), 0) for _ in range(400)],
        "pair": [1.0, 2.0],
        "single": [3.0],
    }
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    quantiles = {"lowest": 0.0, "median": 0.5, "p99": 0.99, "highest": 1.0}
    actual = ordered.exact_percentiles(
        df.groupBy("key", "x").count(), ["key"], "x", quantiles
    ).collect()
    assert len(actual) == len(groups)
    for key, *percentiles in actual:
        assert percentiles == pytest.approx(
            np.quantile(groups[key], list(quantiles.values()))
        )


def test_connected_components_handles_long_chains_and_hubs(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(200, 500)),
        (900, 900),
        (700, 701),
        (701, 700),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a int, b int"), "a", "b"
        ).collect()
    )
    assert actual == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys(range(201, 501), 200),
        701: 700,
    }


@pytest.mark.parametrize(("large_baskets", "min_count"), [(6, 5), (70, 20), (2, 1)])
def test_pair_counts_are_exact_for_any_number_of_large_baskets(
    spark, rng, large_baskets, min_count
):
    baskets = [
        rng.sample(range(700), rng.randint(270, 330)) for _ in range(large_baskets)
    ]
    baskets += [rng.sample(range(15), rng.randint(1, 4)) for _ in range(200)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = spark.createDataFrame(rows, "basket int, item int")
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_count
    ]
    assert expected and sorted(
        frequent_pairs(basket_items_df, min_count).collect()
    ) == sorted(expected)


def test_pro_rata_rounds_only_once(spark):
    cases = {
        ("0.0001", "1", "2"): "0.0001",
        ("0.0001", "-1", "2"): "-0.0001",
        ("0.0001", "1", "2.0001"): "0",
        ("999999999999999.9999", "2000000000", "3000000000"): "666666666666666.6666",
    }
    df = spark.createDataFrame(
        [tuple(map(Decimal, case)) for case in cases],
        "a decimal(24,4), b decimal(24,4), c decimal(24,4)",
    )
    assert [row[0] for row in df.select(pro_rata("a", "b", "c")).collect()] == list(
        map(Decimal, cases.values())
    )
