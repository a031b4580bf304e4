from random import Random
from statistics import median

from quarterwatt.operators.components import connected_components
from quarterwatt.operators.median import exact_median
from tests.builders import make_df
from tests.comparison import collect_sorted_rows


def test_medians_are_exact_for_odd_even_and_skewed_groups(spark, hot_keys):
    rng = Random(0)
    groups = {
        key: [float(rng.randrange(4)) for _ in range(key)] for key in range(1, 12)
    }
    groups[99] = [rng.random() for _ in range(300)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        make_df(spark, "key long, value double", rows), ["key"], "value"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, len(values), median(values)) for key, values in groups.items()
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(0).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = (
        {2: 1, 3: 1}
        | dict.fromkeys(range(101, 300), 100)
        | dict.fromkeys([*range(501, 600), 999], 500)
    )
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a long, b long", edges), "a", "b")
    ) == sorted(expected.items())


def test_connected_components_converges_on_long_chain(spark):
    components_df = connected_components(
        spark.range(2**14).selectExpr("id AS a", "id + 1 AS b"), "a", "b"
    )
    assert collect_sorted_rows(components_df.groupBy("component").count()) == [
        (0, 2**14)
    ]
