"""Compare the generic operators with brute-force implementations on random data with a hot key."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest

from gridsheaf.operators import graphs, ordered, series
from gridsheaf.operators.groups import collect_in_order, with_group_totals
from gridsheaf.operators.periods import with_effective_period
from tests.support.compare import assert_rows_equal
from tests.support.files import make_dataframe
from tests.support.session import changed_settings

START = datetime(1969, 12, 28)
STEP = timedelta(minutes=30)


def generate_random_series():
    """Generate sorted (time, value) points per key, with gaps, nulls and pre-1970 timestamps."""
    rng = random.Random(3)
    sample_rates = {"hot": 0.95, "unbroken": 1, "sparse": 0.02, "half": 0.5}
    points_by_key = {
        key: [
            (START + i * STEP, rng.choice([None, -3.5, 0.0, 1.0, 40.25, 1e9]))
            for i in range(500)
            if rng.random() < sample_rate
        ]
        for key, sample_rate in sample_rates.items()
    }
    return points_by_key | {
        "single": [(START, None)],
        "pair": [(START, 1.0), (START + 99 * STEP, 2.0)],
    }


SERIES = generate_random_series()
DAY_EXPR = "floor(unix_seconds(t) / 86400)"


@pytest.fixture(scope="module")
def points(spark):
    rows = [(key, *point) for key, key_points in SERIES.items() for point in key_points]
    return make_dataframe(spark, rows, "k string, t timestamp, v double").repartition(5)


def map_series_points(compute_values):
    """Apply ``compute_values`` to each series and return one (key, time, *values) row per point."""
    return [
        (key, time, *values)
        for key, key_points in SERIES.items()
        for (time, _), values in zip(
            key_points, compute_values(key_points), strict=True
        )
    ]


def test_lag_and_lead_cross_bucket_boundaries(points):
    result_df = ordered.with_previous(points, ["k"], ["t"], DAY_EXPR, ["t"])
    result_df = ordered.with_next(result_df, ["k"], ["t"], DAY_EXPR, ["t"])

    def get_adjacent_times(key_points):
        times = [None, *(time for time, _ in key_points), None]
        return zip(times, times[2:])

    assert_rows_equal(
        result_df.selectExpr("k", "t", "previous.t p", "next.t n"),
        map_series_points(get_adjacent_times),
    )


@pytest.mark.parametrize("sampled_buckets", [False, True])
def test_running_totals_accumulate_across_buckets(points, sampled_buckets):
    bucket = "stretch" if sampled_buckets else DAY_EXPR
    if sampled_buckets:
        points = ordered.with_range_bucket(points, ["k"], ["t"], bucket).checkpoint()
    totals_df = ordered.with_running_total(
        points, ["k"], ["t"], bucket, total="coalesce(v, 0)"
    )
    expected = map_series_points(
        lambda key_points: zip(accumulate(v or 0.0 for _, v in key_points))
    )
    assert_rows_equal(totals_df.select("k", "t", "total"), expected)


def test_rank_handles_negative_and_sparse_positions(spark):
    positions = [
        -(2**63),
        -65,
        -64,
        *range(-3, 200),
        2**18 - 1,
        2**18,
        10**15,
        2**63 - 1,
    ]
    expected = [
        (k, position, rank)
        for k in (1, 2, 7)
        for rank, position in enumerate(positions[::k], 1)
    ]
    df = make_dataframe(
        spark, [row[:2] for row in reversed(expected)], "k int, at bigint"
    )
    assert_rows_equal(ordered.with_rank(df, ["k"], "at", "no"), expected)


def test_medians_are_exact(points):
    non_null_values = {
        key: [v for _, v in key_points if v is not None]
        for key, key_points in SERIES.items()
    }
    expected = [
        (key, statistics.median(values))
        for key, values in non_null_values.items()
        if values
    ]
    assert_rows_equal(
        ordered.exact_median(points, ["k"], "v", "floor(v / 10)"), expected
    )


def test_group_totals_are_added_to_every_row(points):
    totals_df = with_group_totals(
        points, ["k"], "t", n=("sum", "1"), first=("min", "t")
    )
    expected = map_series_points(
        lambda key_points: [(len(key_points), key_points[0][0])] * len(key_points)
    )
    assert_rows_equal(totals_df.drop("v"), expected)
    with pytest.raises(ValueError, match="cannot be merged with avg"):
        with_group_totals(points, ["k"], "t", mean=("avg", "v"))


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_collected_lists_preserve_order_across_arrow_batches(spark, points, batch_rows):
    expected = [
        (key, [value for _, value in key_points]) for key, key_points in SERIES.items()
    ]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_rows_equal(collect_in_order(points, ["k"], "t", "v"), expected)


@pytest.mark.parametrize("longest_step", [1, 60])
def test_runs_span_midnight_and_multiple_days(points, longest_step):
    expected = []
    for key, key_points in SERIES.items():
        runs = []
        for time, _ in key_points:
            if not runs or time - runs[-1][-1] > longest_step * STEP:
                runs.append([])
            runs[-1].append(time)
        expected += [(key, run[0], run[-1], len(run)) for run in runs]
    df = points.selectExpr("*", "1L AS n")
    same_run_condition = f"step <= {longest_step * 1800}"
    assert_rows_equal(
        series.find_runs(df, ["k"], "t", same_run_condition, n="sum"), expected
    )


def test_lagged_values_require_exact_timestamp_match(points):
    result_df = series.with_lagged_values(
        points, ["k"], "t", last=("v", 1800), old=("v", 99 * 1800)
    )

    def get_lagged_values(key_points):
        by_time = dict(key_points)
        return [
            (by_time.get(time - STEP), by_time.get(time - 99 * STEP))
            for time in by_time
        ]

    assert_rows_equal(result_df.drop("v"), map_series_points(get_lagged_values))


def test_trailing_totals_use_time_based_window(points):
    def compute_trailing_totals(key_points):
        for time, _ in key_points:
            window_values = [
                v
                for t, v in key_points
                if time - 70 * STEP < t <= time and v is not None
            ]
            yield len(window_values), sum(window_values) if window_values else None

    result_df = series.with_trailing_total(points, ["k"], "t", "v", 70 * 1800)
    assert_rows_equal(result_df.drop("v"), map_series_points(compute_trailing_totals))


@pytest.mark.parametrize("most_to_list", [3, 128])
def test_effective_period_is_latest_period_covering_event(spark, points, most_to_list):
    rng = random.Random(5)
    periods = [
        (
            key,
            START + start * STEP,
            None if length is None else START + (start + length) * STEP,
        )
        for key, n_periods in {"hot": 60, "half": 3, "sparse": 4, "unused": 9}.items()
        for start in rng.sample(range(-20, 520), n_periods)
        for length in [rng.choice([-2, 0, 1, 5, 40] * 4 + [None] * (start > 400))]
    ]
    result_df = with_effective_period(
        points,
        make_dataframe(spark, periods, "k string, s timestamp, e timestamp"),
        *"ktse",
        most_to_list,
    )

    def find_effective_period(key, time):
        covering_periods = [
            (s, e) for k, s, e in periods if k == key and s < time <= (e or time)
        ]
        return max(covering_periods, default=(None, None))

    expected = [
        (k, t, *find_effective_period(k, t))
        for k, key_points in SERIES.items()
        for t, _ in key_points
    ]
    assert_rows_equal(result_df.select(*"ktse"), expected)


@pytest.mark.parametrize("slab_rows", [2, 1000])
def test_connected_components_handles_chains_stars_and_isolated_nodes(spark, slab_rows):
    rng = random.Random(11)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 2999) for leaf in range(2000, 2300)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    component_by_node = defaultdict(set)
    for edge in edges:
        merged = component_by_node[edge[0]] | component_by_node[edge[1]] | set(edge)
        component_by_node.update(dict.fromkeys(merged, merged))
    edges_df = make_dataframe(spark, edges * 2, "a bigint, b bigint").repartition(3)
    expected = [(node, min(component)) for node, component in component_by_node.items()]
    assert_rows_equal(graphs.connected_components(edges_df, slab_rows), expected)


@pytest.mark.parametrize("slab_rows", [2, 1000])
def test_find_roots_handles_long_chains_and_invalid_parents(spark, slab_rows):
    parents = {node * 9000: (node - 1) * 9000 for node in range(-5, 300)}
    parents |= {1: None, 2: 2, 3: 4, 4: 3} | dict.fromkeys(range(10, 200), 4)
    expected = {}
    for node, parent in sorted(parents.items()):
        root, depth = expected.get(parent, (node, -1))
        expected[node] = root, depth + 1
    df = make_dataframe(spark, list(parents.items()), "node bigint, parent bigint")
    assert_rows_equal(
        graphs.find_roots(df, slab_rows),
        [(n, *root_and_depth) for n, root_and_depth in expected.items()],
    )
