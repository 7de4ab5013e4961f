"""Tests comparing the skew-resistant primitives with brute-force references on random data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from schoolsignal.distributed import percentiles
from schoolsignal.distributed.ranking import top_values, with_row_number
from schoolsignal.distributed.timelines import (
    join_nearest,
    join_within,
    merge_intervals,
    find_state_runs,
    with_time_bucket,
)
from tests.helpers import create_df, collect_sorted_values, collect_records, utc, values

HALF_HOUR = timedelta(minutes=30)


@pytest.fixture
def draw():
    return random.Random(11)


def generate_timestamps(rng, count, num_steps):
    """Generate timestamps around the Unix epoch on a five-minute grid, so ties and exact gaps occur."""
    start = utc("1969-12-31 20:00")
    return [
        start + timedelta(minutes=5 * rng.randrange(num_steps)) for _ in range(count)
    ]


@pytest.mark.parametrize("small_group_rows", [0, 100, 10**6])
def test_percentiles_are_exact_for_groups_of_any_size(
    spark, draw, monkeypatch, small_group_rows
):
    monkeypatch.setattr(percentiles, "SMALL_GROUP_ROWS", small_group_rows)
    groups = {
        "spread": [draw.gauss(0, 1e6) for _ in range(500)],
        "crowded": [7 + draw.random() / 1e6 for _ in range(301)],
        "repeated": [float(draw.randrange(-1, 3)) for _ in range(200)],
        "single": [3.5],
        None: [1.0, 1e9],
    }
    rows = [
        (key, value, None) for key, group in groups.items() for value in [*group, None]
    ]
    percentiles_df = percentiles.exact_percentiles(
        create_df(
            spark,
            "k string, v double, w double",
            [*rows, ("empty",), ("single", None, 2.0)],
        ),
        ["k"],
        low=("v", 0.0),
        median=("v", 0.5),
        high=("v", 0.95),
        other=("w", 1.0),
    )
    actual_by_key = {
        row.pop("k"): list(row.values()) for row in collect_records(percentiles_df)
    }
    assert actual_by_key.keys() == groups.keys()
    for key, group in groups.items():
        assert actual_by_key[key][:3] == pytest.approx(
            np.percentile(group, [0, 50, 95]), rel=1e-12
        )
        assert actual_by_key[key][3] == (2.0 if key == "single" else None)


def test_row_numbers_match_window_function(spark, draw):
    rows = [
        (draw.choice(["a", None]), draw.choice([1, 2, 3, None]), n) for n in range(300)
    ]
    scores_df = create_df(spark, "k string, score int, id int", rows)
    numbered_df = with_row_number(
        scores_df, "place", ["k"], section="score", order=[desc("id")]
    )
    window_expr = "row_number() OVER (PARTITION BY k ORDER BY score, id DESC)"
    assert values(numbered_df, "id", "place") == values(scores_df, "id", window_expr)


def test_top_values_break_ties_by_value(spark, draw):
    samples = [draw.choice([*"abcdefgh", "", None]) for _ in range(60)]
    counts = Counter(value for value in samples if value is not None)
    df = create_df(spark, "k int, v string", [(None, value) for value in samples])
    top_df = top_values(df, ["k"], {"letter": "v"}, 5)
    expected = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:5]
    assert (
        collect_sorted_values(top_df, "value_rank", "attribute_value", "occurrences")
        == expected
    )


@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=10)])
@pytest.mark.parametrize("slice_minutes", [7, 60, 100_000])
def test_state_runs_are_independent_of_time_bucket_size(
    spark, draw, max_gap, slice_minutes
):
    timestamps = generate_timestamps(draw, 400, 300)
    events = [
        (draw.choice("kkl"), ts, n, draw.choice("xxxxy"))
        for n, ts in enumerate(timestamps)
    ]
    expected_runs = defaultdict(list)
    for key, ts, _, state in sorted(events):
        last_run = expected_runs[key][-1] if expected_runs[key] else None
        if (
            last_run
            and last_run["s"] == state
            and (max_gap is None or ts - last_run["last_at"] <= max_gap)
        ):
            last_run.update(last_at=ts, events=last_run["events"] + 1)
            continue
        if last_run:
            last_run["next_at"] = ts
        run = {"k": key, "s": state, "first_at": ts, "last_at": ts, "events": 1}
        expected_runs[key].append(
            run | {"previous_state": last_run and last_run["s"], "next_at": None}
        )

    events_df = create_df(spark, "k string, at timestamp, id int, s string", events)
    bucketed_df = with_time_bucket(events_df, "at", timedelta(minutes=slice_minutes))
    runs_df = find_state_runs(
        bucketed_df, ["k"], time="at", state="s", tiebreak=["id"], max_gap=max_gap
    )
    assert (
        collect_records(runs_df.orderBy("k", "position").drop("position"))
        == expected_runs["k"] + expected_runs["l"]
    )


@pytest.mark.parametrize("look_ahead", [False, True])
def test_join_nearest_matches_across_time_buckets(spark, draw, look_ahead):
    def generate_rows(count):
        timestamps = [*generate_timestamps(draw, count, 500), None]
        return [
            (draw.choice(["k", "k", "l", None]), ts, n)
            for n, ts in enumerate(timestamps)
        ]

    probes = generate_rows(300)
    readings = generate_rows(120)
    forward_tolerance = HALF_HOUR if look_ahead else timedelta(0)

    def find_nearest_reading(key, ts):
        candidates = [
            (abs(reading_ts - ts), reading_ts, -reading_id)
            for reading_key, reading_ts, reading_id in readings
            if key
            and ts
            and reading_ts
            and reading_key == key
            and -forward_tolerance <= ts - reading_ts <= HALF_HOUR
        ]
        return -min(candidates)[2] if candidates else None

    matched_df = join_nearest(
        create_df(spark, "k string, asked_at timestamp, probe int", probes),
        create_df(spark, "k string, read_at timestamp, number int", 2 * readings),
        ["k"],
        probe_time="asked_at",
        reading_time="read_at",
        tolerance=HALF_HOUR,
        priority=col("number"),
        look_ahead=look_ahead,
    )
    assert collect_sorted_values(matched_df, "probe", "number") == [
        find_nearest_reading(key, ts) for key, ts, _ in probes
    ]


def test_join_within_returns_each_pair_in_tolerance_once(spark, draw):
    left, right = (
        [("k", *row) for row in enumerate(generate_timestamps(draw, 60, 150))]
        for _ in range(2)
    )
    pairs_df = join_within(
        create_df(spark, "k string, a int, a_at timestamp", left),
        create_df(spark, "k string, b int, b_at timestamp", right),
        ["k"],
        left_time="a_at",
        right_time="b_at",
        tolerance=HALF_HOUR,
    )
    assert values(pairs_df, "a", "b") == [
        (a, b)
        for _, a, a_ts in left
        for _, b, b_ts in right
        if abs(a_ts - b_ts) <= HALF_HOUR
    ]


def test_merges_intervals_that_overlap_or_are_within_max_gap(spark, draw):
    duration_minutes = [0, 0, 0, 10, 200]
    intervals = [
        (ts, ts + timedelta(minutes=draw.choice(duration_minutes)))
        for ts in generate_timestamps(draw, 90, 1500)
    ]
    expected = []
    for start, end in sorted(intervals):
        if expected and start - expected[-1][1] <= HALF_HOUR:
            prev_start, prev_end, count = expected.pop()
            expected.append((prev_start, max(prev_end, end), count + 1))
        else:
            expected.append((start, end, 1))
    intervals_df = create_df(
        spark,
        "k int, a timestamp, b timestamp, n int",
        [(1, *interval, 1) for interval in intervals],
    )
    merged_df = merge_intervals(
        intervals_df, ["k"], start="a", end="b", max_gap=HALF_HOUR, totals=["n"]
    )
    assert values(merged_df, "a", "b", "n") == expected
