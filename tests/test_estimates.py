"""Sketch-based estimates stay within their error bounds of the exact results."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

from schoolsignal.operators import estimates
from tests.helpers import collect_records, values
from tests.samples import make_ping, speed_test, create_datasets


def assert_near(estimate, exact):
    assert abs(estimate - exact) <= (0.03 * exact if exact > 100 else 0)


def test_distinct_checks_and_devices(spark):
    pings = [
        make_ping("2025-10-06", app_local_uuid=f"c{n}", browser_id=f"b{n % 7}")
        for n in range(9000)
    ]
    edge_cases = [
        make_ping("2025-10-06", uid="closed", app_local_uuid="", browser_id=None),
        make_ping("2025-10-06", uid=None, browser_id=None),
        make_ping(None),
    ]
    data = create_datasets(spark, pings=pings + pings[:1000] + edge_cases)
    daily_df = estimates.estimate_distinct_pings(data["pings"], data["live_schools"])
    unmatched, kenya = values(
        daily_df, "iso3_code", "ping_rows", "distinct_devices", "distinct_checks"
    )
    assert unmatched == (None, 2, 0, 1)
    assert kenya[:3] == ("KEN", 10_000, 7)
    assert_near(kenya[3], 9000)


def test_rolling_active_devices(spark):
    rng = random.Random(2)
    start_date = date(2024, 1, 1)
    end_date = date(2024, 2, 20)
    events = [
        (
            start_date + timedelta(rng.choice([-31, -30, 0, 3, 4, 45, 60])),
            f"b{rng.randrange(4000)}",
        )
        for _ in range(8000)
    ]
    data = create_datasets(
        spark,
        pings=[make_ping(f"{day}", browser_id=device) for day, device in events[::2]]
        + [
            make_ping("2024-02-10", uid="closed"),
            make_ping("2024-02-10", browser_id=None),
            make_ping(None),
        ],
        measurements=[
            speed_test(f"{day}", browser_id=device) for day, device in events[1::2]
        ],
    )
    inputs = data["pings"], data["app_tests"], data["live_schools"]
    rows = collect_records(
        estimates.estimate_rolling_active_devices(*inputs, start_date, end_date)
    )

    def count_active(window_end, window_days):
        return len(
            {
                device
                for day, device in events
                if 0 <= (window_end - day).days < window_days
            }
        )

    calendar = [
        start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
    ]
    assert sorted(row["activity_date"] for row in rows) == [
        d for d in calendar if count_active(d, 31)
    ]
    for row in rows:
        assert_near(row["devices_7d"], count_active(row["activity_date"], 7))
        assert_near(row["devices_31d"], count_active(row["activity_date"], 31))


def test_speed_percentiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(4)
    speeds = {"ke": sorted(rng.randrange(20_000) for _ in range(6000)), "np": [500]}
    measurements = [
        speed_test(uid=uid, download=10.0 * n) for uid in speeds for n in speeds[uid]
    ]
    rng.shuffle(measurements)
    edge_cases = [speed_test(results=""), speed_test(download=-10.0)]
    edge_cases += [speed_test(None), speed_test(uid="unknown")]
    monthly_df = estimates.estimate_speed_percentiles(
        create_datasets(spark, measurements=measurements + edge_cases)["tests"]
    )
    for row, sorted_speeds in zip(
        collect_records(monthly_df.orderBy("iso3_code")), speeds.values(), strict=True
    ):
        assert row["tests"] == len(sorted_speeds)
        for percentile in estimates.PERCENTILES:
            min_rank = max(math.floor((percentile - 1) * len(sorted_speeds) / 100), 1)
            max_rank = math.ceil((percentile + 1) * len(sorted_speeds) / 100)
            assert (
                round(100 * row[f"p{percentile}"])
                in sorted_speeds[min_rank - 1 : max_rank]
            )


def test_heavy_hitters_are_found_despite_long_tail(spark):
    cities = {
        "ke": ["big"] * 1100 + ["large"] * 1050 + [f"rare{n}" for n in range(3000)],
        "np": ["a", "a", "", None],
    }
    measurements = [
        speed_test(uid=uid, server_info=json.dumps({"City": city}))
        for uid in cities
        for city in cities[uid]
    ]
    random.Random(6).shuffle(measurements)
    top_counts = defaultdict(dict)
    for row in collect_records(
        estimates.estimate_top_networks(
            create_datasets(spark, measurements=measurements)["tests"]
        )
    ):
        assert row["attribute"] == "server"
        assert row["tests"] == sum(
            city is not None for city in cities[row["school_uid"]]
        )
        assert row["top_counts"] == sorted(row["top_counts"], reverse=True)
        top_counts[row["school_uid"]] = dict(
            zip(row["top_values"], row["top_counts"], strict=True)
        )
    assert top_counts["np"] == {"a": 2, "": 1}
    assert {"big", "large"} <= top_counts["ke"].keys() and len(top_counts["ke"]) <= 5
    for city, estimate in top_counts["ke"].items():
        assert abs(estimate - Counter(cities["ke"])[city]) <= 0.03 * len(cities["ke"])
