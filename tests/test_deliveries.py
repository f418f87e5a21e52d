"""The arrival before each delivery."""

from __future__ import annotations

import datetime as dt
import random

from tillroll.plans.deliveries import with_previous_arrival


def test_previous_arrival_is_the_one_before_in_order(spark):
    rng, start = random.Random(7), dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(hours=6 * rng.randrange(60))) for i in range(40)]
    got = with_previous_arrival(spark.createDataFrame(rows, "batch_id long, received_at timestamp_ntz")).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    expected = {b: before for (b, _), before in zip(ordered, [None, *(t for _, t in ordered)])}
    assert {r.batch_id: r.previous_received_at for r in got} == expected
    assert len(got) == len(rows)
