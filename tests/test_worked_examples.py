"""Edge-case tests for each report's rules, with hand-computed expected results."""

import pytest

from tests.support import at, stored_posts, values
from tocsin.analytics import signals
from tocsin.functions.times import MICROSECOND


def post(time=None, label="war", **fields):
    return {"timestamp": time and at(time).isoformat(), "crisis_type": label, **fields}


def test_bursts_are_not_merged_with_minimum_gap_and_no_record_ids(spark):
    times = [f"10:00:00.{micros:06}" for micros in range(0, 40, 2)]
    posts = [
        post(time, author="a", title=time + suffix)
        for time in times
        for suffix in "xyz"
    ]
    bursts = signals.detect_author_bursts(
        stored_posts(spark, posts).drop("record_id"), MICROSECOND
    )
    assert values(bursts, "first_at", "posts", "titles") == [
        (at(time), 3, 3) for time in times
    ]
