"""Run the streams alongside a timer that periodically refreshes the dashboard views."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from tocsin.functions.times import SECOND, to_utc
from tocsin.streaming.dashboard import CHART_VIEWS, FEED_VIEWS, Dashboard
from tocsin.streaming.runner import JobGroup

# A clock yields the current time at each tick, for as long as the streams should keep running.
Clock = Callable[[JobGroup], Iterable[datetime]]


def wall_clock(streams: JobGroup) -> Iterator[datetime]:
    """Yield the current UTC time twice a second until every stream has terminated."""
    while streams.isActive:
        yield to_utc()
        time.sleep(0.5)


@dataclass(frozen=True)
class RefreshIntervals:
    """Refresh intervals for the feed and chart views."""

    feed: timedelta = 10 * SECOND
    charts: timedelta = 20 * SECOND


def run_monitor(
    streams: JobGroup,
    dashboard: Dashboard,
    intervals: RefreshIntervals = RefreshIntervals(),
    clock: Clock = wall_clock,
) -> None:
    """Refresh the views that are due at each tick, even without new posts, then stop the streams.

    One of the streams should write to ``dashboard`` without refreshing it, so that this timer is
    the only writer of each view.
    """
    next_refresh: dict[tuple[str, ...], datetime] = {}
    try:
        for now in clock(streams):
            due_views = []
            for view_names, interval in (
                (FEED_VIEWS, intervals.feed),
                (CHART_VIEWS, intervals.charts),
            ):
                if next_refresh.get(view_names, now) <= now:
                    next_refresh[view_names] = now + interval
                    due_views += view_names
            if due_views:
                dashboard.refresh(now, due_views)
    finally:
        streams.stop()
    streams.awaitTermination()
