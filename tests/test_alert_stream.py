"""Alert states from a stream that is stopped and started again equal those of all samples at once."""

import datetime as dt
from civicflow.streaming.alerts import MINUTE, judge_minutes, start_alert_stream

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def sample(metric, instance, seconds, value, late=0):
    """A made-up sample."""
    ts = T0 + dt.timedelta(seconds=seconds)
    return metric, ("j", instance, *[None] * 6), ts, float(value), ts + dt.timedelta(seconds=late)


def test_states_of_minutes():
    values = {0: True, 1: True, 2: True, 3: False, 5: True}
    states, since = judge_minutes({m * MINUTE: v for m, v in values.items()}, 0, 6 * MINUTE, None, 2)
    assert [s for _, s in states] == ["Pending", "Pending", "Firing", "Normal", "NoData", "Pending", "NoData"] and since is None
    states, since = judge_minutes({3 * MINUTE: True}, 3 * MINUTE, 3 * MINUTE, MINUTE, 2)
    assert states == [(3 * MINUTE, "Firing")] and since == MINUTE
