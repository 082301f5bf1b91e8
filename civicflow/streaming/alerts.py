"""Alert states kept continuously from the sample stream.

Two stateful steps follow each other.  Five-minute ranges close when the watermark passes their end and give each rule its value for that
minute.  Then one small state for each rule and series (the next minute to judge, and since when the rule has been breached)
turns these values into states.  A timer on event time wakes series that have fallen silent, so that missing data is reported too.

Every minute is judged once, when the allowed lateness has passed it.  Both steps keep their state in the query's checkpoint, so a
restart goes on where the last finished batch ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from civicflow.operators.alerts import PROVISIONED_RULES, SERIES, rule_rows
from civicflow.session import stream_settings
from civicflow.streaming.metrics import LATENESS, closed_ranges, read_samples

MINUTE = 60_000_000


def rule_value_stream(samples: DataFrame, rules=PROVISIONED_RULES, lateness: str = LATENESS) -> DataFrame:
    """(rule, job, instance, minute, breach, closed_at) for each closed minute at which a rule has a value."""
    used = samples.filter(F.col("metric").isin(*{r.metric for r in rules}))
    return rule_rows(closed_ranges(used, lateness), rules, "t", "closed_at").withColumnRenamed("t", "minute").drop("value")


def judge_minutes(breached: dict[int, bool], first: int, last: int, since: int | None, hold: int) -> tuple[list[tuple[int, str]], int | None]:
    """The state of every minute from ``first`` to ``last``, and since when the rule is breached after it.

    ``breached`` says for each minute with a value whether the rule was breached; ``since`` is the start of a breach that was going on before.
    """
    states = []
    for minute in range(first, last + 1, MINUTE):
        if not breached.get(minute):
            since = None
            states.append((minute, "Normal" if minute in breached else "NoData"))
        else:
            since = minute if since is None else since
            states.append((minute, "Firing" if minute - since >= hold * MINUTE else "Pending"))
    return states, since


class AlertStates(StatefulProcessor):
    """Judges the minutes of one rule and series.  Its timer always stands at the next minute."""

    def __init__(self, first_minute: int, holds: dict[str, int]):
        self.first_minute, self.holds = first_minute, holds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.progress = handle.getValueState("progress", "next_minute long, since long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        breached = {}
        for part in rows:
            breached |= dict(zip(part["minute"].tolist(), part["breach"].tolist()))
        return self.advance(key, breached, timerValues)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self.advance(key, {}, timerValues)

    def advance(self, key: tuple, breached: dict[int, bool], times: TimerValues) -> Iterator[pd.DataFrame]:
        first, since = self.first_minute, None
        if self.progress.exists():
            first, since = self.progress.get()
            self.handle.deleteTimer(first // 1000)
        last = max([times.getCurrentWatermarkInMs() * 1000 // MINUTE * MINUTE, *breached])
        states, since = judge_minutes(breached, first, last, since, self.holds[key[0]])
        following = max(first, last + MINUTE)
        self.progress.update((following, since))
        self.handle.registerTimer(following // 1000)
        if states:
            minutes, names = zip(*states)
            yield pd.DataFrame(dict(zip(SERIES, key)) | {"eval_ts": pd.to_datetime(list(minutes), unit="us"), "state": names})


def alert_state_stream(samples: DataFrame, first_minute: int, rules=PROVISIONED_RULES, lateness: str = LATENESS) -> DataFrame:
    """(rule, job, instance, eval_ts, state) for every minute from ``first_minute`` (epoch microseconds) on, as ``alert_state``."""
    states = AlertStates(first_minute, {r.name: r.hold_minutes for r in rules})
    return rule_value_stream(samples, rules, lateness).groupBy(*SERIES).transformWithStateInPandas(
        states, "rule string, job string, instance string, eval_ts timestamp, state string", "append", "eventTime")


def start_alert_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, first_minute: int, files_per_batch: int = 1,
                       available_now: bool = True, rules=PROVISIONED_RULES, lateness: str = LATENESS) -> StreamingQuery:
    """Append the states of each minute to ``out_dir`` as it closes.  Timers need the RocksDB state store; only this query gets it."""
    rocksdb = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    with stream_settings(spark, **{"spark.sql.streaming.stateStore.providerClass": rocksdb}):
        states = alert_state_stream(read_samples(spark, landing_dir, files_per_batch), first_minute, rules, lateness)
        w = states.writeStream.outputMode("append").format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()
