"""Alarms for hosts that fall silent, raised while the silence lasts.

The state store keeps each host's last usable window. An event-time timer goes off
when the watermark shows that no usable window followed it in time, so an
alarm needs no new record of the silent host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tierwatch.config import WATERMARK_DELAY
from tierwatch.operators.snapshots import complete_snapshots
from tierwatch.streaming.monitor import snapshot_stream

SILENCE_LIMIT_SECONDS = 10

_ALARM_SECONDS = "host string, silent_since long, alarm_time long"


class SilenceWatch(StatefulProcessor):
    """One alarm per silence: a usable window that no other one follows within the limit."""

    def __init__(self, limit_seconds: int = SILENCE_LIMIT_SECONDS):
        self.limit = limit_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last_window", T.StructType([T.StructField("second", T.LongType()), T.StructField("alarmed", T.BooleanType())]))

    def _alarm_time(self, second: int) -> int:
        # the first window that would come too late has ended by then
        return second + self.limit + 1

    def _alarms(self, host: str, seconds: list[int]) -> pd.DataFrame:
        return pd.DataFrame(
            [(host, s, self._alarm_time(s)) for s in seconds], columns=["host", "silent_since", "alarm_time"]
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seconds = sorted(int(s) for part in rows for s in part["second"])
        alarmed = False
        if self.last.exists():
            before, alarmed = self.last.get()
            if not alarmed:
                self.handle.deleteTimer(self._alarm_time(before) * 1000)
            seconds = [before, *seconds]
        silences = [a for a, b in zip(seconds, seconds[1:]) if b - a > self.limit]
        if alarmed:  # the silence that has just ended has had its alarm
            silences = [s for s in silences if s != seconds[0]]
        due = self._alarm_time(seconds[-1]) * 1000
        over = due <= timerValues.getCurrentWatermarkInMs()
        if over:
            silences.append(seconds[-1])
        else:
            self.handle.registerTimer(due)
        self.last.update((seconds[-1], over))
        yield self._alarms(key[0], silences)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        second, alarmed = self.last.get()
        due = not alarmed and expiredTimerInfo.getExpiryTimeInMs() == self._alarm_time(second) * 1000
        if due:
            self.last.update((second, True))
        yield self._alarms(key[0], [second] if due else [])

    def close(self) -> None:
        pass


def silence_alarms(messages: DataFrame, limit_seconds: int = SILENCE_LIMIT_SECONDS, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Alarms of a stream of Kafka records: host, silent_since and alarm_time.

    A host is silent since its last window with free memory and used disk.
    The alarm is raised once the watermark passes the limit and one second more.
    Hosts that never had such a window raise none.
    """
    usable = complete_snapshots(snapshot_stream(messages, delay)).select("host", F.unix_seconds("window_start").alias("second"))
    alarms = usable.groupBy("host").transformWithStateInPandas(
        statefulProcessor=SilenceWatch(limit_seconds), outputStructType=_ALARM_SECONDS, outputMode="Append", timeMode="EventTime"
    )
    return alarms.select("host", *(F.timestamp_seconds(c).alias(c) for c in ("silent_since", "alarm_time")))
