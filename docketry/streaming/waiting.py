"""Stateful stream processing with processing-time timeouts: call/reply matching and delayed row emission.

Calls and replies are grouped by *slot*. A slot is one topic shard within one event-time period, so the number of state
keys does not grow with traffic, and even a hot topic is spread across many keys.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple, Self

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from docketry.functions.instants import (
    SECONDS_PER_HOUR,
    seconds_to_micros,
    period_index,
)

DEFAULT_SHARDS = 1024

# A slot that exceeds this many messages (e.g. when a high-volume sender's clock is stuck) drops its buffered messages,
# and its calls are resolved from the message log instead.
SLOT_CAPACITY = 100_000

_CHANGES_PER_CHUNK = 10_000

_MESSAGE_KEY_FIELDS = "topic: string, micros: bigint, id: bigint"
_SLOT_STATE_SCHEMA = (
    f"calls array<struct<{_MESSAGE_KEY_FIELDS}, due: bigint, n_replies: bigint>>, replies array<struct<{_MESSAGE_KEY_FIELDS}, text: string>>,"
    " is_crowded boolean, touched bigint"
)
_CHANGE_SCHEMA = (
    "change struct<kind: string, slot: bigint, topic: string, micros: bigint, id: bigint, reply_text: string,"
    " arrived: bigint, n_replies: bigint, message_id: bigint, timed_out: boolean>"
)


class Timeouts(NamedTuple):
    """Durations in seconds: event-time reply window (``timeout``), processing-time ``wait``, state TTL (``memory``)."""

    timeout: float
    wait: float
    memory: float


class SlotLayout(NamedTuple):
    """Number of topic shards and period length in seconds. The period is extended to the timeout if that is longer."""

    shards: int = DEFAULT_SHARDS
    seconds: int = 300

    @classmethod
    def suited_to(cls, n_partitions: int, is_polling: bool) -> Self:
        """Return a layout with one shard per partition, as Python overhead is far higher per slot than per message.

        Polling jobs rewrite their latest slots on every trigger, so they use short periods. A backlog is processed in
        few batches and can use longer ones.
        """
        return cls(n_partitions) if is_polling else cls(n_partitions, SECONDS_PER_HOUR)


def match_calls_to_replies(
    calls: DataFrame, replies: DataFrame, timeouts: Timeouts, layout: SlotLayout
) -> DataFrame:
    """Match a stream of calls to a stream of well-formed replies and return change records, typed by ``kind``.

    - ``outcome``: for the call with this ``id``, its ``n_replies``, the latest reply's ``message_id`` and
      ``reply_text``, and whether it has ``timed_out``. Emitted when the call arrives and whenever its outcome changes.
    - ``message``: an incoming message to log. It is a reply if it has a ``reply_text``, otherwise a call.
    - ``crowded``: a slot that exceeded its capacity, whose calls must be resolved from the message log.
    """
    timeout_micros = seconds_to_micros(timeouts.timeout)
    shards = layout.shards

    def assign_slots(
        df: DataFrame, number: str, time_col: str, text_expr: str, lookback_micros: int
    ) -> DataFrame:
        micros = F.unix_micros(time_col)
        period_micros = max(timeout_micros, seconds_to_micros(layout.seconds))
        periods = F.sequence(
            period_index(micros - lookback_micros, period_micros),
            period_index(micros, period_micros),
        )
        message_expr = f"struct(topic, unix_micros({time_col}) AS micros, {number} AS id, {text_expr} AS reply_text, arrived)"
        exploded_df = df.dropna(subset=["topic", number, time_col]).withColumn(
            "period", F.explode(periods)
        )
        return exploded_df.selectExpr(
            f"period * {shards} + pmod(hash(topic), {shards}) AS slot",
            f"{message_expr} AS message",
        )

    messages = assign_slots(calls, "call_id", "sent_ts", "string(NULL)", 0)
    messages = messages.union(
        assign_slots(
            replies, "message_id", "published_ts", "reply_text", timeout_micros
        )
    )

    def update_slot_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        slot = _SlotState(int(key[0]), state, timeouts)
        changes = []
        for pdf in () if state.hasTimedOut else pdf_iter:
            changes += map(slot.take, pdf["message"])
            if len(changes) >= _CHANGES_PER_CHUNK:
                yield pd.DataFrame({"change": changes})
                changes = []
        changes += slot.settle(timeout_micros)
        slot.save()
        if changes:
            yield pd.DataFrame({"change": changes})

    by_slot = messages.groupBy("slot")
    timeout_conf = GroupStateTimeout.ProcessingTimeTimeout
    return by_slot.applyInPandasWithState(
        update_slot_state, _CHANGE_SCHEMA, _SLOT_STATE_SCHEMA, "append", timeout_conf
    ).select("change.*")


class _SlotState:
    """State of one slot during a micro-batch. Messages are keyed and sorted by (topic, timestamp, id).

    Each call stores its timeout deadline (``due``, or None once it is no longer pending) and its last reply count.
    """

    def __init__(self, number: int, state: GroupState, timeouts: Timeouts):
        self._number = number
        self._state = state
        self._now = state.getCurrentProcessingTimeMs()
        self._wait = round(timeouts.wait * 1000)
        self._memory = round(timeouts.memory * 1000)
        calls, replies, self._is_crowded, self._touched = state.getOption or (
            [],
            [],
            False,
            self._now,
        )
        self._calls = {tuple(call[:3]): tuple(call[3:]) for call in calls}
        self._replies = {tuple(reply[:3]): reply[3] for reply in replies}

    def take(self, message: dict) -> dict:
        self._touched = self._now
        message_key = message["topic"], message["micros"], message["id"]
        if self._is_crowded or len(self._calls) + len(self._replies) >= SLOT_CAPACITY:
            self._is_crowded, self._calls, self._replies = True, {}, {}
        elif message["reply_text"] is None:
            self._calls.setdefault(message_key, (self._now + self._wait, None))
        else:
            self._replies[message_key] = message["reply_text"]
        return {"kind": "message", "slot": self._number, **message}

    def settle(self, timeout_micros: int) -> Iterator[dict]:
        if self._is_crowded:
            yield {"kind": "crowded", "slot": self._number}
        reply_keys = sorted(self._replies)
        for (topic, micros, call_id), (deadline, prev_n_replies) in self._calls.items():
            end = bisect_left(reply_keys, (topic, micros + timeout_micros + 1))
            n_replies = end - bisect_left(reply_keys, (topic, micros))
            is_expired = deadline is not None and deadline <= self._now
            if n_replies != prev_n_replies or is_expired:
                self._calls[topic, micros, call_id] = (
                    None if n_replies or is_expired else deadline
                ), n_replies
                outcome = {
                    "kind": "outcome",
                    "id": call_id,
                    "micros": micros,
                    "n_replies": n_replies,
                }
                if n_replies:
                    outcome |= {
                        "message_id": reply_keys[end - 1][2],
                        "reply_text": self._replies[reply_keys[end - 1]],
                    }
                yield outcome | {"timed_out": is_expired and not n_replies}

    def save(self) -> None:
        """Save the state with a timeout at the next call deadline, or at the TTL if none is pending. Evict if expired."""
        deadlines = [
            deadline for deadline, _ in self._calls.values() if deadline is not None
        ]
        if self._is_crowded and self._touched + self._wait > self._now:
            deadlines = [self._touched + self._wait]
        next_timeout_ms = min(deadlines, default=self._touched + self._memory + 1)
        if next_timeout_ms <= self._now:
            return self._state.remove()
        calls = [
            message_key + call_state for message_key, call_state in self._calls.items()
        ]
        replies = [(*message_key, text) for message_key, text in self._replies.items()]
        self._state.update((calls, replies, self._is_crowded, self._touched))
        return self._state.setTimeoutDuration(next_timeout_ms - self._now)


def emit_after_delay(df: DataFrame, delay_seconds: float) -> DataFrame:
    """Buffer each streaming row in state for a processing-time delay, then emit it as the struct column ``alarm``."""
    row_schema = df.schema.simpleString()
    delay_ms = round(delay_seconds * 1000)

    def emit_due_rows(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        buffered = (
            [(deadline, tuple(row)) for deadline, row in state.get[0]]
            if state.exists
            else []
        )
        for pdf in () if state.hasTimedOut else pdf_iter:
            buffered += [(now + delay_ms, tuple(row.values())) for row in pdf["alarm"]]
        if pending := sorted(
            {(deadline, row) for deadline, row in buffered if deadline > now}
        ):
            state.update((pending,))
            state.setTimeoutDuration(pending[0][0] - now)
        else:
            state.remove()
        if due_rows := [row for deadline, row in buffered if deadline <= now]:
            yield pd.DataFrame({"alarm": due_rows})

    by_shard = df.selectExpr(
        f"pmod(hash(*), {DEFAULT_SHARDS}) AS shard", "struct(*) AS alarm"
    ).groupBy("shard")
    state_schema = f"held array<struct<due: bigint, alarm: {row_schema}>>"
    return by_shard.applyInPandasWithState(
        emit_due_rows,
        f"alarm {row_schema}",
        state_schema,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
