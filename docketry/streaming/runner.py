"""Run jobs on Structured Streaming.

Late messages are never dropped. State is retained for ``late_hours`` after a message arrives, regardless of its event
time, and stored tables serve as the fallback for expired state. Checkpoints are written under the job's output folder,
so a job restarted on the same folder resumes where it stopped.
"""

import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.instants import MICROS_PER_SECOND, SECONDS_PER_HOUR
from docketry.operators.relational import write_with_metrics
from docketry.run import Run
from docketry.schemas import Table, seen_messages_table
from docketry.sinks.ranges import compute_key_spans
from docketry.sinks.tables import MicroBatch, StoredTable
from docketry.storage import (
    SUCCESS_MARKER_OPTIONS,
    Journal,
    materialize,
    scratch_scope,
    session_options,
)
from docketry.streaming import arrivals

BatchHandler = Callable[[Run, DataFrame], None]

# RocksDB keeps state on disk, and changelog checkpointing uploads only the changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


class Stream:
    """Manages a streaming job's sources and query. Each row's ``arrived`` column is its arrival time in microseconds."""

    def __init__(self, run: Run, name: str):
        run.keeps_indexes = True
        self._run, self._name = run, name
        self._checkpoint = run.output / f"streams/{name}"
        self._replays = Journal(self._checkpoint / "replays")
        self._watchers: list[arrivals.InputWatcher] = []
        self._messages: Table | None = None
        self._query: StreamingQuery | None = None
        self._n_batches = 0
        self.memory_seconds = run.settings.late_hours * SECONDS_PER_HOUR

    def read(self, table: Table) -> DataFrame:
        """Read an input as a stream. Overwriting a file re-emits all of its rows."""
        return _with_arrival_micros(self._watch(table).stream())

    def read_once(self, table: Table, predicate: str = "true") -> DataFrame:
        """Stream the messages matching ``predicate``, dropping duplicates however late. Limited to one input per job.

        The watermark is on arrival time, so it expires IDs but never drops a message as late. An ID is evicted from
        state after twice the delay: the watermark trails by one delay and must pass the ID by another.
        """
        self._messages = table
        messages = self._watch(table).stream(unique=table.key[0]).where(predicate)
        watermarked_df = messages.withWatermark(
            "arrived_ts", f"{self.memory_seconds // 2 + 1} seconds"
        )
        return _with_arrival_micros(
            watermarked_df.dropDuplicatesWithinWatermark(list(table.key))
        )

    def _watch(self, table: Table) -> arrivals.InputWatcher:
        self._watchers.append(
            watcher := arrivals.InputWatcher(
                self._run, table, self._checkpoint / f"looks/{table.name}"
            )
        )
        watcher.look()
        return watcher

    def forgotten(self, backing_table: StoredTable, df: DataFrame) -> DataFrame | None:
        """Return backing table rows that may be missing from state, pruned to the ``sorted_by`` ranges of ``df``.

        Backing tables are sorted by time, so very little is read unless the batch has very late rows. Returns None
        until the stream outlives its state retention, a batch is replayed, or the table has other writers.
        """
        poll_times = self._look_times()
        state_complete_since = self._replays.last.get("micros", min(poll_times))
        retention_cutoff = (
            max(arrivals.now_micros(), *poll_times)
            - self.memory_seconds * MICROS_PER_SECOND
        )
        if (
            retention_cutoff < min(poll_times) == state_complete_since
            and not backing_table.has_other_writers()
        ):
            return None
        candidates = backing_table.read_versions(
            compute_key_spans(df, backing_table.table.sorted_by)
        )
        return candidates.where(
            F.col("arrived") < max(state_complete_since, retention_cutoff + 1)
        )

    def process(
        self, df: DataFrame, handler: BatchHandler, has_timers: bool = False
    ) -> None:
        """Pass each micro-batch to ``handler`` until the input is exhausted, or indefinitely with ``poll_seconds``.

        Each batch is computed once, regardless of how ``handler`` uses it. The handler receives it in the job's own
        session, where adaptive query execution is enabled, with a context whose table writes are idempotent on replay.
        With ``has_timers``, a polling query also runs batches while its input is idle.
        """
        poll_seconds = self._run.settings.poll_seconds
        with self.running(df, handler, by_clock=has_timers and bool(poll_seconds)):
            if not poll_seconds:
                self._query.processAllAvailable()
            while poll_seconds and not self._query.awaitTermination(poll_seconds):
                self._look()

    @contextmanager
    def running(
        self, df: DataFrame, handler: BatchHandler, by_clock: bool
    ) -> Iterator[None]:
        """Run the query inside the ``with`` block. With ``by_clock``, every trigger runs a batch, even without data."""
        run, stream_id = self._run, Future()

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._pinned(batch_df, batch_id) as snapshot_df, scratch_scope():
                if snapshot_df is not None:
                    self._handle_once(
                        run.in_batch(MicroBatch(stream_id.result(), batch_id)),
                        snapshot_df,
                        handler,
                    )
            self._n_batches += 1

        # Spark does not fire timers, including those set before a restart, until the query has run its first batch.
        if by_clock:
            self._watchers[0].nudge()
        interval = run.settings.poll_seconds or int(by_clock)
        writer = df.writeStream.foreachBatch(on_batch).trigger(
            processingTime=f"{interval} seconds"
        )
        with session_options(
            run.spark,
            _get_unset_state_options(run.spark)
            | {_NO_DATA_BATCHES_CONF: str(by_clock)},
        ):
            self._query = writer.start(checkpointLocation=str(self._checkpoint))
            stream_id.set_result(f"{self._name}_{self._query.id[:8]}")
        try:
            yield
        finally:
            self._query.stop()

    def catch_up(self, then_wait_seconds: float) -> None:
        """Process all available input, then wait for timers due within ``then_wait_seconds``. Requires ``by_clock``."""
        self._look()
        self._wait_until(
            lambda: all(watcher.is_used_up() for watcher in self._watchers)
        )
        self._wait_for_a_whole_batch()
        deadline = time.monotonic() + then_wait_seconds
        self._wait_until(lambda: time.monotonic() > deadline)
        self._wait_for_a_whole_batch()

    def _look_times(self) -> list[int]:
        return [micros for watcher in self._watchers for micros in watcher.times()]

    def _look(self) -> None:
        for watcher in self._watchers:
            watcher.look()

    def _wait_for_a_whole_batch(self) -> None:
        in_flight_batch = self._n_batches + 1
        self._wait_until(lambda: self._n_batches > in_flight_batch)

    def _wait_until(self, condition: Callable[[], bool]) -> None:
        while not condition():
            if self._query.awaitTermination(0.1):
                raise RuntimeError(f"the stream {self._name} was stopped")

    @contextmanager
    def _pinned(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame | None]:
        """Yield a snapshot of the batch, or None if it is empty. The snapshot is retained until it is processed.

        A replay therefore gets the same rows already written to some tables, even if the source files were overwritten.
        State is missing the rows of such files, so after a replay it is trusted only for later arrivals.
        """
        spark = self._run.spark
        attempts_dir = self._checkpoint / "batches"
        prior_attempts = [
            name
            for name in attempts_dir.folders_holding("_SUCCESS")
            if name.startswith(f"{batch_id}-")
        ]
        attempt_path = (
            attempts_dir / f"{batch_id}-{len(prior_attempts):04d}-{uuid.uuid4().hex}"
        )
        if prior_attempts:
            self._replays.add({"micros": max(self._look_times()) + 1})
        _, n_rows = write_with_metrics(
            batch_df,
            F.count("*"),
            write=lambda df: df.write.save(
                str(attempt_path), "parquet", **SUCCESS_MARKER_OPTIONS
            ),
        )
        snapshot_path = (
            attempts_dir / prior_attempts[0] if prior_attempts else attempt_path
        )
        yield (
            spark.read.schema(batch_df.schema).parquet(str(snapshot_path))
            if n_rows or prior_attempts
            else None
        )
        attempt_path.remove()

    def _handle_once(
        self, run: Run, batch_df: DataFrame, handler: BatchHandler
    ) -> None:
        """Deduplicate against stored message IDs that are no longer in state, call ``handler``, and store the new IDs."""
        if not (table := self._messages):
            return handler(run, batch_df)
        [key], seen_table = table.key, run.stored(seen_messages_table(self._name))
        sent_expr = next(
            (
                f"unix_micros({name})"
                for name, data_type in table.columns.items()
                if data_type == "timestamp"
            ),
            key,
        )

        def select_message_ids(messages: DataFrame) -> DataFrame:
            return messages.dropna(subset=key).selectExpr(
                f"{key} AS id", f"nvl({sent_expr}, 0) AS sent", "arrived"
            )

        if (
            expired_ids := self.forgotten(seen_table, select_message_ids(batch_df))
        ) is not None:
            batch_df = materialize(
                batch_df.join(expired_ids.selectExpr(f"id AS {key}"), key, "left_anti")
            )
        handler(run, batch_df)
        return seen_table.append(select_message_ids(batch_df))


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions for a query that starts without a checkpoint."""
    option = "spark.sql.shuffle.partitions"
    return int(_get_unset_state_options(spark).get(option) or spark.conf.get(option))


def _with_arrival_micros(df: DataFrame) -> DataFrame:
    return df.selectExpr("* EXCEPT (arrived_ts)", "unix_micros(arrived_ts) AS arrived")


def _get_unset_state_options(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state options not set in the session. A query copies these options at startup."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
