"""Streaming jobs for extractor calls and their replies."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.instants import seconds_to_micros
from docketry.functions.replies import STILL_WAITING, TIMEOUT_ERROR
from docketry.indexes.mirrors import BucketedOcrTable
from docketry.operators import matching, replies
from docketry.operators.ocr import TASK_ORDER
from docketry.operators.relational import get_latest_records, prefilter_by_keys
from docketry.plans import stages
from docketry.plans.extraction import EXTRACTION_INPUTS
from docketry.plans.values import REPLY_INPUTS, WEIGHT_INPUTS
from docketry.run import Run
from docketry.schemas import (
    CALL_OUTCOME,
    CALL_OUTCOMES,
    EXTRACTED_FIELD,
    EXTRACTIONS,
    EXTRACTOR_CALLS,
    EXTRACTOR_REPLIES,
    LATEST_REPLIES,
    MATCH_REPLIES,
    MERGED_FIELD,
    MERGED_FIELDS,
    EXTERNAL_CALLS,
    REPLIES,
    REPLY_LOG,
    TASK_REQUESTS,
    TOPIC_LOG,
)
from docketry.settings import WEIGHT_EXTRACTOR, Settings
from docketry.sinks.ranges import compute_key_spans
from docketry.sinks.tables import StoredTable
from docketry.storage import Journal, materialize
from docketry.streaming import arrivals, waiting
from docketry.streaming.runner import Stream, get_state_partition_count

_TASK_KEY = ["doc_id", "task_id"]

# SQL predicates that derive call status from a task's merged ``fields``.
_HAS_PENDING_CALL = f"array_contains(fields.error_type, '{STILL_WAITING}')"
_HAS_TIMED_OUT_CALL = f"exists(fields, f -> isnotnull(f.topic) AND isnull(f.message_id) AND f.error_type = '{TIMEOUT_ERROR}')"


def stream_extract_total_weight(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Run the weight extractor on a stream of calls, storing exactly one reply for each valid call."""
    run = Run(spark, data_dir, settings, reads=WEIGHT_INPUTS)
    stream = Stream(run, "extract_total_weight")
    calls, extractors = run.together(
        lambda: stages.validate_weight_calls(
            stream.read_once(EXTRACTOR_CALLS, f"extractor = '{WEIGHT_EXTRACTOR}'")
        ),
        lambda: stages.load_extractors(run),
    )
    stream.process(
        replies.with_reply_json(extractors.reply(calls, run.settings.timeout_seconds)),
        stages.store_replies,
    )
    return run.stored(REPLIES).read()


class CallOutcomeTracker:
    """Updates the stored outcome of each external extractor call as calls and replies arrive.

    Replies are matched on event time only, so a reply may arrive before its call or days after it. A pending call is
    stored with the error type ``waiting`` and times out ``wait_seconds`` after it arrives. A reply that was published
    on time but delivered late still overwrites that timeout.

    Pending calls are held in keyed state; see ``docketry.streaming.waiting``. All messages are also logged, and the
    log is read only for slots whose state has expired or overflowed.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings | None = None
    ):
        self._run = run = Run(spark, data_dir, settings, reads=REPLY_INPUTS)
        self._stream = stream = Stream(run, "reply_timeout")
        calls_df, replies_df = run.together(
            lambda: stream.read(EXTRACTOR_CALLS), lambda: stream.read(EXTRACTOR_REPLIES)
        )
        timeouts = waiting.Timeouts(
            run.settings.timeout_seconds,
            run.settings.wait_seconds,
            stream.memory_seconds,
        )
        calls_df = replies.filter_external_calls(calls_df)
        replies_df = replies.filter_well_formed_replies(replies_df)
        self._changes = waiting.match_calls_to_replies(
            calls_df, replies_df, timeouts, _load_or_init_slot_layout(run)
        )

    def outcomes(self) -> DataFrame:
        """Return the currently stored outcome of each call."""
        return self._run.stored(CALL_OUTCOMES).read().select(*CALL_OUTCOME)

    def work_off(self) -> None:
        """Process all available input, then time out any pending calls. With ``poll_seconds``, run indefinitely."""
        self._stream.process(self._changes, self._store, has_timers=True)
        if not self._run.settings.poll_seconds:
            outcomes = self._run.stored(CALL_OUTCOMES)
            pending_calls = outcomes.read().where("n_replies = 0 AND NOT timed_out")
            outcomes.upsert(
                pending_calls.withColumns(
                    {"timed_out": F.lit(True), "error_type": F.lit(TIMEOUT_ERROR)}
                )
            )

    @contextmanager
    def running(self) -> Iterator[Self]:
        """Run the job for the duration of the ``with`` block, timing out calls on processing time only."""
        with self._stream.running(self._changes, self._store, by_clock=True):
            yield self

    def wait_until_settled(self) -> None:
        """Process all available input and block until none of its calls is pending. Use inside ``running``."""
        self._stream.catch_up(then_wait_seconds=self._run.settings.wait_seconds)

    def _store(self, run: Run, changes: DataFrame) -> None:
        topic_log = run.stored(TOPIC_LOG)
        messages = changes.where("kind = 'message'")
        fallback_slots = changes.where("kind = 'crowded'").select("slot")
        if (
            expired_messages := self._stream.forgotten(topic_log, messages)
        ) is not None:
            reopened_slots = (
                messages.select("slot")
                .distinct()
                .join(expired_messages.select("slot").distinct(), "slot")
            )
            fallback_slots = materialize(fallback_slots.union(reopened_slots))
        _, is_state_complete = run.together(
            lambda: topic_log.append(messages), fallback_slots.isEmpty
        )

        outcomes = replies.with_call_outcomes(changes.where("kind = 'outcome'")).select(
            *CALL_OUTCOMES.columns
        )
        if not is_state_complete:
            cutoff_micros = arrivals.now_micros() - seconds_to_micros(
                run.settings.wait_seconds
            )
            log_outcomes = replies.resolve_logged_calls(
                materialize(topic_log.read_for(fallback_slots)),
                run.settings.timeout_seconds,
                cutoff_micros,
            )
            outcomes = get_latest_records(
                outcomes.union(log_outcomes.select(*outcomes.columns)),
                ["call_id"],
                CALL_OUTCOMES.newest_by,
            )
        run.stored(CALL_OUTCOMES).upsert(outcomes)


def _load_or_init_slot_layout(run: Run) -> waiting.SlotLayout:
    """Load the slot layout, persisting it next to the log on the first run.

    State and log reference slots by number, so the layout must not change. A log with no saved layout uses the default.
    """
    topic_log = run.stored(TOPIC_LOG)
    layout_journal = Journal(topic_log.path / "_layout")
    if not layout_journal.count and not topic_log.exists():
        layout_journal.add(
            waiting.SlotLayout.suited_to(
                get_state_partition_count(run.spark), bool(run.settings.poll_seconds)
            )._asdict()
        )
    return waiting.SlotLayout(**layout_journal.last)


def stream_reply_timeout(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Match a stream of calls to a stream of replies, marking calls without an on-time reply as timeout errors.

    A call times out after ``wait_seconds`` of processing time, or when the input is exhausted. A reply published on
    time overwrites the timeout regardless of how late it is delivered.
    """
    tracker = CallOutcomeTracker(spark, data_dir, settings)
    tracker.work_off()
    return tracker.outcomes()


def stream_expire_waiting_calls(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Time out pending calls on processing time only, correcting outcomes when an on-time reply is delivered late.

    Unlike ``stream_reply_timeout``, this keeps running after the input is exhausted until ``wait_seconds`` has elapsed
    for every call, including calls left pending by a previous run. With ``poll_seconds`` the two jobs are identical.
    """
    if settings and settings.poll_seconds:
        return stream_reply_timeout(spark, data_dir, settings)
    with CallOutcomeTracker(spark, data_dir, settings).running() as tracker:
        tracker.wait_until_settled()
    return tracker.outcomes()


def stream_merge_outside_replies(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Extract fields as tasks arrive, enqueue calls to external extractors, and merge their replies into the results.

    Matching uses event time only, so a reply may arrive before its task or long after it. Each batch re-merges only the
    documents affected by its tasks, replies and timers. A field with a pending call has the error type ``waiting`` and
    times out after ``wait_seconds`` of processing time, or when the input is exhausted. Returns the stored fields.
    """
    run = Run(spark, data_dir, settings, reads=[*EXTRACTION_INPUTS, MATCH_REPLIES])
    stream = Stream(run, "merge_outside_replies")
    merged_table = run.stored(MERGED_FIELDS)
    task_stream, reply_stream, extractors, ocr_table = run.together(
        lambda: matching.validate_tasks(stream.read(TASK_REQUESTS), "match"),
        lambda: stream.read(MATCH_REPLIES).withColumn(
            "micros", F.unix_micros("published_ts")
        ),
        lambda: stages.load_extractors(run),
        lambda: BucketedOcrTable(run),
    )
    has_external_extractor = F.exists(
        F.map_values("field_map"), lambda extractor: ~extractor.isin(extractors.names)
    )
    timer_stream = waiting.emit_after_delay(
        task_stream.where(F.isnull("reason") & has_external_extractor).select(
            *_TASK_KEY
        ),
        run.settings.wait_seconds,
    )

    def process_batch(run: Run, messages: DataFrame) -> None:
        tasks_df = messages.where("task_id IS NOT NULL")
        replies_df = messages.where("message_id IS NOT NULL")
        requests = matching.explode_requests(
            matching.get_latest_valid_tasks(tasks_df).drop("file_name")
        )
        fields = materialize(
            stages.extract_fields(run, requests, ocr_table.read(tasks_df), extractors)
        )
        call_queue = run.stored(EXTERNAL_CALLS)
        run.together(
            lambda: run.stored(EXTRACTIONS).upsert(
                _group_fields_by_task(fields, EXTRACTED_FIELD)
            ),
            lambda: call_queue.insert(
                replies.build_external_calls(fields), may_recur=True
            ),
            lambda: run.stored(REPLY_LOG).append(replies_df),
            lambda: run.quarantine(TASK_REQUESTS, tasks_df, may_recur=True),
        )
        fired_timers = messages.where("alarm IS NOT NULL").select("alarm.*")
        affected_docs = (
            call_queue.read_for(replies_df)
            .select("doc_id")
            .union(fields.select("doc_id"))
        )
        _remerge_documents(
            run,
            materialize(_get_due_documents(merged_table, affected_docs, fired_timers)),
        )

    messages = task_stream.unionByName(
        reply_stream, allowMissingColumns=True
    ).unionByName(timer_stream, allowMissingColumns=True)
    stream.process(messages, process_batch, has_timers=True)
    if not run.settings.poll_seconds:
        _remerge_documents(
            run,
            materialize(
                _get_pending_tasks(merged_table.read()).withColumnRenamed(
                    "task_id", "closed_task"
                )
            ),
        )
    field_col, *outcome_cols = MERGED_FIELD
    return (
        merged_table.read()
        .select(*_TASK_KEY, F.inline("fields"))
        .select("doc_id", field_col, "task_id", *outcome_cols)
    )


def _get_pending_tasks(merged_df: DataFrame) -> DataFrame:
    return merged_df.where(_HAS_PENDING_CALL).select(*_TASK_KEY)


def _get_due_documents(
    merged_table: StoredTable, affected_docs: DataFrame, fired_timers: DataFrame
) -> DataFrame:
    """Return the affected documents plus those whose pending task's timer fired, using one merged-table lookup.

    ``closed_task`` holds the stored task's ID if its calls have expired. A timed-out call never returns to pending.
    """
    candidates = affected_docs.selectExpr("doc_id", "true AS is_touched").union(
        fired_timers.selectExpr("doc_id", "false")
    )
    candidates = materialize(
        candidates.groupBy("doc_id").agg(F.bool_or("is_touched").alias("is_touched"))
    )
    stored_status = merged_table.read_for(candidates).selectExpr(
        *_TASK_KEY,
        f"{_HAS_PENDING_CALL} AS waits",
        f"{_HAS_TIMED_OUT_CALL} AS timed_out",
    )
    closed_tasks = (
        stored_status.where("waits OR timed_out")
        .join(
            fired_timers.distinct().withColumn("has_rung", F.lit(True)),
            _TASK_KEY,
            "left",
        )
        .where("has_rung OR timed_out")
        .selectExpr(
            "doc_id", "task_id AS closed_task", "waits AND has_rung AS is_overdue"
        )
    )
    return (
        candidates.join(closed_tasks, "doc_id", "left")
        .where("is_touched OR is_overdue")
        .select("doc_id", "closed_task")
    )


def _remerge_documents(run: Run, documents: DataFrame) -> None:
    """Merge replies into each document's latest task and upsert the results. Pending ``closed_task`` calls time out."""
    timeout_seconds = run.settings.timeout_seconds
    merged_table = run.stored(MERGED_FIELDS)
    tasks = (
        run.stored(EXTRACTIONS)
        .read_for(documents)
        .join(documents.dropna(subset="closed_task"), "doc_id", "left")
    )
    fields = materialize(tasks.selectExpr("* EXCEPT (fields)", "inline(fields)"))
    calls_df = materialize(
        replies.build_external_calls(fields).select(
            "topic", F.unix_micros("sent_ts").alias("micros")
        )
    )
    replies_df = prefilter_by_keys(
        run.stored(REPLY_LOG).read(
            compute_key_spans(calls_df, "micros", seconds_to_micros(timeout_seconds))
        ),
        calls_df,
        "topic",
    )
    is_task_open = F.expr("task_id IS DISTINCT FROM closed_task")
    merged_df = materialize(
        replies.merge_replies(fields, replies_df, timeout_seconds, is_task_open)
    )
    # Write the results first, so these documents are still pending if the job stops between the two writes.
    stages.upsert_changed_results(run, merged_df)
    merged_table.upsert(_group_fields_by_task(merged_df, MERGED_FIELD))


def _group_fields_by_task(fields: DataFrame, field_schema: dict[str, str]) -> DataFrame:
    return fields.groupBy("doc_id", *TASK_ORDER).agg(
        F.sort_array(F.collect_list(F.struct(*field_schema))).alias("fields")
    )


def stream_latest_reply(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Maintain the latest well-formed reply and the reply count for each topic, ignoring redeliveries."""
    run = Run(spark, data_dir, settings, reads=[EXTRACTOR_REPLIES])

    def process_batch(run: Run, messages: DataFrame) -> None:
        table = run.stored(LATEST_REPLIES)
        new_replies = (
            replies.filter_well_formed_replies(messages)
            .withColumn("n_replies", F.lit(1))
            .select(*LATEST_REPLIES.columns)
        )
        latest_reply = F.max(
            F.struct("published_ts", "message_id", "reply_text")
        ).alias("newest")
        by_topic = new_replies.unionByName(table.read_for(messages)).groupBy("topic")
        table.upsert(
            by_topic.agg(F.sum("n_replies").alias("n_replies"), latest_reply).select(
                "*", "newest.*"
            )
        )

    stream = Stream(run, "latest_reply")
    stream.process(stream.read_once(EXTRACTOR_REPLIES), process_batch)
    return run.stored(LATEST_REPLIES).read()
