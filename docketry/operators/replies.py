"""Match external extractor calls to the replies published on their topics.

A busy topic has many calls and replies close together in time, so a range join would emit every such pair. Instead,
both are unioned into one timeline and bucketed by time, and running window aggregates are evaluated at each call.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.instants import (
    MICROS_PER_SECOND,
    seconds_to_micros,
    period_index,
)
from docketry.functions.json_values import to_json_text
from docketry.functions.replies import (
    REPLY_COLUMNS,
    STILL_WAITING,
    TIMEOUT_ERROR,
    parse_reply_columns,
    build_reply_struct,
    timeout_description,
    weight_check_columns,
)
from docketry.operators.json_objects import with_json_members
from docketry.operators.relational import salted_join
from docketry.settings import WEIGHT_EXTRACTOR

_SEND_KEY = ("topic", "sent_ts")

_LATENCY_BUCKET_MICROS = 60 * MICROS_PER_SECOND
_LATENCY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def with_reply_json(replies: DataFrame) -> DataFrame:
    """Add the weight check columns and ``reply_json``, the reply serialized for publishing."""
    return replies.withColumns(
        {**weight_check_columns(), "reply_json": to_json_text(build_reply_struct())}
    )


def filter_external_calls(calls: DataFrame) -> DataFrame:
    """Keep the calls that expect a reply on a topic."""
    return calls.where(
        (F.col("extractor") != WEIGHT_EXTRACTOR) & (F.col("topic") != "")
    )


def _needs_external_call() -> Column:
    """Return whether a resolved field was matched but its extractor did not reply within the job."""
    return F.expr(f"error_type <=> '{TIMEOUT_ERROR}' AND extractor IS NOT NULL")


def build_external_calls(resolved: DataFrame) -> DataFrame:
    """Build a call for each field that needs an external extractor, using the task's enqueue time as the send time."""
    call_cols = {
        "call_id": F.xxhash64("task_id", "field_pos", "value_string"),
        "topic": F.concat_ws("_", "extractor", "doc_id"),
        "sent_ts": F.col("enqueued_ts"),
    }
    return resolved.where(_needs_external_call()).withColumns(call_cols)


def merge_replies(
    resolved: DataFrame,
    replies: DataFrame,
    timeout_seconds: float,
    may_wait: Column | bool = False,
) -> DataFrame:
    """Merge ``resolve_calls`` outcomes into the fields that need an external call. Reply text is kept verbatim."""
    calls = build_external_calls(resolved).drop(*REPLY_COLUMNS)
    entry_cols = {
        "entry_json": F.coalesce("reply_text", to_json_text(build_reply_struct())),
        **weight_check_columns(),
    }
    resolved_calls = resolve_calls(
        calls, replies, timeout_seconds, may_wait
    ).withColumns(entry_cols)
    return resolved_calls.unionByName(
        resolved.where(~_needs_external_call()), allowMissingColumns=True
    )


def filter_well_formed_replies(replies: DataFrame) -> DataFrame:
    """Keep the replies that parse as a single JSON object, and add the parsed ``members``."""
    return with_json_members(replies, "reply_text").where("members IS NOT NULL")


def _time_bucket(timestamp_col: str, width: int) -> Column:
    return period_index(F.unix_micros(timestamp_col), width).alias("period")


def _candidate_call_buckets(timeout_micros: int) -> Column:
    """Explode a reply into its own time bucket and the previous one.

    Buckets are one timeout wide, so the reply cannot match calls in any other bucket.
    """
    reply_bucket = _time_bucket("published_ts", timeout_micros)
    return F.explode(F.array(reply_bucket - 1, reply_bucket)).alias("period")


def resolve_calls(
    calls: DataFrame,
    replies: DataFrame,
    timeout_seconds: float,
    may_wait: Column | bool = False,
) -> DataFrame:
    """Resolve each call to the latest well-formed reply on its topic within the timeout, or to a timeout error.

    The timeout window is inclusive at both ends, one reply may match several calls, and both inputs are deduplicated.
    An unanswered call gets the error type ``waiting`` instead where ``may_wait`` is true. The timeline is aggregated by
    timestamp, which bounds the bucket size even if a busy sender's clock is stuck, and the calls are joined back to it.
    """
    reply = F.struct("message_id", "reply_text", *REPLY_COLUMNS)
    replies_by_ts = (
        filter_well_formed_replies(replies.dropDuplicates(["message_id"]))
        .withColumns(parse_reply_columns(F.col("members")))
        .groupBy("topic", "published_ts")
        .agg(F.count("*").alias("n"), F.max_by(reply, "message_id").alias("reply"))
    )
    reply_lookup = _wait(
        calls.select(*_SEND_KEY).distinct(),
        replies_by_ts,
        seconds_to_micros(timeout_seconds),
    )
    joined = salted_join(
        calls.dropDuplicates(["call_id", "topic"]),
        reply_lookup,
        *_SEND_KEY,
        spread_by="call_id",
    )

    is_unanswered = F.col("n_replies") == 0
    may_wait = F.lit(may_wait)
    error_cols = {
        "success": False,
        "error_type": F.when(may_wait, STILL_WAITING).otherwise(TIMEOUT_ERROR),
        "error_description": F.when(may_wait, "No reply yet").otherwise(
            timeout_description(timeout_seconds)
        ),
    }
    outcome_cols = {
        name: F.when(is_unanswered, error_cols.get(name)).otherwise(
            F.col(f"last.{name}")
        )
        for name in ("message_id", "reply_text", *REPLY_COLUMNS)
    }
    return joined.withColumns(
        {"timed_out": is_unanswered & ~may_wait, **outcome_cols}
    ).drop("last")


def _wait(calls: DataFrame, replies: DataFrame, timeout_micros: int) -> DataFrame:
    """Add ``n_replies``, the reply count within the timeout, and ``last``, the latest reply up to the deadline."""
    bucketed_calls = calls.select("*", _time_bucket("sent_ts", timeout_micros))
    events = bucketed_calls.unionByName(
        replies.select("*", _candidate_call_buckets(timeout_micros)),
        allowMissingColumns=True,
    )

    window = Window.partitionBy("topic", "period").orderBy("at")
    before_call = window.rangeBetween(Window.unboundedPreceding, -1)
    until_deadline = window.rangeBetween(Window.unboundedPreceding, timeout_micros)
    n_replies = F.zeroifnull(F.sum("n").over(until_deadline)) - F.zeroifnull(
        F.sum("n").over(before_call)
    )
    latest_reply = F.max_by("reply", F.struct("published_ts", "reply.message_id")).over(
        until_deadline
    )
    return (
        events.withColumn("at", F.unix_micros(F.coalesce("sent_ts", "published_ts")))
        .select(
            *calls.columns, n_replies.alias("n_replies"), latest_reply.alias("last")
        )
        .where("sent_ts IS NOT NULL")
    )


def with_call_outcomes(calls: DataFrame) -> DataFrame:
    """Add the outcome columns for each call ``id`` from its ``n_replies``, selected ``reply_text`` and ``timed_out``."""
    reply = parse_reply_columns(F.col("members"))
    is_answered = F.col("n_replies") > 0
    no_reply_error = F.when(F.col("timed_out"), TIMEOUT_ERROR).otherwise(STILL_WAITING)
    return with_json_members(calls, "reply_text").withColumns(
        {
            "call_id": F.col("id"),
            "sent_ts": F.timestamp_micros("micros"),
            "success": is_answered & reply["success"],
            "error_type": F.when(is_answered, reply["error_type"]).otherwise(
                no_reply_error
            ),
            "value": reply["value"],
        }
    )


def resolve_logged_calls(
    topic_log: DataFrame, timeout_seconds: float, arrival_cutoff: int
) -> DataFrame:
    """Run ``resolve_calls`` on the topic log. Unanswered calls first seen after ``arrival_cutoff`` remain pending."""
    events = topic_log.withColumn("at", F.timestamp_micros("micros"))
    call_events = (
        events.where("reply_text IS NULL")
        .groupBy("id", "topic", "at")
        .agg(F.min("arrived").alias("arrived"))
    )
    calls = call_events.selectExpr(
        "id AS call_id",
        "string(NULL) AS extractor",
        "topic",
        "at AS sent_ts",
        "arrived",
    )
    reply_events = events.where("reply_text IS NOT NULL")
    replies = reply_events.selectExpr(
        "id AS message_id", "topic", "reply_text", "at AS published_ts"
    )
    return resolve_calls(
        calls, replies, timeout_seconds, may_wait=F.col("arrived") > arrival_cutoff
    )


def compute_reply_delays(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each distinct call with the ``delay`` in seconds until the next reply on its topic, if any."""
    distinct_calls = calls.select("call_id", "extractor", *_SEND_KEY).distinct()
    return salted_join(
        distinct_calls,
        _with_delay(calls.select(*_SEND_KEY).distinct(), replies),
        *_SEND_KEY,
        spread_by="call_id",
    )


def _with_delay(calls: DataFrame, replies: DataFrame) -> DataFrame:
    events = calls.unionByName(
        replies.select("topic", "published_ts").distinct(), allowMissingColumns=True
    )
    events = events.withColumn("at", F.coalesce("sent_ts", "published_ts")).select(
        "*", _time_bucket("at", _LATENCY_BUCKET_MICROS)
    )

    # Give each time bucket the first reply from any later bucket, using a window over one row per bucket.
    later_buckets = (
        Window.partitionBy("topic")
        .orderBy(F.desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookahead_replies = (
        events.groupBy("topic", "period")
        .agg(F.min("published_ts").alias("published_ts"))
        .withColumn("published_ts", F.min("published_ts").over(later_buckets))
        .where("published_ts IS NOT NULL")
        .withColumn("at", F.col("published_ts"))
    )

    next_reply_ts = F.min("published_ts").over(
        Window.partitionBy("topic", "period").orderBy(F.desc("at"))
    )
    delay = (
        F.unix_micros(next_reply_ts) - F.unix_micros("sent_ts")
    ) / MICROS_PER_SECOND
    return (
        events.unionByName(lookahead_replies, allowMissingColumns=True)
        .select(*calls.columns, delay.alias("delay"))
        .where("sent_ts IS NOT NULL")
    )


def summarize_latency(delays: DataFrame, timeout_seconds: float) -> DataFrame:
    """Aggregate total, answered and late call counts and approximate latency percentiles for each extractor."""
    quantiles = F.approx_percentile("delay", list(_LATENCY_QUANTILES.values()))
    return delays.groupBy("extractor").agg(
        F.count("*").alias("n_calls"),
        F.count("delay").alias("n_answered"),
        F.count_if(F.col("delay") > timeout_seconds).alias("n_slow"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(_LATENCY_QUANTILES)
        ),
    )
