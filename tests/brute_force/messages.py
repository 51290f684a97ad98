"""Brute-force reference implementations for extractor calls, replies, result files and tickets."""

import math
import re
from collections import namedtuple
from datetime import date, timedelta
from functools import cache
from itertools import groupby
from operator import itemgetter

from tests.brute_force.basics import (
    conditions,
    expected,
    finite_weights,
    group_by_key,
    parse_json_object,
    newest,
    ratio,
    reply_json,
    count_tail_weights,
    stem,
    typed,
    passes_extreme_value_check,
    expected_weight_reply,
)
from tests.comparing import json_matcher

Entry = namedtuple("Entry", "success value error_type error_description checks failed")


def read_entry(payload):
    payload = typed(payload, dict) or {}
    error = typed(payload.get("error"), dict) or {}
    checks = {
        name: check
        for name, check in (typed(payload.get("checks"), dict) or {}).items()
        if type(check) is bool
    }
    texts = (
        typed(text, str)
        for text in (payload.get("value"), error.get("type"), error.get("description"))
    )
    failed_checks = sorted(name for name in checks if not checks[name])
    return Entry(typed(payload.get("success"), bool), *texts, checks, failed_checks)


def has_rank_near(sorted_values, value, rank, tolerance):
    return any(
        abs(position - rank) <= tolerance
        for position, other in enumerate(sorted_values, 1)
        if other == value
    )


@expected
def validate_messages(tables):
    messages = [
        *(("upload", m[0], {"name": m.file_name}) for m in tables.upload_events),
        *(
            ("task", m[0], {"bucket": m[2], "name": m.file_name, "fields": m.field_map})
            for m in tables.task_requests
        ),
        *(
            ("call", m[0], {"valueString": m.value_string, "topic": m.topic})
            for m in tables.extractor_calls
        ),
        *(
            ("result", m[0], {"name": m.file_name, "bucket": m.bucket_name})
            for m in tables.result_files
        ),
    ]
    rows = []
    for source, message_id, properties in messages:
        for position, name in enumerate(
            name for name, value in properties.items() if not value
        ):
            verb = "has not been" if source == "result" else "is not"
            error = f"{name} {verb} provided. Make sure you have property {name} in the request"
            rows.append((source, message_id, name, position == 0, error))
    return rows


@cache
def weight_calls(tables):
    """Pair each weight extractor call with its expected reply, or None if the call is rejected."""
    calls = group_by_key(tables.extractor_calls, "extractor")["totalWeight"]
    return [
        (
            c,
            (
                expected_weight_reply(tables, c.value_string)
                if c.topic and c.value_string
                else None
            ),
        )
        for c in calls
    ]


def extracted_weights(tables):
    return {
        call.call_id: reply[2]
        for call, reply in weight_calls(tables)
        if reply and reply[0]
    }


@expected
def extract_total_weight(tables):
    return [
        (
            (call.call_id, reply[1] or "ok", *reply[2:])
            if reply
            else (call.call_id, "rejected", None, None, None)
        )
        for call, reply in weight_calls(tables)
    ]


@expected
def stream_extract_total_weight(tables):
    return [
        (c.call_id, c.topic, *reply, json_matcher(reply_json(reply)))
        for c, reply in weight_calls(tables)
        if reply
    ]


@expected
def weight_tail_probability(tables):
    rows = []
    for call_id, value in extracted_weights(tables).items():
        prob = ratio(
            min(count_tail_weights(tables, value)), len(finite_weights(tables))
        )
        rows.append(
            (
                call_id,
                value,
                *count_tail_weights(tables, value),
                prob,
                not passes_extreme_value_check(tables, value),
            )
        )
    return rows


@conditions
def approx_extreme_check(tables, rows):
    weights = finite_weights(tables)
    assert sorted(row[:2] for row in rows) == sorted(extracted_weights(tables).items())
    assert len({row[2:4] for row in rows}) <= 1
    for _, value, low, high, passed in rows:
        assert (
            passed == (low <= float(value) <= high)
            if weights
            else (low, high, passed) == (None, None, True)
        )
    if rows and weights:
        tail_rank = math.ceil(len(weights) / 20)
        tolerance = 0.001 * len(weights) + 1
        assert has_rank_near(weights, rows[0][2], tail_rank, tolerance)
        assert has_rank_near(weights[::-1], rows[0][3], tail_rank, tolerance)


@expected
def custom_checks(tables):
    rows = []
    for call, reply in weight_calls(tables):
        if reply and reply[0]:
            has_unit = any(
                unit in call.value_string for unit in ("kg", "Kg", "kG", "KG")
            )
            checks = {
                "extremeValueCheck": reply[3],
                "decimalPlaceCheck": reply[4],
                "unitCheck": has_unit,
            }
            rows += [
                (call.call_id, name, reply[2], checks[name], not all(checks.values()))
                for name in checks
            ]
    return rows


@cache
def waiting_calls(tables):
    """Pair each external extractor call with all replies published on its topic at or after its send time."""
    by_topic = group_by_key(tables.extractor_replies, "topic")
    calls = [
        call
        for call in tables.extractor_calls
        if call.extractor != "totalWeight" and call.topic
    ]
    return [
        (
            call,
            [
                reply
                for reply in by_topic[call.topic]
                if reply.published_ts >= call.sent_ts
            ],
        )
        for call in calls
    ]


def replies_within_timeout(replies, sent_ts):
    in_window = (
        reply
        for reply in replies
        if sent_ts <= reply.published_ts <= sent_ts + timedelta(seconds=20)
    )
    return [
        reply for reply in in_window if parse_json_object(reply.reply_text) is not None
    ]


@cache
def settled(tables):
    outcomes = {}
    for call, replies in waiting_calls(tables):
        if valid := replies_within_timeout(replies, call.sent_ts):
            latest = newest(valid)
            outcomes[call.call_id] = (
                len(valid),
                latest.message_id,
                read_entry(parse_json_object(latest.reply_text)),
            )
        else:
            outcomes[call.call_id] = (
                0,
                None,
                read_entry({"success": False, "error": {"type": "timeout"}}),
            )
    return outcomes


@expected
def reply_timeout(tables):
    return [
        (call_id, n == 0, n, message_id, entry.success, entry.error_type, entry.value)
        for call_id, (n, message_id, entry) in settled(tables).items()
    ]


@expected
def stream_reply_timeout(tables):
    return reply_timeout(tables)


@expected
def stream_latest_reply(tables):
    well_formed = (
        reply
        for reply in tables.extractor_replies
        if parse_json_object(reply.reply_text) is not None
    )
    latest = [
        (len(replies), newest(replies))
        for replies in group_by_key(well_formed, "topic").values()
    ]
    return [
        (reply.topic, n, reply.message_id, reply.published_ts, reply.reply_text)
        for n, reply in latest
    ]


def is_valid_date(text):
    try:
        return bool(date(*map(int, reversed(text.split("/")))))
    except ValueError:
        return False


@expected
def dispatch_extractors(tables):
    def dispatch_call(call):
        if not call.topic or not call.value_string:
            return "rejected", None, None, None, None
        if call.extractor == "totalWeight":
            success, error_type, value, *checks = expected_weight_reply(
                tables, call.value_string
            )
            return (
                "shipped",
                success,
                error_type,
                value,
                checks.count(False) if success else None,
            )
        if call.extractor == "deliveryDate":
            if date_match := re.search(r"\d\d/\d\d/\d{4}", call.value_string, re.ASCII):
                return (
                    "user",
                    True,
                    None,
                    date_match[0],
                    0 if is_valid_date(date_match[0]) else 1,
                )
            return "user", False, "field value", None, None
        entry = settled(tables)[call.call_id][2]
        return (
            "outside",
            entry.success,
            entry.error_type,
            entry.value,
            len(entry.failed) if entry.success else None,
        )

    return [(call.call_id, *dispatch_call(call)) for call in tables.extractor_calls]


@conditions
def extractor_latency(tables, rows):
    by_extractor = group_by_key(
        waiting_calls(tables), lambda call_replies: call_replies[0].extractor
    )
    assert sorted(row[0] for row in rows) == sorted(by_extractor)
    for extractor, n_calls, n_answered, n_slow, *quantiles in rows:
        calls = by_extractor[extractor]
        latencies = (
            min(reply.published_ts for reply in replies) - call.sent_ts
            for call, replies in calls
            if replies
        )
        delays = sorted(latency.total_seconds() for latency in latencies)
        assert (n_calls, n_answered, n_slow) == (
            len(calls),
            len(delays),
            sum(delay > 20 for delay in delays),
        )
        for prob, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (
                has_rank_near(delays, value, prob * n_answered, 0.005 * n_answered + 1)
                if delays
                else value is None
            )


def verdict(reply):
    if not isinstance(reply, dict):
        return "not an object"
    entry = read_entry(reply)
    if entry.success is None:
        return "success"
    if entry.success:
        validations = {
            "value": entry.value is not None,
            "checks": isinstance(reply.get("checks"), dict)
            and len(reply["checks"]) == len(entry.checks),
            "error": reply.get("error") is None,
        }
    else:
        has_error = None not in (entry.error_type, entry.error_description)
        validations = {
            "value": reply.get("value") is None,
            "checks": reply.get("checks") is None,
            "error": has_error,
        }
    return next((name for name, is_valid in validations.items() if not is_valid), "ok")


@expected
def validate_replies(tables):
    return [
        (*reply[:2], verdict(parse_json_object(reply.reply_text)))
        for reply in tables.extractor_replies
    ]


@expected
def validate_results(tables):
    def validate_result(result):
        if result is None:
            return "not an object", None, None, None
        names = result.get("extractedFields")
        if not isinstance(names, list) or not all(
            isinstance(name, str) for name in names
        ):
            return "no field list", None, None, None
        n_bad = sum(verdict(result.get(name)) != "ok" for name in set(names))
        n_unlisted = len(result.keys() - {*names, "extractedFields", "image_url"})
        return (
            "bad entry" if n_bad else "unlisted entry" if n_unlisted else "ok",
            len(set(names)),
            n_bad,
            n_unlisted,
        )

    return [
        (event.event_id, *validate_result(parse_json_object(event.file_text)))
        for event in tables.result_files
    ]


@cache
def versions(tables):
    """Group parseable result events by document ID."""
    complete = [
        event for event in tables.result_files if event.bucket_name and event.file_name
    ]
    return group_by_key(
        (e for e in complete if parse_json_object(e.file_text) is not None),
        lambda event: stem(event.file_name),
    )


def entries(event):
    result = parse_json_object(event.file_text)
    names = typed(result.get("extractedFields"), list) or []
    return {
        name: read_entry(result.get(name)) for name in names if isinstance(name, str)
    }


def weight_entry(event):
    return entries(event).get("total weight", read_entry(None))


def is_plain_success(entry):
    return bool(entry.success and re.fullmatch(r"[0-9]+(\.[0-9]*)?", entry.value or ""))


def is_trusted(entry):
    return (
        is_plain_success(entry)
        and entry.checks
        and not entry.failed
        and math.isfinite(float(entry.value))
    )


@expected
def read_result_json(tables):
    latest_ids = {newest(events).event_id for events in versions(tables).values()}
    return [
        (
            event.event_id,
            name,
            doc_id,
            event.event_id in latest_ids,
            *entry[:4],
            len(entry.checks),
            ",".join(entry.failed),
        )
        for doc_id, events in versions(tables).items()
        for event in events
        for name, entry in entries(event).items()
    ]


@expected
def result_field_history(tables):
    rows = []
    for doc_id, events in versions(tables).items():
        events = sorted(events, key=lambda event: (event.written_ts, event.event_id))
        states = [
            {name: (*e[:3], ",".join(e.failed)) for name, e in entries(event).items()}
            for event in events
        ]
        times = [*(event.written_ts for event in events), None]
        for field in set().union(*states):
            runs = groupby(
                enumerate(state.get(field) for state in states), key=itemgetter(1)
            )
            for revision, run in enumerate(
                (list(run) for state, run in runs if state), 1
            ):
                (start, state), n = run[0], len(run)
                rows.append(
                    (
                        doc_id,
                        field,
                        revision,
                        events[start].event_id,
                        times[start],
                        times[start + n],
                        n,
                        *state,
                    )
                )
    return rows


@expected
def stream_hourly_failures(tables):
    events = [event for events in versions(tables).values() for event in events]
    rows = []
    for hour, group in group_by_key(
        events, lambda e: e.written_ts.replace(minute=0, second=0, microsecond=0)
    ).items():
        if fields := [entry for event in group for entry in entries(event).values()]:
            successes = [bool(entry.failed) for entry in fields if entry.success]
            errors = [entry.error_type for entry in fields if entry.success is False]
            error_counts = map(errors.count, ("field name", "field value", "timeout"))
            rows.append(
                (hour, len(fields), len(successes), sum(successes), *error_counts)
            )
    return rows


@cache
def images_of(tables, doc_id):
    return [
        image.file_name
        for image in tables.image_objects
        if image.file_name.startswith(doc_id)
    ]


def get_unique_image(tables, doc_id):
    return images_of(tables, doc_id)[0] if len(images_of(tables, doc_id)) == 1 else None


@expected
def image_prefix_lookup(tables):
    rows = []
    for doc_id in {
        stem(event.file_name) for event in tables.result_files if event.file_name
    }:
        names = images_of(tables, doc_id)
        error = {0: "Image cannot be found", 1: None}.get(
            len(names), "Cannot reconcile filename to unique image"
        )
        rows.append(
            (
                doc_id,
                len(names),
                sum(stem(name) == doc_id for name in names),
                get_unique_image(tables, doc_id),
                error,
            )
        )
    return rows


def loaded(tables):
    return {
        doc: newest(events)
        for doc, events in versions(tables).items()
        if get_unique_image(tables, doc) is not None
    }


@expected
def load_tickets(tables):
    rows = []
    for doc_id, event in loaded(tables).items():
        image = get_unique_image(tables, doc_id)
        url = f"ticket-images/{image}"
        expiry_ts = event.written_ts + timedelta(minutes=30)
        ticket = json_matcher({**parse_json_object(event.file_text), "image_url": url})
        rows.append((doc_id, event.event_id, image, url, expiry_ts, ticket))
    return rows


@expected
def stream_load_tickets(tables):
    return [
        (doc_id, event, len(versions(tables)[doc_id]), *rest)
        for doc_id, event, _, *rest in load_tickets(tables)
    ]


@expected
def daily_ticket_totals(tables):
    rows = []
    for day, events in group_by_key(
        loaded(tables).values(), lambda event: event.written_ts.date()
    ).items():
        weights = [weight_entry(event) for event in events]
        n_failed = sum(entry.success is False for entry in weights)
        n_flagged = sum(bool(entry.success and entry.failed) for entry in weights)
        trusted = [float(entry.value) for entry in weights if is_trusted(entry)]
        rows.append(
            (day, len(events), n_failed, n_flagged, len(trusted), math.fsum(trusted))
        )
    return rows


@expected
def review_queue(tables):
    uploads = group_by_key(tables.name_mappings, lambda entry: stem(entry.mapped_name))
    rows = []
    for doc_id, events in versions(tables).items():
        names = get_unique_image(tables, doc_id), min(
            (entry.input_name for entry in uploads[doc_id]), default=None
        )
        for field, entry in entries(newest(events)).items():
            reasons = {
                "failed": entry.success is False,
                "broken": None in entry[:2],
                "flagged": entry.failed,
            }
            if reason := next(filter(reasons.get, reasons), None):
                rows.append(
                    (
                        doc_id,
                        field,
                        reason,
                        entry.error_type,
                        entry.value,
                        ",".join(entry.failed),
                        *names,
                    )
                )
    return rows


def current_weights(tables):
    return {
        doc_id: weight_entry(newest(events))
        for doc_id, events in versions(tables).items()
    }


@expected
def recheck_stored_weights(tables):
    rows = []
    for doc_id, entry in current_weights(tables).items():
        if is_plain_success(entry):
            old = entry.checks.get("extremeValueCheck")
            new = passes_extreme_value_check(tables, entry.value)
            rows.append((doc_id, entry.value, old, new, old != new))
    return rows


@expected
def reconcile_stages(tables):
    doc_ids_by_stage = (
        {stem(entry.mapped_name) for entry in tables.name_mappings},
        {stem(image.file_name) for image in tables.image_objects},
        {row.doc_id for row in tables.ocr_fields}
        | {stem(f[0]) for f in tables.kv_files if f[0].endswith(".csv")},
        set(versions(tables)),
    )
    rows = []
    for doc_id in set().union(*doc_ids_by_stage):
        flags = [doc_id in doc_ids for doc_ids in doc_ids_by_stage]
        last_stage = [
            stage
            for stage, flag in zip(
                ("upload", "ocr", "match", "load"), flags, strict=True
            )
            if flag
        ][-1]
        rows.append((doc_id, *flags, last_stage))
    return rows
