"""Reference implementations of the upload, OCR, field matching and extraction jobs."""

import re
from collections import Counter, namedtuple
from functools import cache
from operator import attrgetter

from tests.brute_force.basics import (
    RATES,
    conditions,
    passes_decimal_check,
    edits,
    expected,
    extension,
    group_by_key,
    parse_json_object,
    likelihood,
    newest,
    extract_number,
    ratio,
    reply_json,
    stem,
    expected_weight_reply,
)
from tests.brute_force.messages import read_entry, replies_within_timeout
from tests.comparing import PredicateMatcher, numeric_suffix_matcher, json_matcher

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
HEADER = ",Field Name,Field Name Confidence,Field Value,Field Value Confidence\n"

Record = namedtuple(
    "Record", "row_idx field_name field_name_conf field_value field_value_conf"
)
Request = namedtuple("Request", "doc_id field extractor field_pos task")
Match = namedtuple(
    "Match", "outcome likelihood posterior row_idx value_string ranked total"
)


def is_image(name):
    return bool(name) and extension(name) in ("png", "jpg", "jpeg")


def mime_type(name):
    return "image/png" if extension(name) == "png" else "image/jpeg"


@cache
def mapping(tables):
    return dict(tables.name_mappings)


@cache
def uploads_by_name(tables):
    return dict(
        group_by_key(
            (event for event in tables.upload_events if is_image(event.file_name)),
            "file_name",
        )
    )


def generated_name_matcher(name):
    return PredicateMatcher(
        lambda actual: re.fullmatch(
            rf"{UUID_PATTERN}\.{re.escape(extension(name))}", actual
        ),
        f"fresh for {name}",
    )


def mapped_name(tables, name):
    return mapping(tables).get(name, generated_name_matcher(name))


@expected
def receive_images(tables):
    def build_response(name):
        if not name:
            return (
                None,
                400,
                "name is not provided. Make sure you have property name in the request",
                None,
                None,
            )
        if not is_image(name):
            return (
                extension(name),
                400,
                f"File format {extension(name)} is not supported",
                None,
                None,
            )
        return (
            extension(name),
            204,
            "Ok",
            mapping(tables).get(name),
            mapped_name(tables, name),
        )

    return [
        (event.event_id, event.file_name, *build_response(event.file_name))
        for event in tables.upload_events
    ]


@expected
def stream_receive_images(tables):
    name_map, rows = mapping(tables), []
    for name in name_map.keys() | uploads_by_name(tables).keys():
        events = uploads_by_name(tables).get(name, [])
        latest_id = newest(events).event_id if events else None
        rows.append(
            (
                name,
                name not in name_map,
                name_map.get(name),
                mapped_name(tables, name),
                len(events),
                latest_id,
            )
        )
    return rows


@expected
def import_name_mapping(tables):
    return [(name, mapped, stem(mapped)) for name, mapped in tables.name_mappings]


@expected
def image_catalog(tables):
    stem_counts = Counter(stem(image.file_name) for image in tables.image_objects)
    return [
        (
            name,
            stem(name),
            extension(name),
            is_image(name),
            mime_type(name),
            size,
            updated,
            stem_counts[stem(name)],
        )
        for name, _, size, updated in tables.image_objects
    ]


@expected
def upsert_image_catalog(tables):
    name_map = mapping(tables)
    entries = {
        (False, image.file_name): (image.file_name, "kept", *image[1:])
        for image in tables.image_objects
    }
    accepted = [event for event in tables.upload_events if is_image(event.file_name)]
    by_entry = group_by_key(
        accepted,
        lambda e: (e.file_name not in name_map, name_map.get(e.file_name, e.file_name)),
    )
    for key, events in by_entry.items():
        event = newest(events)
        if key not in entries or event.event_ts >= entries[key][-1]:
            action = "replaced" if key in entries else "inserted"
            entries[key] = (mapped_name(tables, event.file_name), action, *event[3:])
    return [key + entry for key, entry in entries.items()]


@expected
def repair_name_collisions(tables):
    return [
        (
            name,
            mapped,
            len(stem_group),
            rank > 0,
            generated_name_matcher(name) if rank else mapped,
        )
        for stem_group in group_by_key(
            tables.name_mappings, lambda entry: stem(entry.mapped_name)
        ).values()
        for rank, (name, mapped) in enumerate(sorted(stem_group))
        if len(stem_group) > 1
    ]


@expected
def overwritten_uploads(tables):
    rows = []
    for name, events in uploads_by_name(tables).items():
        content_ids = {e.content_id for e in events} - {None}
        times = [e.event_ts for e in events]
        latest = newest(events)
        if len(content_ids) > 1:
            rows.append(
                (
                    name,
                    len(events),
                    len(content_ids),
                    min(times),
                    max(times),
                    latest.event_id,
                    latest.content_id,
                )
            )
    return rows


@expected
def duplicate_uploads(tables):
    rows = []
    for content_id, events in group_by_key(
        map(newest, uploads_by_name(tables).values()), "content_id"
    ).items():
        if content_id is not None and len(events) > 1:
            first = min(events, key=lambda event: (event.event_ts, event.event_id))
            rows += [
                (
                    e.file_name,
                    e.event_id,
                    content_id,
                    len(events),
                    first.file_name,
                    e != first,
                )
                for e in events
            ]
    return rows


@cache
def responses(tables):
    """Flatten the OCR responses into a list of (page, record) pairs per content id."""

    def get_text_and_confidence(element):
        text = ((element or {}).get("text_anchor") or {}).get("content") or ""
        return text.strip().replace("\n", " "), (element or {}).get("confidence") or 0.0

    flattened = {}
    for content_id, pages in tables.ocr_responses:
        fields_by_page = [(page or {}).get("form_fields") or [] for page in pages or []]
        form_fields = [
            (page, field or {})
            for page, page_fields in enumerate(fields_by_page)
            for field in page_fields
        ]
        flattened[content_id] = [
            (
                page,
                Record(
                    row_idx,
                    *get_text_and_confidence(field.get("field_name")),
                    *get_text_and_confidence(field.get("field_value")),
                ),
            )
            for row_idx, (page, field) in enumerate(form_fields)
        ]
    return flattened


@expected
def flatten_ocr(tables):
    return [
        (content_id, row.row_idx, page, *row[1:])
        for content_id, rows in responses(tables).items()
        for page, row in rows
    ]


@expected
def write_kv_csv(tables):
    def round_trip_matcher(rows):
        expected_rows = [
            tuple(None if cell == "" else cell for cell in row) for _, row in rows
        ]
        return PredicateMatcher(
            lambda text: text.startswith(HEADER)
            and text[-1] == "\n"
            and parse_csv_records(text) == expected_rows,
            expected_rows,
        )

    return [
        (content_id, f"{content_id}.csv", len(rows), round_trip_matcher(rows))
        for content_id, rows in responses(tables).items()
    ]


def first_missing(task):
    required = {
        "bucket": task.bucket_name,
        "name": task.file_name,
        "fields": task.field_map,
    }
    return next((name for name, value in required.items() if not value), None)


@cache
def ocr_outcomes(tables):
    """Return (task, error, rows, is_current) for each OCR task."""
    content_ids = {image.file_name: image.content_id for image in tables.image_objects}
    outcomes = []
    for task in group_by_key(tables.task_requests, "queue_name")["ocr"]:
        rows = responses(tables).get(content_ids.get(task.file_name))
        not_found = (
            "image"
            if task.file_name not in content_ids
            else "ocr" if rows is None else None
        )
        outcomes.append((task, first_missing(task) or not_found, rows))
    successes = group_by_key(
        (task for task, error, _ in outcomes if not error),
        lambda task: stem(task.file_name),
    )
    current_task_ids = {newest(tasks).task_id for tasks in successes.values()}
    return [
        (task, error, rows, task.task_id in current_task_ids)
        for task, error, rows in outcomes
    ]


@expected
def process_images(tables):
    return [
        (
            (task.task_id, 400, error, None, None, None, False)
            if error
            else (
                task.task_id,
                204,
                None,
                mime_type(task.file_name),
                f"{stem(task.file_name)}.csv",
                len(rows),
                is_current,
            )
        )
        for task, error, rows, is_current in ocr_outcomes(tables)
    ]


@expected
def stream_process_images(tables):
    current = [
        (task, rows) for task, _, rows, is_current in ocr_outcomes(tables) if is_current
    ]
    return [
        (stem(task.file_name), row.row_idx, task.task_id, *row[1:])
        for task, rows in current
        for _, row in rows
    ]


def split_csv(text):
    """Parse CSV text character by character and return the cells of each non-empty line."""
    lines, cells, state, i = [], [""], "line start", 0
    while i < len(text):
        character, pair = text[i], text[i : i + 2]
        if state == "quoted":
            if character != '"' or pair == '""':
                cells[-1] += character
                i += pair == '""'
            else:
                state = "plain"
        elif character == "\n" or pair == "\r\n":
            lines += [cells] * (state != "line start")
            cells, state = [""], "line start"
        elif character == ",":
            cells, state = [*cells, ""], "cell start"
        elif character == '"' and state != "plain":
            state = "quoted"
        else:
            cells[-1], state = cells[-1] + character, "plain"
        i += 1
    return lines + [cells] * (state != "line start")


def parse_csv_records(text):
    """Parse the records after the header, returning None in place of each malformed record."""

    def parse_number(cell, numeric_type):
        if set(cell) - set("0123456789+-.eE"):
            raise ValueError(cell)
        return numeric_type(cell)

    def parse_record(cells):
        try:
            row_idx, name, name_conf, value, value_conf = cells
            name_conf, value_conf = (
                parse_number(cell, float) if cell else None
                for cell in (name_conf, value_conf)
            )
            record = Record(
                parse_number(row_idx, int),
                name or None,
                name_conf,
                value or None,
                value_conf,
            )
        except ValueError:
            return None
        return record if -(2**31) <= record.row_idx < 2**31 else None

    return [parse_record(cells) for cells in split_csv(text)[1:]]


@cache
def csv_files(tables):
    return {
        file.file_name: parse_csv_records(file.file_text)
        for file in tables.kv_files
        if file.file_name.endswith(".csv")
    }


@expected
def read_kv_csv(tables):
    return [
        (name, stem(name), *record)
        for name, records in csv_files(tables).items()
        for record in set(records) - {None}
    ]


@expected
def stream_ingest_kv_files(tables):
    rows = []
    for name, records in csv_files(tables).items():
        n_rows = len(set(records) - {None})
        n_malformed = records.count(None)
        rows.append(
            (name, stem(name), n_rows, len(records) - n_rows - n_malformed, n_malformed)
        )
    return rows


@cache
def requests(tables, queue="match"):
    valid_tasks = [
        task
        for task in tables.task_requests
        if task.queue_name == queue and not first_missing(task)
    ]
    latest_tasks = map(
        newest, group_by_key(valid_tasks, lambda task: stem(task.file_name)).values()
    )
    return [
        Request(stem(task.file_name), field, extractor, position, task)
        for task in latest_tasks
        for position, (field, extractor) in enumerate(task.field_map)
    ]


@cache
def scanned(tables):
    return dict(group_by_key(tables.ocr_fields, "doc_id"))


def match(rows, field, means=RATES, thresholds=(0.1, 0.7)):
    scored = [
        (likelihood(row.field_name, field, means), row)
        for row in rows
        if row.field_name
    ]
    ranked = sorted(scored, key=lambda pair: (-pair[0], pair[1].row_idx))
    total = sum(score for score, _ in ranked)
    max_likelihood, best_row = ranked[0] if ranked else (0.0, None)
    posterior = ratio(max_likelihood, total)
    if max_likelihood < thresholds[0]:
        return Match("absent", max_likelihood, posterior, None, None, ranked, total)
    if posterior < thresholds[1]:
        return Match("ambiguous", max_likelihood, posterior, None, None, ranked, total)
    return Match(
        "matched",
        max_likelihood,
        posterior,
        best_row.row_idx,
        best_row.field_value,
        ranked,
        total,
    )


@cache
def matches(tables):
    return [
        (request, match(scanned(tables).get(request.doc_id, []), request.field))
        for request in requests(tables)
    ]


@expected
def requested_fields(tables):
    return [(*request[:4], request.task.task_id) for request in requests(tables)]


@expected
def label_likelihoods(tables):
    pairs = {
        (request.field, row.field_name.lower())
        for request, result in matches(tables)
        for _, row in result.ranked
    }
    return [
        (field, label, *edits(label, field), likelihood(label, field))
        for field, label in pairs
    ]


@expected
def candidate_posteriors(tables):
    return [
        (*request[:2], row.row_idx, score, ratio(score, result.total))
        for request, result in matches(tables)
        for score, row in result.ranked
    ]


@expected
def match_fields(tables):
    return [(*request[:2], *result[:5]) for request, result in matches(tables)]


@expected
def match_fields_per_char(tables):
    rows = []
    for request, baseline in matches(tables):
        means = [rate * len(request.field) / 12 for rate in RATES]
        result = match(scanned(tables).get(request.doc_id, []), request.field, means)
        rows.append((*request[:2], result.outcome, baseline.outcome, *result[1:5]))
    return rows


@conditions
def match_fields_approx(tables, rows):
    exact_results = {request[:2]: result for request, result in matches(tables)}
    assert sorted(row[:2] for row in rows) == sorted(exact_results)
    for doc_id, field, is_found, row_idx, value_string, posterior, outcome in rows:
        result = exact_results[doc_id, field]
        assert is_found == (result.likelihood >= 0.1)
        if is_found:
            best_row = result.ranked[0][1]
            assert (row_idx, value_string) == (best_row.row_idx, best_row.field_value)
            assert abs(posterior - result.posterior) <= 0.01 and posterior <= 1
            assert outcome == ("ambiguous" if posterior < 0.7 else "matched")
        else:
            assert (row_idx, value_string, posterior, outcome) == (
                None,
                None,
                None,
                "absent",
            )


@expected
def review_candidates(tables):
    return [
        (
            *request[:2],
            rank,
            result.outcome,
            row.row_idx,
            row.field_name,
            row.field_value,
            score,
            score / result.total,
        )
        for request, result in matches(tables)
        for rank, (score, row) in enumerate(result.ranked[:3], 1)
        if result.outcome != "matched" and score > 0
    ]


@expected
def near_miss_labels(tables):
    absent = [
        (request.field, result)
        for request, result in matches(tables)
        if result.outcome == "absent"
    ]
    n_absent = Counter(field for field, _ in absent)
    near_miss_counts = Counter(
        (field, result.ranked[0][1].field_name.lower())
        for field, result in absent
        if result.likelihood
    )
    return [
        (
            field,
            label,
            n,
            n / n_absent[field],
            sum(edits(label, field)),
            likelihood(label, field),
        )
        for (field, label), n in near_miss_counts.items()
    ]


@expected
def guess_total_weight(tables):
    rows = []
    for doc_id, ocr_rows in scanned(tables).items():
        result = match(ocr_rows, "total weight")
        if result.likelihood:
            best_row = result.ranked[0][1]
            value = extract_number(best_row.field_value)
            rows.append(
                (
                    doc_id,
                    best_row.row_idx,
                    best_row.field_name,
                    best_row.field_value,
                    result.posterior,
                    value,
                )
            )
    return rows


@expected
def extract_numbers(tables):
    def build_number_columns(value):
        if value is None:
            return None, None, None
        return (
            value,
            None if float(value) == float("inf") else float(value),
            passes_decimal_check(value),
        )

    return [
        (
            row.doc_id,
            row.row_idx,
            *build_number_columns(extract_number(row.field_value)),
        )
        for row in tables.ocr_fields
    ]


def resolve_field(tables, result, extractor="totalWeight"):
    if result.outcome != "matched":
        return False, "field name", None, None, None
    if extractor != "totalWeight":
        return False, "timeout", None, None, None
    return expected_weight_reply(tables, result.value_string)


@cache
def resolved(tables):
    return [
        (request, result, resolve_field(tables, result, request.extractor))
        for request, result in matches(tables)
    ]


@expected
def extract_document_fields(tables):
    return [
        (*request[:2], result.likelihood, result.posterior, *reply)
        for request, result, reply in resolved(tables)
    ]


@expected
def stream_extract_fields(tables):
    return [
        (*request[:2], request.task.task_id, *reply)
        for request, _, reply in resolved(tables)
    ]


@expected
def extract_fields_from_csv(tables):
    rows = []
    for request in requests(tables, "match_csv"):
        if request.task.file_name in csv_files(tables):
            result = match(
                set(csv_files(tables)[request.task.file_name]) - {None}, request.field
            )
            rows.append(
                (
                    *request[:2],
                    result.likelihood,
                    result.posterior,
                    *resolve_field(tables, result, request.extractor),
                )
            )
    return rows


def entry_json(request, result, reply):
    if result.outcome == "absent":
        prefix = "No extracted field name with sufficiently high likelihood. Threshold: 0.1. Actual: "
        return reply_json(reply, numeric_suffix_matcher(prefix, result.likelihood))
    if result.outcome == "ambiguous":
        prefix = "Maximum a posteriori field name does not meet likelihood threshold. Threshold: 0.7. Actual: "
        return reply_json(reply, numeric_suffix_matcher(prefix, result.posterior))
    if reply[1] == "timeout":
        prefix = "Field value match function did not terminate within specified timeout. Timeout: 20.0. Function Name: "
        return reply_json(reply, prefix + (request.extractor or ""))
    return reply_json(reply)


@expected
def write_result_json(tables):
    rows = []
    for doc_id, fields in group_by_key(
        resolved(tables), lambda field: field[0].doc_id
    ).items():
        payload = {field[0].field: entry_json(*field) for field in fields}
        payload["extractedFields"] = [request.field for request, _, _ in fields]
        rows.append(
            (
                doc_id,
                f"{doc_id}.json",
                len(fields),
                sum(reply[0] for *_, reply in fields),
                json_matcher(payload),
            )
        )
    return rows


def merged_fields(tables):
    """Yield each request with its match result, topic and latest reply id (if any), outcome and stored entry."""
    replies_by_topic = group_by_key(tables.match_replies, "topic")
    for request, result, reply in resolved(tables):
        topic = None
        message_id = None
        outcome = reply[:3]
        entry = entry_json(request, result, reply)
        if result.outcome == "matched" and request.extractor not in (
            None,
            "totalWeight",
        ):
            topic = f"{request.extractor}_{request.doc_id}"
            if replies := replies_within_timeout(
                replies_by_topic[topic], request.task.enqueued_ts
            ):
                message_id = newest(replies).message_id
                entry = parse_json_object(newest(replies).reply_text)
                outcome = attrgetter("success", "error_type", "value")(
                    read_entry(entry)
                )
        yield request, result, topic, message_id, outcome, entry


@expected
def call_outside_extractors(tables):
    return [
        (*request[:3], topic, result.value_string, message_id is None, *outcome)
        for request, result, topic, message_id, outcome, _ in merged_fields(tables)
        if topic
    ]


@expected
def stream_merge_outside_replies(tables):
    return [
        (
            *request[:2],
            request.task.task_id,
            topic,
            message_id,
            *outcome,
            json_matcher(entry),
        )
        for request, _, topic, message_id, outcome, entry in merged_fields(tables)
    ]


@expected
def backfill_new_field(tables):
    stored = {request[:2]: (False, *reply) for request, _, reply in resolved(tables)}
    for doc_id, ocr_rows in scanned(tables).items():
        stored.setdefault(
            (doc_id, "net weight"),
            (True, *resolve_field(tables, match(ocr_rows, "net weight"))),
        )
    return [key + row for key, row in stored.items()]


@expected
def uploads_to_tickets(tables):
    name_map, rows = mapping(tables), []
    catalog_names = {image.file_name for image in tables.image_objects}
    catalog_names |= {
        name_map[name] for name in uploads_by_name(tables) if name in name_map
    }
    for name, events in uploads_by_name(tables).items():
        event = newest(events)
        if event.content_id in responses(tables):
            is_ambiguous = (
                name in name_map
                and sum(
                    image.startswith(stem(name_map[name])) for image in catalog_names
                )
                > 1
            )
            result = match(
                [row for _, row in responses(tables)[event.content_id]], "total weight"
            )
            outcome = "ambiguous image" if is_ambiguous else "loaded", *resolve_field(
                tables, result
            )
        else:
            outcome = "no ocr", None, None, None, None, None
        rows.append((name, event.event_id, mapped_name(tables, name), *outcome))
    return rows


@expected
def stream_uploads_to_tickets(tables):
    return uploads_to_tickets(tables)
