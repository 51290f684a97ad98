"""Synthetic rows with low-cardinality values, to cover combinations of ties, name collisions, nulls and malformed text."""

import json
import math
import random

from tests.odd_rows import HEADER, at, form_field

FIRST_ID = 10_000


def random_rows(seed, size=150):
    rng = random.Random(seed)
    ids = range(FIRST_ID, FIRST_ID + size)

    def one_of(*choices):
        return rng.choice(choices)

    def maybe_missing(value):
        return value if rng.random() < 0.9 else one_of(None, type(value)())

    def gen_text(fragments, max_count):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_count)))

    def gen_list(factory, max_count):
        return [factory() for _ in range(rng.randint(0, max_count))]

    def corrupt(text, fragments, probability):
        while rng.random() < probability:
            pos = rng.randint(0, len(text))
            text = text[:pos] + gen_text(fragments, 1) + text[pos + rng.randint(0, 1) :]
        return text

    def gen_timestamp():
        return at(rng.randint(-6, 6) * 10 + one_of(0, 0, 0, 1e-6, 3600))

    def gen_doc_id():
        return "k" + gen_text("kKé", 3)

    def gen_filename(*extensions):
        return gen_doc_id() + one_of(*extensions, *extensions, "", f".x{extensions[0]}")

    def gen_field():
        return one_of("total weight", "total weight", "net weight", "date", "Date")

    def gen_label():
        return corrupt(one_of(str, str.upper, str.title)(gen_field()), ":e İ", 0.5)

    def gen_value():
        return one_of(
            f"{rng.uniform(0, 6000):.3f}",
            gen_text(["1", "0", ".", ",", " ", "kg", "٣", "\n", "29/02/2023"], 6),
        )

    def gen_content_id():
        return rng.choice(ids[:25])

    def maybe_invalid(value):
        return (
            value
            if rng.random() < 0.85
            else one_of(None, True, False, 0, "true", "{}", [], {}, {"type": 1})
        )

    def gen_reply():
        checks = {
            check: maybe_invalid(rng.random() < 0.8)
            for check in gen_list(lambda: one_of("extremeValueCheck", "a", "B"), 3)
        }
        error = {
            "type": maybe_invalid(one_of("timeout", "field name", "field value")),
            "description": maybe_invalid("no"),
        }
        values = one_of(
            (True, None, gen_value(), checks),
            (True, None, gen_value(), checks),
            (False, error, None, None),
        )
        items = zip(("success", "error", "value", "checks"), values, strict=True)
        return maybe_invalid(
            {key: maybe_invalid(value) for key, value in items if rng.random() < 0.95}
        )

    def gen_result():
        entries = {field: gen_reply() for field in gen_list(gen_field, 3)}
        extras = {
            key: maybe_invalid("x")
            for key in gen_list(lambda: one_of("image_url", "date"), 1)
        }
        return {
            "extractedFields": maybe_invalid(
                [maybe_invalid(field) for field in entries]
            ),
            **entries,
            **extras,
        }

    def to_fuzzed_json(document):
        serialized = json.dumps(
            document, indent=one_of(None, 1), ensure_ascii=one_of(True, False)
        )
        return corrupt(serialized + one_of("", "", " \n"), '{}[]",:\\ 1e\t', 0.2)

    def gen_csv():
        lines = gen_list(
            lambda: f'{rng.randint(0, 3)},{gen_label()},0.5,"{gen_value()}",{one_of("", "1")}',
            5,
        )
        return corrupt(one_of("\n", "\r\n").join([HEADER, *lines, ""]), '",\r\n', 0.4)

    def gen_page():
        return maybe_missing(
            {
                "form_fields": maybe_missing(
                    gen_list(
                        lambda: maybe_missing(
                            form_field(gen_label() + "\n", maybe_missing(gen_value()))
                        ),
                        3,
                    )
                )
            }
        )

    def gen_messages(factory):
        rows = [(row_id, *factory(), gen_timestamp()) for row_id in ids]
        return rows + rng.choices(rows, k=size // 5)

    def gen_unique_rows(factory, n_key_cols=1):
        return list(
            {row[:n_key_cols]: row for row in (factory() for _ in ids)}.values()
        )

    def gen_task():
        queue = one_of("ocr", "match", "match_csv")
        fields = dict(
            gen_list(
                lambda: (
                    gen_field(),
                    maybe_missing(one_of("totalWeight", "totalWeight", "far")),
                ),
                3,
            )
        )
        return (
            queue,
            maybe_missing("b"),
            maybe_missing(gen_filename(".png" if queue == "ocr" else ".csv")),
            list(fields.items()),
        )

    def gen_call():
        return (
            one_of("totalWeight", "deliveryDate", "far", "away"),
            maybe_missing(gen_doc_id()),
            maybe_missing(gen_value()),
        )

    def gen_ocr_field():
        return (
            maybe_missing(gen_label()),
            maybe_missing(rng.randint(0, 10) / 10),
            maybe_missing(gen_value()),
            0.5,
        )

    ocr_rows = gen_unique_rows(
        lambda: (gen_doc_id(), rng.randint(-2, 5) * one_of(1, 300), *gen_ocr_field()),
        n_key_cols=2,
    )
    return {
        "upload_events": gen_messages(
            lambda: map(
                maybe_missing, ("b", gen_filename(".png", ".jpg"), gen_content_id(), 1)
            )
        ),
        "name_mappings": gen_unique_rows(
            lambda: (gen_filename(".png"), gen_filename(".png", ".jpg"))
        )[: size // 5],
        "image_objects": gen_unique_rows(
            lambda: (gen_filename(".png", ".jpg"), gen_content_id(), 1, gen_timestamp())
        )[: size // 5],
        "task_requests": gen_messages(gen_task),
        "ocr_responses": [
            (content_id, maybe_missing(gen_list(gen_page, 3)))
            for content_id in ids[:20]
        ],
        "kv_files": gen_unique_rows(
            lambda: (gen_filename(".csv"), gen_csv(), gen_timestamp())
        ),
        "ocr_fields": ocr_rows + rng.choices(ocr_rows, k=size // 5),
        "extractor_calls": gen_messages(gen_call),
        "extractor_replies": gen_messages(
            lambda: (gen_doc_id(), to_fuzzed_json(gen_reply()))
        ),
        "result_files": gen_messages(
            lambda: (
                maybe_missing("b"),
                maybe_missing(gen_filename(".json")),
                maybe_missing(to_fuzzed_json(gen_result())),
            )
        ),
        "labelled_fields": [
            (row_id, gen_doc_id(), *gen_ocr_field(), maybe_missing(gen_field()))
            for row_id in ids
        ],
        "reference_weights": [
            (maybe_missing(one_of(1000.0, math.nan, rng.lognormvariate(7, 1))),)
            for _ in ids
        ],
        "match_replies": gen_messages(
            lambda: (f"{one_of('far', '')}_{gen_doc_id()}", to_fuzzed_json(gen_reply()))
        ),
    }
