"""Edge-case rows for every input table. All data, including the malformed files, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

HEADER = ",Field Name,Field Name Confidence,Field Value,Field Value Confidence"
WEIGHT_FIELDS = [("total weight", "totalWeight")]


def at(seconds):
    return datetime(2025, 3, 9, 23, 59, 40, tzinfo=UTC) + timedelta(seconds=seconds)


def form_field(label, value, confidence=0.5):
    texts = {"field_name": label, "field_value": value}
    return {
        key: {"text_anchor": {"content": text}, "confidence": confidence}
        for key, text in texts.items()
    }


def success(value, **checks):
    return {"success": True, "error": None, "value": value, "checks": checks}


def failure(error_type):
    return {
        "success": False,
        "error": {"type": error_type, "description": "no"},
        "value": None,
        "checks": None,
    }


def result(entry, **extra_fields):
    return json.dumps(
        {"extractedFields": ["total weight"], "total weight": entry, **extra_fields}
    )


def with_ids_and_duplicates(rows):
    """Prepend sequential ids starting at 1, then append duplicates of the first two rows to simulate redelivery."""
    rows = [(row_id, *row) for row_id, row in enumerate(rows, 1)]
    return rows + rows[:2]


EDGE_CASE_NAMES = [
    "png",
    ".png",
    "a.b.jpg",
    "A.JPG",
    " pad.jpg",
    "pad.jpg ",
    "dot.",
    "",
    None,
    "ü/伝票 📎.jpeg",
    "%s.%d",
]

UPLOADS = [
    ("in", "again.jpg", 1, 10, at(5)),
    (None, "again.jpg", 2, None, at(5)),
    ("in", "again.jpg", 3, 10, at(-9000)),
    ("in", "vanishes.png", 1, 10, at(1)),
    ("in", "vanishes.png", None, 10, at(2)),
    ("in", "twin 1.jpg", 1, 10, at(0)),
    ("in", "twin 2.jpg", 2, 10, at(0)),
    ("in", "stale.jpg", 3, 10, at(-1)),
    ("in", "short.jpg", 1, 10, at(0)),
    ("in", "longer.jpg", 4, 10, at(99)),
    ("in", "unread.jpg", 404, 10, at(0)),
    ("in", "x" * 900 + ".jpg", 5, 10, at(0)),
    *(("in", name, 2, 0, at(3)) for name in EDGE_CASE_NAMES),
]

MAPPINGS = [
    ("twin 1.jpg", "twin.jpg"),
    ("twin 2.jpg", "twin.jpg"),
    ("Twin 2.jpg", "twin.png"),
    ("￮", "wide"),
    ("📎", "wide.b.png"),
    ("stale.jpg", "stale.jpg"),
    ("short.jpg", "late_1.jpg"),
    ("longer.jpg", "late_1b.jpg"),
    ('say "hi",\\\t\n.tar.gz', "a_1.png"),
    ("", ""),
]

IMAGE_NAMES = [
    "twin.jpg",
    "stale.jpg",
    "a_1.png",
    "a_1b.jpg",
    "A_1.png",
    "ax1.png",
    "two.jpg",
    "two.png",
    "bare",
]
IMAGE_NAMES += [
    "../up.png",
    "_é%41:.jpeg",
    "y" * 400 + ".png",
    *(f"r{i:02}.jpg" for i in range(40)),
]
IMAGES = [(name, i % 6 + 1, i, at(0)) for i, name in enumerate(IMAGE_NAMES)]

RESPONSES = [
    (
        1,
        [
            {
                "form_fields": [
                    form_field(" Total Weight:　\n", "1,200.500 kg\n"),
                    form_field("Date", "x"),
                ]
            }
        ],
    ),
    (
        2,
        [
            None,
            {"form_fields": None},
            {"form_fields": []},
            {"form_fields": [form_field("total\nweight", " none ")]},
        ],
    ),
    (3, None),
    (4, []),
    (
        5,
        [
            {
                "form_fields": [
                    None,
                    {
                        "field_name": None,
                        "field_value": {"text_anchor": None, "confidence": None},
                    },
                ]
            },
            {
                "form_fields": [form_field('"a", b\r\nc', "\\  \r z", 1e-7)] * 2
                + [form_field(None, "​ \t")]
            },
        ],
    ),
]

KV_TEXTS = {
    "empty.csv": "",
    "header.csv": HEADER,
    "blank first.csv": f"\n\r\n{HEADER}\r\n\r\n0,Total Weight,0.5,00120.500,.5\r\n1,Qty,1e-3,7,5.\r\n",
    "quotes.v2.csv": f'{HEADER}\n0,"a""b"c"d,,"x,\r\ny",\n1,"",+1,"""",-0.25\n2,a\rb,1,\\,1\n3,NA,1,null,"1',
    "open.csv": f'{HEADER}\n0,total weight,1,5,1\n1,"never closed,1,2,1\n2,x,1,2,1\n',
    "bad.csv": f'{HEADER}\n""\n \n,,,,\n1,a,1,b\n1,a,1,b,1,\n1.0,a,1,b,1\n2147483648,a,1,b,1\n1,a,NaN,b,1\n1,a,1d,b,1'
    '\n٣,a,1,b,1\n-2147483648,a,1,b,1\n1,a,1,b,"1\n"\n1,a,1,b\n1,a,1,b,1\r',
    "shared.csv": f"{HEADER}\n0,total weight,0.5,9,1\n0,total weight,0.6,9,1\n",
    "repeated.csv": f'{HEADER}\n0,total weight,0.5,9,1\n00,"total weight",0.50,9,1\n',
    "long.csv": f'{HEADER}\n0,total weight,1,"' + '""7,' * 8000 + '",1\n',
    "upper.CSV": f"{HEADER}\n0,total weight,1,5,1\n",
}

DOCUMENTS = {
    "exact": [
        ("TOTAL WEIGHT", "-1,2 5.kg"),
        ("Net Weight:", "٣٤٥.６７８"),
        ("Date", "29/02/2024"),
    ],
    "tied": [
        ("Total Weight", "1"),
        ("total weight", "2"),
        ("total weight:", None),
        ("tota", "3"),
    ],
    "blank": [(None, "1"), ("", "2")],
    "far": [("z" * 600, "1")],
    "valueless": [("total weight", None), ("net weight", ""), ("tare weight", "m³")],
    "huge": [("total weight", "9" * 400), ("net weight", " " * 20000 + "0 07.")],
    "greek": [("İΣ ΟΔΟΣ", "1.234,56"), ("t́оtal weight📎", "-5e3")],
    "": [("total weight", "14/03/2025")],
    "chain": [
        (label, "1")
        for label in (
            "q",
            "j",
            "qq",
            "qqj",
            "qjj",
            "jjj",
            "jjjj",
            "ab",
            "ba",
            "w" * 70,
            "w" * 71,
        )
    ],
}
OCR_ROWS = [
    *(
        (doc, i, label, None, value, 0.5)
        for doc, rows in DOCUMENTS.items()
        for i, (label, value) in enumerate(rows)
    ),
    *(
        ("spread", i, "total weigh", 0.5, str(i), 0.5)
        for i in (-(2**31), -1, 511, 512, 70000, 2**31 - 1)
    ),
    ("only late", 5000, "total weight", 0.5, "800.000", 0.5),
    ("only late", 9000, None, 0.5, "1", 0.5),
    ("drowned", 3, "total weight", 0.5, "800.000", 0.5),
    *(("drowned", i, "tot_____ight", 0.5, "1", 0.5) for i in range(10, 1500)),
]

MANY_FIELDS = [
    *WEIGHT_FIELDS,
    ("net weight", "totalWeight"),
    ("tare weight", "totalWeight"),
    ("date", None),
    ("Total Weight", "totalweight"),
    ("", "totalWeight"),
    ("extractedFields", "totalWeight"),
    ('we"ird\\.', "x"),
]
TASKS = [
    *(
        ("match", "b", f"{doc}.csv", MANY_FIELDS, at(0))
        for doc in (*DOCUMENTS, "spread", "only late", "gone")
    ),
    ("match", "b", "drowned", MANY_FIELDS, at(0)),
    ("match", "b", "drowned.v2.csv", WEIGHT_FIELDS, at(0)),
    ("match", "b", "drowned.csv", MANY_FIELDS, at(-1)),
    *(
        ("ocr", "b", name, WEIGHT_FIELDS, at(0))
        for name in (*IMAGE_NAMES[:12], "nowhere.png")
    ),
    *(
        ("match_csv", "b", name, WEIGHT_FIELDS, at(0))
        for name in (*KV_TEXTS, "gone.csv")
    ),
    ("match_csv", "b", "open.v2.csv", WEIGHT_FIELDS, at(1)),
    *(
        (queue, bucket, name, fields, at(9))
        for queue in ("ocr", "match", "match_csv", "Match")
        for bucket, name, fields in (
            ("", "exact.csv", WEIGHT_FIELDS),
            (" ", "", None),
            (None, None, []),
            ("b", "two.png", []),
        )
    ),
]

VALUE_TEXTS = [
    "1200.123",
    "1200.",
    "01967.12",
    "5.0000 KG",
    "no. digits",
    " ",
    "",
    None,
]
VALUE_TEXTS += ["9" * 400, "１２.٣٤٥", "𝟗𝟗𝟗", "0"]
DATE_TEXTS = [
    "x131/12/20245",
    "29/02/1900",
    "29/02/2000",
    "01/01/0000",
    "10/10/1582",
    "1/1/2025",
    "٠١/٠١/٢٠٢٥",
]
CALL_SECONDS = (-30, -20.000001, -20, -7, 0, 0, 0.000001, 19, 21, 41, 9999)
CALLS = [
    *(
        ("totalWeight", "t", text, at(0))
        for text in (*VALUE_TEXTS, "1000000000", "1000000000.5", "5 Kg")
    ),
    ("totalWeight", "", "12", at(0)),
    *(("deliveryDate", "date", text, at(0)) for text in DATE_TEXTS),
    *(("outside", "busy", "x", at(seconds)) for seconds in CALL_SECONDS),
    ("outside", "slow", "x", at(-90000)),
    ("outside", "busy", None, at(1)),
    ("unheard", "Busy", "x", at(1)),
    ("outside", None, "x", at(1)),
]

REPLY_TEXTS = [
    *(
        "",
        "null",
        "[]",
        '"{}"',
        "{}",
        " {\n} ",
        "{} x",
        "{}{}",
        "{}]",
        "{},1",
        "{'success': true}",
        '{"a": NaN}',
    ),
    '{"success": false, "success": true, "value": 1, "value": "2", "checks": {"a": true, "a": false}}',
    '{"Success": true, "success": "true", "value": "null", "error": "{\\"type\\": \\"x\\"}"}',
    json.dumps(success("1")),
    json.dumps(success("1", a=False, b="false", c=None, d=0)),
    json.dumps({**success("1"), "checks": []}),
    json.dumps({**success("1", a=False), "error": {}}),
    json.dumps(failure("field value")),
    json.dumps({**failure("x"), "value": False}),
    json.dumps({**failure("x"), "checks": {}}),
    json.dumps(failure(7)),
]
CALLS += [("outside", f"form {i}", "x", at(0)) for i in range(len(REPLY_TEXTS))]
REPLIES = [
    *(
        ("busy", json.dumps(success(str(seconds))), at(seconds))
        for seconds in (0, 0, 13, 20, 20.000001, 39.5, 4000)
    ),
    ("busy", "{", at(40)),
    ("slow", "busy", at(0)),
    *((f"form {i}", text, at(1)) for i, text in enumerate(REPLY_TEXTS)),
]

OCR_ROWS += [
    (f"asks {n}", 0, "Volume", 0.5, [None, "", "6"][n % 3], 0.5)
    for n in range(len(REPLY_TEXTS))
]
SHARED_TOPIC_FIELDS = [("volume", "far"), ("volum", "far")]
TASKS += [
    ("match", "b", f"asks {n}.csv", SHARED_TOPIC_FIELDS, at(0))
    for n in range(len(REPLY_TEXTS))
]
MATCH_REPLIES = [
    *((f"far_asks {i}", text, at(20)) for i, text in enumerate(REPLY_TEXTS)),
    *(
        ("far_asks 0", json.dumps(success(str(seconds))), at(seconds))
        for seconds in (-0.000001, 0, 20.000001)
    ),
]

RESULT_TEXTS = [
    *REPLY_TEXTS[:12],
    None,
    result(
        success("900.000", extremeValueCheck=False, b=True),
        image_url="old",
        extra=[1.5, None, {"x": 1e40}],
    ),
    result(success("900.", extremeValueCheck=True)),
    result(success("9" * 400, extremeValueCheck=True)),
    result(success("900\n", a=True)),
    result(success("٩٠٠", a=True)),
    result(success("900")),
    result({**success("900"), "checks": "none"}),
    result(
        success(
            "1", **{"é": False, "Z": False, "📎": False, "￮": False, "": False, "n": 0}
        )
    ),
    result(success("1", **{"": False})),
    result(success(900, a=True)),
    result(failure("timeout")),
    result("text"),
    result(
        success("1", extremeValueCheck=True),
        image_url=None,
        serial=10**1200 + 1,
        note='"' + "7" * 1200,
    ),
    json.dumps(
        {
            "extractedFields": ["a.b", "a.b", "A", 7, None, "extractedFields"],
            "a.b": success("1"),
            "a": 1,
        }
    ),
    json.dumps(
        {"extractedFields": [], "total weight": success("900", a=True)}, indent=2
    ),
    json.dumps({"extractedFields": "total weight"}),
    '{"extractedFields": ["x"], "extractedFields": ["pes\\u00e9e"], "pesée": 1, "pes\\u00e9e": {"success": false}}',
]
VALID_RESULT = result(
    success("1000.000", extremeValueCheck=True, decimalPlaceCheck=True)
)
RESULTS = [
    ("b", "twin.json", VALID_RESULT, at(19.999999)),
    ("b", "twin.v2.json", result(failure("field name")), at(20)),
    ("b", "twin.json", VALID_RESULT, at(20)),
    ("b", "twin.json", "{", at(21)),
    ("", "twin.json", VALID_RESULT, at(22)),
    *(
        ("b", name, VALID_RESULT, at(0))
        for name in (
            "a_1.json",
            "a_1b",
            "A_.json",
            "two.json",
            ".json",
            "",
            None,
            "zz.json",
        )
    ),
    *(("b", f"r{i:02}.json", text, at(i)) for i, text in enumerate(RESULT_TEXTS)),
]


def _make_hand_labels():
    """Build a few edge-case rows, followed by enough regular documents to test resampling."""
    texts = [
        ("", "Date"),
        ("Date", ""),
        (None, "Date"),
        ("x", None),
        ("", ""),
        ("z" * 300, "Ticket No"),
        ("ΟΣ", "İΣ"),
    ]
    confidences = [1.0, 0.0, math.nan, None, 1.5, -0.1, 0.3]
    rows = [
        ("odd", label, conf, "1", 0.5, true_label)
        for (label, true_label), conf in zip(texts, confidences, strict=True)
    ]
    rows += [("twice", "Total Weight", 0.9, "1", 0.5, "Total Weight")] * 2 + [
        ("no pairs", None, 0.9, "1", 0.5, None)
    ]
    rng = random.Random(7)
    for i in range(120):
        for true_label in rng.sample(
            ["Total Weight", "Net Weight", "Ticket No", "Date", "Rate", "To"], 3
        ):
            pos = rng.randrange(len(true_label))
            prefix = true_label[:pos]
            suffix = true_label[pos + 1 :]
            label = rng.choice(
                [true_label, f"{true_label}:", prefix + suffix, f"{prefix}#{suffix}"]
            )
            rows.append((f"plain {i}", label, rng.random(), "1", 0.5, true_label))
    return [(row_id, *row) for row_id, row in enumerate(rows, -3)]


EDGE_CASE_ROWS = {
    "upload_events": with_ids_and_duplicates(UPLOADS),
    "name_mappings": MAPPINGS,
    "image_objects": IMAGES,
    "task_requests": with_ids_and_duplicates(TASKS),
    "ocr_responses": RESPONSES,
    "kv_files": [(name, text, at(0)) for name, text in KV_TEXTS.items()],
    "ocr_fields": OCR_ROWS + OCR_ROWS[:30],
    "extractor_calls": with_ids_and_duplicates(CALLS),
    "extractor_replies": with_ids_and_duplicates(REPLIES),
    "match_replies": with_ids_and_duplicates(MATCH_REPLIES),
    "result_files": with_ids_and_duplicates(RESULTS),
    "labelled_fields": _make_hand_labels(),
    "reference_weights": [
        (weight,)
        for weight in (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 1200.0)
    ],
}
