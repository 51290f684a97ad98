"""Tests for jobs that call external services, using a mock transport, responses and signing key."""

import hmac
import io
import json
import time
import urllib.request
import uuid
from dataclasses import replace
from urllib.error import HTTPError

import pytest

from docketry.plans import scans, ticketing
from docketry.schemas import OCR_RESPONSES, TASK_REQUESTS, quarantine_of
from docketry.settings import SettingsError
from docketry.sinks.services import http_post
from tests.odd_rows import VALID_RESULT, RESPONSES, WEIGHT_FIELDS, at
from tests.tables import write_tables

IMAGES = [
    ("a.png", 1, 1, at(0)),
    ("copy.png", 1, 1, at(0)),
    ("b b.jpg", 2, 1, at(0)),
    ("c1.jpg", 3, 1, at(0)),
]


def make_recording_transport(folder, respond):
    """Return a mock transport that records requests in `folder` and responds using `respond(body, attempt)`.

    Attempts are counted per idempotency key. An integer response is raised as an HTTP error with that status code.
    """
    folder.mkdir()

    def post(url, body, headers):
        key = headers["Idempotency-Key"]
        (folder / f"{key}.{uuid.uuid4()}").write_text(
            json.dumps({"url": url, **json.loads(body)})
        )
        response = respond(json.loads(body), len(list(folder.glob(f"{key}.*"))))
        if isinstance(response, int):
            raise HTTPError(url, response, "no", {}, None)
        return response

    return post


def read_recorded_requests(folder):
    return [json.loads(file.read_text()) for file in folder.iterdir()]


def test_ocr_deduplicates_images_and_retries_only_failures(
    spark, tmp_path, settings, stored
):
    names = ["copy.png", "a.png", "a.png", "b b.jpg", "c1.jpg", "gone.jpg"]
    tasks = [
        (task_id, "ocr", "store", name, WEIGHT_FIELDS, at(0))
        for task_id, name in enumerate(names)
    ]
    input_dir = write_tables(tmp_path, task_requests=tasks, image_objects=IMAGES)
    settings = replace(settings, ocr_url="https://ocr.invalid")
    response = json.dumps({"pages": RESPONSES[0][1]})

    responses = {
        "store/a.png": response,
        "store/b b.jpg": 403,
        "store/c1.jpg": "<html>",
    }
    failing_transport = make_recording_transport(
        tmp_path / "1", lambda body, _: responses[body["image"]]
    )
    first_run_df = scans.recognize_images(spark, input_dir, settings, failing_transport)
    assert sorted(
        first_run_df.select("content_id", "mime_type", "reason", "n_rows").collect()
    ) == [
        (1, "image/png", None, 2),
        (2, "image/jpeg", "HTTP Error 403: no", None),
        (3, "image/jpeg", "Answer is not an OCR response", None),
    ]
    scans.recognize_images(
        spark,
        input_dir,
        settings,
        make_recording_transport(tmp_path / "2", lambda body, _: response),
    )
    assert [len(read_recorded_requests(tmp_path / run)) for run in "12"] == [3, 2]
    assert stored(OCR_RESPONSES).toArrow()["pages"].to_pylist() == [RESPONSES[0][1]] * 3
    assert stored(quarantine_of(TASK_REQUESTS)).select(
        "file_name", "reason"
    ).collect() == [("gone.jpg", "image")]


def test_tickets_are_delivered_once_with_signed_url(spark, tmp_path, settings):
    input_dir = write_tables(
        tmp_path,
        result_files=[(1, "b", "b b.json", VALID_RESULT, at(0))],
        image_objects=IMAGES,
    )
    (tmp_path / "key").write_text("not-a-real-key\n")
    settings = replace(
        settings,
        ticket_service_url="https://tickets.invalid/",
        signing_key_file=str(tmp_path / "key"),
    )
    flaky_transport = make_recording_transport(
        tmp_path / "sent", lambda body, attempt: 503 if attempt == 1 else ""
    )

    assert (
        ticketing.deliver_tickets(spark, input_dir, settings, flaky_transport)
        .first()
        .status_code
        == 204
    )
    assert ticketing.deliver_tickets(
        spark, input_dir, settings, flaky_transport
    ).isEmpty()

    _, ticket = read_recorded_requests(tmp_path / "sent")
    unsigned_url, signature = ticket.pop("image_url").split("&signature=")
    path, expires = unsigned_url.split("?expires=")
    assert ticket == {
        "url": "https://tickets.invalid/newTicket",
        **json.loads(VALID_RESULT),
    }
    assert path == "ticket-images/b%20b.jpg" and int(expires) == pytest.approx(
        time.time() + 1800, abs=120
    )
    assert (
        signature
        == hmac.new(b"not-a-real-key", unsigned_url.encode(), "sha256").hexdigest()
    )


def test_default_transport_posts_utf8(monkeypatch):
    def echo(request, timeout):
        return io.BytesIO(
            f"{request.get_method()} {request.full_url} {request.headers} ".encode()
            + request.data
        )

    monkeypatch.setattr(urllib.request, "urlopen", echo)
    assert (
        http_post("https://x.invalid/a", "pesée", {"Key": "1"})
        == "POST https://x.invalid/a {'Key': '1'} pesée"
    )


@pytest.mark.parametrize("job", [scans.recognize_images, ticketing.deliver_tickets])
def test_service_url_is_required(spark, data_dir, job):
    with pytest.raises(SettingsError, match="_url"):
        job(spark, data_dir)
