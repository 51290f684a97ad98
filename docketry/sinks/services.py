"""Send rows to an external HTTP service from the executors."""

import hashlib
import hmac
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http import HTTPStatus
from http.client import HTTPException
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from docketry.operators.relational import spread
from docketry.storage import materialize

Post = Callable[[str, str, dict[str, str]], str]

_REQUESTS_PER_TASK = 8
_REQUEST_TIMEOUT_SECONDS = 60
_BACKOFF_SECONDS = (0, 0.5, 2, 8)


def http_post(url: str, body: str, headers: dict[str, str]) -> str:
    """Send a POST request. This is the default transport; pass another to add credentials or use a custom client."""
    request = urllib.request.Request(url, body.encode(), headers)
    with urllib.request.urlopen(request, timeout=_REQUEST_TIMEOUT_SECONDS) as response:
        return response.read().decode()


def post_rows(
    df: DataFrame, url: str, build_body: Callable[[dict], str], post: Post
) -> DataFrame:
    """Eagerly POST a JSON body per row and return the rows with the response in ``answer`` or the error in ``reason``.

    A retried task resends its rows, so each row's ``request_key`` is sent as an idempotency key. Transient failures
    are retried with backoff, and a failed row does not stop the others.
    """

    def send_row(row: dict) -> tuple[str | None, str | None]:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": row["request_key"],
        }
        for delay in _BACKOFF_SECONDS:
            time.sleep(delay)
            try:
                return post(url, build_body(row), headers), None
            except UnicodeDecodeError:
                return None, "Answer is not UTF-8 text"
            except (OSError, HTTPException) as error:
                reason = str(error) or type(error).__name__
                if _is_non_retryable(error):
                    break
        return None, reason

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for batch in batches:
                results = list(pool.map(send_row, batch.to_pylist()))
                responses = pa.array([response for response, _ in results], pa.string())
                reasons = pa.array([reason for _, reason in results], pa.string())
                yield batch.append_column("answer", responses).append_column(
                    "reason", reasons
                )

    schema = df.selectExpr(
        "*", "string(NULL) AS answer", "string(NULL) AS reason"
    ).schema
    return materialize(spread(df, "request_key").mapInArrow(send_batches, schema))


def _is_non_retryable(error: Exception) -> bool:
    retryable_statuses = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
    return (
        isinstance(error, urllib.error.HTTPError)
        and error.code < 500
        and error.code not in retryable_statuses
    )


def create_signed_url(path: str, expires_at: int, key: bytes) -> str:
    """Return an HMAC-signed URL that a server with the same key can accept until ``expires_at`` (epoch seconds)."""
    url = f"{quote(path, safe=':/')}?expires={expires_at}"
    return f"{url}&signature={hmac.new(key, url.encode(), hashlib.sha256).hexdigest()}"
