"""Fetch a table of URLs on the executors, with retries that resume partial downloads."""

import http.client
import re
import urllib.error
import urllib.request
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import partial
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions import named_columns
from stormlake.sources.transfer import (
    BROKEN,
    NO_CONNECTION,
    FetchAttempt,
    ResumeError,
    ServerStatusError,
    RetryPolicy,
    ResponseStream,
    fetch_files,
)

# SQL expression that extracts the host from ``url``, or an empty string if there is none.
HOST_EXPR = "lower(regexp_extract(url, '^[A-Za-z]+://([^/?#@]*@)?([^/?#]*)', 2))"

_READ_BYTES = 1 << 20
_CONTENT_RANGE = re.compile(r"bytes (\d+)-\d+/(?:(\d+)|\*)")


class LiveNetwork:
    """Sends real HTTP requests."""

    def requests(self, urls_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return one request row per URL for ``get``, repartitioned for fetching.

        Each host's URLs are spread over only as many tasks as the per-host connection limit allows.
        """
        salt_expr = f"pmod(xxhash64(url), {policy.connections_per_host // policy.connections_per_task})"
        # URL rows are small but slow to fetch, so the partition count must not be based on data size.
        num_partitions = 4 * urls_df.sparkSession.sparkContext.defaultParallelism
        return urls_df.repartition(num_partitions, F.expr(HOST_EXPR), F.expr(salt_expr))

    @staticmethod
    @contextmanager
    def get(request: dict, attempt: FetchAttempt) -> Iterator[ResponseStream]:
        """Open the response body for a request's ``url``. The timeout applies to each socket operation.

        A retry requests the remaining ``Range``, conditional on the file being unchanged. The server sends
        the whole file if it cannot resume or the file has changed.
        """
        if not request["url"].lower().startswith(("http://", "https://")):
            raise ConnectionError("not an HTTP URL")
        last_byte = attempt.end - 1 if attempt.end else ""
        range_headers = {
            "Range": f"bytes={attempt.offset}-{last_byte}",
            "If-Range": attempt.version,
        }
        headers = {
            name: value
            for name, value in range_headers.items()
            if value and (attempt.offset or attempt.end)
        }
        try:
            http_request = urllib.request.Request(request["url"], headers=headers)
            with urllib.request.urlopen(
                http_request, timeout=attempt.timeout_seconds
            ) as response:
                yield _stream_response_body(response)
        except urllib.error.HTTPError as http_error:
            if (
                http_error.code == HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE
                and attempt.offset
            ):
                raise ResumeError("the server has no such range") from http_error
            if not 400 <= http_error.code <= 599:
                raise ConnectionError("a redirect that leads nowhere") from http_error
            raise ServerStatusError(
                f"status {http_error.code}", _parse_retry_after(http_error)
            ) from http_error
        except urllib.error.URLError as exc:
            raise exc.reason if isinstance(exc.reason, TimeoutError) else exc
        except (http.client.HTTPException, ValueError) as exc:
            raise ConnectionError(exc) from exc


@dataclass(frozen=True)
class RecordedNetwork:
    """Replays responses from a table of ``url, attempt, http_status, wait_ms, body``, for offline runs.

    An attempt with no row or a null status raises a connection error. Latency is simulated without sleeping.
    """

    responses: DataFrame

    def requests(self, urls_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return one row per URL with the recorded responses for the attempts the policy allows."""
        responses_df = (
            self.responses.filter(f"attempt BETWEEN 1 AND {policy.attempts}")
            .groupBy("url")
            .agg(
                *named_columns(
                    answers="collect_list(struct(attempt, http_status, wait_ms, body))"
                )
            )
        )
        return urls_df.join(responses_df, "url", "left")

    @staticmethod
    @contextmanager
    def get(request: dict, attempt: FetchAttempt) -> Iterator[ResponseStream]:
        """Open the recorded response body, raising the same errors as a real request."""
        response = next(
            (r for r in request["answers"] or () if r["attempt"] == attempt.number),
            None,
        )
        if response is None or response["http_status"] is None:
            raise ConnectionError
        if (response["wait_ms"] or 0) > attempt.timeout_seconds * 1000:
            raise TimeoutError
        if 400 <= response["http_status"] <= 599:
            raise ServerStatusError(f"status {response['http_status']}")
        yield ResponseStream([response["body"] or b""])


Network = LiveNetwork | RecordedNetwork


def fetch(urls_df: DataFrame, network: Network, policy: RetryPolicy) -> DataFrame:
    """Fetch each distinct ``url`` once and return ``url, attempts, outcome, content``.

    All failure types are retried. A URL that never succeeds does not fail the job: its row has no content
    and the outcome of its last attempt, which is ``http_error``, ``timeout``, ``too_large``, or
    ``no_connection`` for a connection that was never established or was dropped.
    """
    requests_df = network.requests(urls_df.select("url").distinct(), policy)
    fetched_df = fetch_files(requests_df, network.get, policy, kept=("url",))
    return fetched_df.replace(BROKEN, NO_CONNECTION, ["outcome"]).select(
        "url", "attempts", "outcome", "content"
    )


def _parse_retry_after(http_error: urllib.error.HTTPError) -> float:
    """Parse a ``Retry-After`` header (a number or a date) into seconds. Return 0 if missing or invalid."""
    retry_after = (http_error.headers or {}).get("Retry-After", "").strip()
    if retry_after.isdecimal():
        return float(retry_after)
    try:
        return (parsedate_to_datetime(retry_after) - datetime.now(UTC)).total_seconds()
    except (OverflowError, TypeError, ValueError):
        return 0


def _stream_response_body(response: http.client.HTTPResponse) -> ResponseStream:
    chunks = iter(partial(response.read1, _READ_BYTES), b"")
    etag = response.headers.get("ETag")
    # A weak ETag does not guarantee identical bytes, so servers will not resume a download with it.
    version = (
        etag
        if etag and not etag.startswith("W/")
        else response.headers.get("Last-Modified")
    )
    if response.status != HTTPStatus.PARTIAL_CONTENT:
        return ResponseStream(chunks, 0, response.length, version)
    if not (
        range_match := _CONTENT_RANGE.fullmatch(
            response.headers.get("Content-Range", "")
        )
    ):
        raise ResumeError("a part of the file that does not say which")
    return ResponseStream(
        chunks, int(range_match[1]), range_match[2] and int(range_match[2]), version
    )
