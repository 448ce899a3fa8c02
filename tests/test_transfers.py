"""Tests for downloads that are slow, stall, disconnect or change mid-transfer. Uses a fake server with no sockets."""

import http.client
import io
import time
import urllib.error
import urllib.request
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormlake.sources import transfer
from stormlake.sources.network import HOST_EXPR, LiveNetwork
from stormlake.sources.stores import LocalStore
from stormlake.sources.transfer import (
    RetryPolicy,
    ResponseStream,
    simulate_chunk_stream,
    open_byte_range,
    fetch_with_retries,
)
from tests.comparison import collect_rows

URL = "https://tracks.example/atlantic"
BODY = b"0123456789"
HTTP_DATE = "Mon, 28 Aug 2023 12:00:00 GMT"


class FakeSocketStream(io.RawIOBase):
    """Replay scripted bytes like a socket, with a per-read timeout and no overall deadline."""

    def __init__(self, events: list, timeout: float):
        self.pieces = simulate_chunk_stream(events, timeout)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = next(filter(None, self.pieces), b"")
        buffer[: len(chunk)] = chunk
        return len(chunk)


def make_response(*events, status: int = 200, **headers) -> list:
    header_lines = (
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    return [f"HTTP/1.1 {status} Fine\r\n{''.join(header_lines)}\r\n".encode(), *events]


def make_partial_response(start: int, *events, body: bytes = BODY, **headers) -> list:
    headers.update(Content_Range=f"bytes {start}-{len(body) - 1}/{len(body)}")
    return make_response(
        *(events or [body[start:]]),
        status=206,
        Content_Length=len(body) - start,
        **headers,
    )


def part(start: int, end: int, *events, size: int = len(BODY), **headers) -> list:
    headers.update(Content_Range=f"bytes {start}-{end - 1}/{size}")
    return make_response(
        *(events or [BODY[start:end]]),
        status=206,
        Content_Length=end - start,
        **headers,
    )


def make_http_error(status: int, retry_after: str | None = None) -> Exception:
    return urllib.error.HTTPError(
        URL, status, "", retry_after and {"Retry-After": retry_after}, None
    )


def run_scripted_download(
    *responses, only: range | None = None, **policy
) -> SimpleNamespace:
    """Download from a fake server that returns `responses` in order, parsed by the real HTTP client."""
    remaining = iter(responses)
    range_headers = []
    retry_delays = []

    def urlopen(request, timeout):
        assert (request.full_url, timeout) == (URL, policy.get("timeout_seconds", 10))
        range_headers.append(
            (request.get_header("Range"), request.get_header("If-range"))
        )
        if isinstance(events := next(remaining), Exception):
            raise events
        socket_file = io.BufferedReader(FakeSocketStream(events, timeout))
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda mode: socket_file)
        )
        response.begin()
        return response

    open_stream = LiveNetwork.get
    request = {"url": URL}
    if only:
        open_stream = partial(open_byte_range, open_stream)
        request.update(start=only.start, length=len(only), file_length=len(BODY))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(urllib.request, "urlopen", urlopen)
        patch.setattr(transfer, "time", SimpleNamespace(sleep=retry_delays.append))
        result = fetch_with_retries(open_stream, request, RetryPolicy(**policy))
    return SimpleNamespace(
        **{"content": None} | result, asked=range_headers, pauses=retry_delays
    )


@pytest.mark.parametrize(
    ("answers", "outcome", "content"),
    [
        ([make_response(b"text")], "ok", b"text"),
        (
            [make_http_error(404), TimeoutError(), make_response(Content_Length=0)],
            "ok",
            b"",
        ),
        ([OSError(), OSError(), make_http_error(503)], "http_error", None),
        (
            [OSError(), OSError(), urllib.error.URLError(TimeoutError())],
            "timeout",
            None,
        ),
        (
            [ValueError(), make_http_error(302), urllib.error.URLError("no host")],
            "no_connection",
            None,
        ),
        (
            [OSError(), OSError(), make_response(b"cut", Content_Length=12)],
            "broken",
            None,
        ),
    ],
)
def test_retries_each_failure_type_after_delay(answers, outcome, content):
    result = run_scripted_download(*answers)
    assert (result.attempts, result.outcome, result.content) == (
        len(answers),
        outcome,
        content,
    )
    assert result.pauses == [2] * (len(answers) - 1)


@pytest.mark.parametrize(
    ("retry_after", "pause"),
    [
        ("30", 30),
        ("1", 2),
        ("9" * 400, 60),
        (timedelta(seconds=40), 40),
        (HTTP_DATE, 2),
        ("soon", 2),
        ("-5", 2),
    ],
)
def test_honors_retry_after_within_bounds(retry_after, pause):
    if isinstance(retry_after, timedelta):
        retry_after = format_datetime(datetime.now(UTC) + retry_after, usegmt=True)
    result = run_scripted_download(
        make_http_error(429, retry_after), OSError(), make_response(b"text")
    )
    assert result.content == b"text" and result.pauses == [
        pytest.approx(pause, rel=0.1),
        2,
    ]


def test_partitioning_respects_per_host_connection_limit(spark):
    urls = spark.range(3_000).selectExpr(
        "concat('https://h', if(id % 3 = 0, 0, id), '.example/', id) AS url"
    )
    requests = LiveNetwork().requests(
        urls, RetryPolicy(connections_per_task=4, connections_per_host=12)
    )
    partitions = collect_rows(
        requests.selectExpr(
            f"{HOST_EXPR} = 'h0.example'", "spark_partition_id()"
        ).distinct()
    )
    assert (
        1
        < sum(is_busiest for is_busiest, _ in partitions)
        <= 3
        < len({partition_id for _, partition_id in partitions})
    )


def test_slow_steady_download_does_not_time_out():
    def slow_response():
        yield from make_response(Content_Length=len(BODY))
        for offset in range(len(BODY)):
            time.sleep(0.02)
            yield from (0.02, BODY[offset : offset + 1])

    result = run_scripted_download(slow_response(), timeout_seconds=0.05)
    assert (result.attempts, result.outcome, result.content) == (1, "ok", BODY)


def test_stalled_download_times_out_without_content():
    result = run_scripted_download(
        make_response(b"01", 11, Content_Length=10),
        make_partial_response(2, 10, b"2", 6, 5),
        make_partial_response(3, 11),
    )
    assert (result.outcome, result.content, result.bytes_received) == (
        "timeout",
        None,
        3,
    )


@pytest.mark.parametrize(
    ("headers", "condition"),
    [
        ({"ETag": '"a"'}, '"a"'),
        ({"ETag": 'W/"a"', "Last_Modified": HTTP_DATE}, HTTP_DATE),
        ({}, None),
    ],
)
def test_truncated_download_resumes_without_refetching_bytes(headers, condition):
    result = run_scripted_download(
        make_response(b"012", Content_Length=10, **headers),
        make_partial_response(3, b"345", 11),
        make_partial_response(6),
    )
    assert result.asked == [
        (None, None),
        ("bytes=3-", condition),
        ("bytes=6-", condition),
    ]
    assert (result.outcome, result.content, result.bytes_received) == (
        "ok",
        BODY,
        len(BODY),
    )


def test_truncated_chunked_download_resumes():
    result = run_scripted_download(
        make_response(b"4\r\n0123\r\n", Transfer_Encoding="chunked"),
        make_partial_response(4),
    )
    assert (result.attempts, result.content) == (2, BODY)


@pytest.mark.parametrize(
    "second",
    [
        make_response(b"new", Content_Length=3, ETag='"b"'),
        make_partial_response(3, ETag='"b"'),
        make_partial_response(3, body=b"a longer file"),
        make_partial_response(5),
        make_response(b"3456789", status=206),
        make_http_error(416),
    ],
)
def test_download_restarts_on_version_or_range_mismatch(second):
    result = run_scripted_download(
        make_response(b"012", Content_Length=10, ETag='"a"'),
        second,
        make_response(b"new"),
    )
    assert result.content == b"new" and result.asked[2:] in ([], [(None, None)])


def test_range_download_resumes_within_requested_range():
    result = run_scripted_download(
        part(2, 8, b"23", ETag='"a"'), part(4, 8), only=range(2, 8)
    )
    assert result.asked == [("bytes=2-7", None), ("bytes=4-7", '"a"')]
    assert (result.content, result.bytes_received, result.version) == (
        BODY[2:8],
        6,
        '"a"',
    )


def test_range_download_restarts_when_file_changes():
    changed_response = make_response(b"abcdefghij", Content_Length=10, ETag='"b"')
    responses = (
        part(2, 6, b"23", ETag='"a"'),
        changed_response,
        part(2, 6, b"cdef", ETag='"b"'),
    )
    result = run_scripted_download(*responses, only=range(2, 6))
    assert (result.content, result.version, result.asked[2]) == (
        b"cdef",
        '"b"',
        ("bytes=2-5", None),
    )


@pytest.mark.parametrize(
    "wrong", [make_response(BODY, Content_Length=10), part(3, 8), part(2, 8, size=11)]
)
def test_range_download_rejects_mismatched_response(wrong):
    result = run_scripted_download(wrong, only=range(2, 8), attempts=1)
    assert (result.outcome, result.content) == ("broken", None)


@pytest.mark.parametrize(
    "endless", [make_response(Content_Length=10**12), make_response(*[BODY] * 100)]
)
def test_oversized_download_aborts_without_retry(endless):
    result = run_scripted_download(endless, max_bytes=25)
    assert (result.attempts, result.outcome) == (
        1,
        "too_large",
    ) and result.bytes_received <= 30


@settings(max_examples=100, deadline=None)
@given(st.binary(min_size=1, max_size=40), st.lists(st.integers(0, 39), max_size=5))
def test_download_completes_after_arbitrary_disconnects(body, disconnect_offsets):
    ends = [
        *sorted(offset for offset in disconnect_offsets if offset < len(body)),
        len(body),
    ]
    responses = [
        make_partial_response(start, body[start:end], body=body)
        for start, end in zip([0, *ends], ends)
    ]
    result = run_scripted_download(*responses, attempts=len(ends))
    assert (result.content, result.bytes_received) == (body, len(body))


@pytest.mark.parametrize(("meanwhile", "received"), [(None, 10), (b"rewritten", 13)])
def test_object_download_resumes_unless_object_changed(tmp_path, meanwhile, received):
    (tmp_path / "a.nc").write_bytes(BODY)

    @contextmanager
    def truncate_first_attempt(request, attempt):
        with LocalStore(tmp_path.as_uri()).open(request, attempt) as stream:
            yield stream._replace(pieces=[BODY[:4]]) if attempt.number == 1 else stream

    def open_stream(request, attempt):
        if meanwhile and attempt.number == 2:
            (tmp_path / "a.nc").write_bytes(meanwhile)
        return truncate_first_attempt(request, attempt)

    result = fetch_with_retries(
        open_stream, {"object_key": "a.nc"}, RetryPolicy(pause_seconds=0)
    )
    assert (result["content"], result["bytes_received"]) == (
        meanwhile or BODY,
        received,
    )


def test_transfer_limits_bytes_in_flight_per_task(monkeypatch):
    monkeypatch.setattr(transfer, "_BYTES_PER_BATCH", 20)
    monkeypatch.setattr(transfer, "_BYTES_IN_FLIGHT", 30)
    opened_ids, output_rows = [], []

    @contextmanager
    def open_stream(request, attempt):
        opened_ids.append(request["n"])
        yield ResponseStream([b"%10d" % request["n"]])

    requests = pa.record_batch({"n": range(100), "length": [10] * 100})
    result_schema = pa.schema({"content": pa.binary()})
    for batch in transfer._transfer_batches(
        open_stream, RetryPolicy(), ["n"], result_schema, iter([requests])
    ):
        assert len(opened_ids) - len(output_rows) <= 5
        output_rows += [(row["n"], int(row["content"])) for row in batch.to_pylist()]
    assert sorted(output_rows) == [(n, n) for n in range(100)]


def test_transfer_limits_rows_per_batch_for_small_files():
    @contextmanager
    def open_stream(request, attempt):
        yield ResponseStream([b"%d" % request["n"]])

    requests = pa.record_batch({"n": range(3_210)})
    result_schema = pa.schema({"content": pa.binary()})
    batches = list(
        transfer._transfer_batches(
            open_stream, RetryPolicy(), ["n"], result_schema, iter([requests])
        )
    )
    output_rows = [
        (row["n"], int(row["content"]))
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert max(map(len, batches)) <= 500 and sorted(output_rows) == [
        (n, n) for n in range(3_210)
    ]
