"""Tests for paginated object store listing. The stores are fakes, so no network access is needed."""

import io
import tracemalloc
import urllib.request
from contextlib import nullcontext
from datetime import UTC, datetime
from types import SimpleNamespace
from urllib.parse import parse_qsl, quote_plus, unquote, urlparse

import pyarrow as pa
import pytest

from stormlake.sources.bucket import ListingError, RemoteBucket, list_pages
from stormlake.sources.stores import (
    ArrowStore,
    StoreEntry,
    LocalStore,
    PublicS3Store,
    store_from_uri,
)
from stormlake.sources.transfer import RetryPolicy, fetch_with_retries
from tests.comparison import collect_rows

NO_BACKOFF = RetryPolicy(pause_seconds=0)
NOON = datetime(2023, 8, 28, 12, tzinfo=UTC)
KEYS = [
    *(f"root/day/scan-{n:02} é+%.nc" for n in range(25)),
    "root/day/other.nc",
    "root/day/scans/deep.nc",
]


@pytest.fixture
def s3(monkeypatch):
    """Mock the S3 listing API, recording requests and optionally failing selected ones."""
    server = SimpleNamespace(asked=[], failing=set())

    def build_listing_xml(query: dict) -> str:
        prefix = query["prefix"]
        start = int(query.get("continuation-token", 0))
        suffixes = (key.removeprefix(prefix) for key in KEYS if key.startswith(prefix))
        names = sorted(
            {
                prefix + "".join(suffix.partition(query["delimiter"])[:2])
                for suffix in suffixes
            }
        )
        end = start + int(query["max-keys"])
        metadata_xml = (
            "<LastModified>2023-08-28T12:00:00.000Z</LastModified><Size>7</Size>"
        )
        items = (
            (
                f"<CommonPrefixes><Prefix>{quote_plus(name)}</Prefix></CommonPrefixes>"
                if name.endswith("/")
                else f"<Contents><Key>{quote_plus(name)}</Key>{metadata_xml}</Contents>"
            )
            for name in names[start:end]
        )
        return f"""<ListBucketResult xmlns="http://s3.amazonaws.com/doc/2006-03-01/">{"".join(items)}
            <IsTruncated>{str(end < len(names)).lower()}</IsTruncated>
            <NextContinuationToken>{end}</NextContinuationToken></ListBucketResult>"""

    def fake_urlopen(request, timeout):
        server.asked.append(url := urlparse(request.full_url))
        if len(server.asked) in server.failing:
            raise ConnectionResetError
        body = io.BytesIO(
            (
                build_listing_xml(dict(parse_qsl(url.query)))
                if url.query
                else unquote(url.path)
            ).encode()
        )
        return nullcontext(
            SimpleNamespace(status=200, read1=body.read1, length=None, headers={})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return server


def list_prefix_pages(store, prefix: str, page_size: int):
    return list_pages(
        store, page_size, iter([pa.record_batch({"object_key": [prefix]})])
    )


def test_public_bucket_listing_paginates_lazily_by_prefix(s3):
    entries = []
    for page_number, page in enumerate(
        list_prefix_pages(
            store_from_uri("s3://scenes/root/", True, NO_BACKOFF), "day/scan", 10
        ),
        1,
    ):
        assert len(s3.asked) == page_number and page.num_rows <= 10
        entries += (tuple(row.values())[:4] for row in page.to_pylist())
    expected_scans = [(key.removeprefix("root/"), NOON, 7, False) for key in KEYS[:25]]
    assert entries == [*expected_scans, ("day/scans", None, None, True)]
    assert {url.netloc for url in s3.asked} == {"scenes.s3.amazonaws.com"}


@pytest.mark.parametrize(
    ("failing", "sizes"), [({2, 3}, [10, 10, 5]), ({2, 3, 4}, [10, 1])]
)
def test_pages_are_retried_independently_and_exhausted_retries_are_reported(
    s3, failing, sizes
):
    s3.failing = failing
    pages = list(
        list_prefix_pages(
            store_from_uri("s3://scenes", True, NO_BACKOFF), "root/day/scan-", 10
        )
    )
    assert [page.num_rows for page in pages] == sizes and pages[-1]["error"][
        0
    ].is_valid == (4 in failing)


def test_public_object_is_fetched_by_exact_key(s3):
    store = store_from_uri("s3://scenes/root", True, NO_BACKOFF)
    fetched = fetch_with_retries(
        store.open, {"object_key": "day/a é+%?#.nc"}, NO_BACKOFF
    )
    assert fetched["content"].decode() == "/root/day/a é+%?#.nc"


@pytest.mark.parametrize(
    ("uri", "anonymous", "kind"),
    [
        ("s3a://scenes", True, PublicS3Store),
        ("s3://scenes", False, ArrowStore),
        ("s3://dotted.name", True, ArrowStore),
        ("gs://scenes", True, ArrowStore),
        ("file:///scenes", True, LocalStore),
    ],
)
def test_store_from_uri_returns_expected_store_type(uri, anonymous, kind):
    assert type(store_from_uri(uri, anonymous, NO_BACKOFF)) is kind


def test_local_listing_matches_arrow_and_uses_bounded_memory(tmp_path):
    (tmp_path / "scan-folder").mkdir()
    for n in range(10_000):
        (tmp_path / f"{'scan' if n % 10 else 'other'}-{n}.nc").touch()
    local_store = LocalStore(tmp_path.as_uri())
    arrow_store = ArrowStore(tmp_path.as_uri())
    actual, expected = (
        sorted(sum(store.pages("scan-", 100), []))
        for store in (local_store, arrow_store)
    )
    assert actual[:-1] == expected[:-1] and actual[-1] == StoreEntry(
        "scan-folder", None, None, True
    )
    tracemalloc.start()
    page_sizes = [len(page) for page in local_store.pages("scan-", 100)]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert page_sizes == [100] * 90 + [1] and peak_bytes < 150_000


def test_distributed_listing_paginates_custom_store_and_raises_if_incomplete(spark):
    def generate_pages(prefix: str, page_size: int):
        if prefix == "day":
            yield [StoreEntry(f"day{n}", None, None, True) for n in range(3)]
            return
        for start in range(0, 2_000, page_size):
            yield [
                StoreEntry(f"{prefix}{n}.nc", NOON, n, False)
                for n in range(start, start + page_size)
            ]
            if prefix == "lost/":
                raise OSError("the second page is lost")

    bucket = RemoteBucket(
        spark, "made-up://", page_size=50, store=SimpleNamespace(pages=generate_pages)
    )
    totals_df = bucket.listing("day").selectExpr(
        "count(DISTINCT object_key)", "max(object_key)"
    )
    assert collect_rows(totals_df) == [(6_000, "day2/999.nc")]
    with pytest.raises(ListingError, match="second page"):
        bucket.listing("lost/")
