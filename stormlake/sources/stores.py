"""What a task needs of an object store: one level of its keys page by page, and an object from any byte."""

import os
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property, partial
from itertools import islice
from typing import NamedTuple, Protocol
from urllib.parse import quote, unquote_plus, urlencode
from xml.etree import ElementTree

import pyarrow.fs

from stormlake.sources.file_systems import connect
from stormlake.sources.network import LiveNetwork
from stormlake.sources.transfer import (
    OK,
    FetchAttempt,
    RetryPolicy,
    ResponseStream,
    fetch_with_retries,
)

_READ_BYTES = 8 << 20
_EPOCH = datetime.fromtimestamp(0, UTC)
# A bucket with a dot in its name has no valid certificate under its own host name.
_PLAIN_S3 = re.compile(r"s3a?://([a-z0-9-]+)(?:/([^?]*))?")


class StoreEntry(NamedTuple):
    """An object, or something else that has a key, such as a folder."""

    object_key: str
    modified_at: datetime | None
    length: int | None
    is_folder: bool


class ObjectStore(Protocol):
    """Keys with ``/`` between their levels. A store travels to the tasks, and connects there."""

    def pages(self, prefix: str, size: int) -> Iterator[list[StoreEntry]]:
        """The entries whose key has the prefix and no ``/`` after it, at most ``size`` at a time."""

    def open(
        self, request: dict, attempt: FetchAttempt
    ) -> AbstractContextManager[ResponseStream]:
        """The link, in the sense of ``transfer``, to the object with a request's ``object_key``."""


def store_from_uri(uri: str, anonymous: bool, retry: RetryPolicy) -> ObjectStore:
    """The store that suits a URI."""
    if uri.startswith("file:"):
        return LocalStore(uri)
    if anonymous and (s3 := _PLAIN_S3.fullmatch(uri)):
        root = (s3[2] or "").rstrip("/")
        return PublicS3Store(
            f"https://{s3[1]}.s3.amazonaws.com", root and f"{root}/", retry
        )
    return ArrowStore(uri, anonymous)


@dataclass(frozen=True)
class ArrowStore:
    """Any file system of PyArrow. That lists a folder only as a whole, so a task holds its entries."""

    uri: str
    anonymous: bool = False

    def pages(self, prefix: str, size: int) -> Iterator[list[StoreEntry]]:
        entries = self._entries(*re.fullmatch("(?s)(.*/|)(.*)", prefix).groups())
        return iter(lambda: list(islice(entries, size)), [])

    @contextmanager
    def open(self, request: dict, attempt: FetchAttempt) -> Iterator[ResponseStream]:
        file_system, root = self._connection
        path = f"{root}/{request['object_key']}"
        with file_system.open_input_file(path) as file:
            version = f"{file_system.get_file_info(path).mtime_ns}:{file.size()}"
            resumable = (
                attempt.version in (None, version) and attempt.offset <= file.size()
            )
            start = file.seek(attempt.offset if resumable else 0)
            pieces = iter(partial(file.read, min(file.size() + 1, _READ_BYTES)), b"")
            yield ResponseStream(pieces, start, file.size(), version)

    def _entries(self, folder: str, name_start: str) -> Iterator[StoreEntry]:
        file_system, root = self._connection
        selector = pyarrow.fs.FileSelector(
            f"{root}/{folder}".rstrip("/"), allow_not_found=True
        )
        for info in file_system.get_file_info(selector):
            if info.base_name.startswith(name_start):
                yield StoreEntry(
                    folder + info.base_name,
                    _nanos_to_datetime(info.mtime_ns),
                    info.size,
                    not info.is_file,
                )

    @cached_property
    def _connection(self) -> tuple[pyarrow.fs.FileSystem, str]:
        return connect(self.uri, self.anonymous)


class LocalStore(ArrowStore):
    """A folder that all executors have mounted. The system hands out its entries a few at a time."""

    def _entries(self, folder: str, name_start: str) -> Iterator[StoreEntry]:
        try:
            found = os.scandir(f"{self._connection[1]}/{folder}".encode())
        except (FileNotFoundError, NotADirectoryError):
            return
        with found:
            for entry in found:
                if (name := entry.name.decode(errors="replace")).startswith(name_start):
                    yield _to_store_entry(folder + name, entry)


@dataclass(frozen=True)
class PublicS3Store:
    """The keys under ``root`` of a public bucket, by unsigned requests to the S3 interface at its address.

    The store itself applies the prefix. Each page is a request, which is retried on its own.
    """

    address: str
    root: str = ""
    retry: RetryPolicy = RetryPolicy()

    def pages(self, prefix: str, size: int) -> Iterator[list[StoreEntry]]:
        query = {
            "list-type": 2,
            "prefix": self.root + prefix,
            "delimiter": "/",
            "max-keys": size,
        }
        while True:
            page = self._page(query)
            yield [
                entry
                for entry in self._entries(page)
                if entry.object_key or entry.is_folder
            ]
            if page.findtext("{*}IsTruncated") != "true":
                return
            query["continuation-token"] = page.findtext("{*}NextContinuationToken")

    def open(
        self, request: dict, attempt: FetchAttempt
    ) -> AbstractContextManager[ResponseStream]:
        return LiveNetwork.get(
            {"url": f"{self.address}/{quote(self.root + request['object_key'])}"},
            attempt,
        )

    def _page(self, query: dict) -> ElementTree.Element:
        url = f"{self.address}/?{urlencode(query, quote_via=quote)}&encoding-type=url"
        answer = fetch_with_retries(LiveNetwork.get, {"url": url}, self.retry)
        if answer["outcome"] != OK:
            raise OSError(answer["error"])
        try:
            page = ElementTree.fromstring(answer["content"])
        except ElementTree.ParseError as failure:
            raise OSError("the answer is no listing") from failure
        if not page.tag.endswith("ListBucketResult"):
            raise OSError("the answer is no listing")
        return page

    def _entries(self, page: ElementTree.Element) -> Iterator[StoreEntry]:
        def key(text: str) -> str:
            return unquote_plus(text).removeprefix(self.root)

        for item in page.iterfind("{*}Contents"):
            modified_at = datetime.fromisoformat(item.findtext("{*}LastModified"))
            yield StoreEntry(
                key(item.findtext("{*}Key")),
                modified_at,
                int(item.findtext("{*}Size")),
                False,
            )
        for folder in page.iterfind("{*}CommonPrefixes/{*}Prefix"):
            yield StoreEntry(key(folder.text)[:-1], None, None, True)


def _to_store_entry(key: str, entry: os.DirEntry) -> StoreEntry:
    """A file that cannot be examined is still listed, so that the attempt to open it tells why."""
    try:
        if not entry.is_file():
            return StoreEntry(key, None, None, True)
        facts = entry.stat()
    except OSError:
        return StoreEntry(key, None, None, False)
    return StoreEntry(key, _nanos_to_datetime(facts.st_mtime_ns), facts.st_size, False)


def _nanos_to_datetime(nanoseconds: int | None) -> datetime | None:
    """Cut to microseconds alike by all stores, since an object with another time counts as changed."""
    return (
        None
        if nanoseconds is None
        else _EPOCH + timedelta(microseconds=nanoseconds // 1000)
    )
