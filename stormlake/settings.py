"""Configuration for an end-to-end pipeline run, from download to report."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from stormlake.sources.parts import PART_BYTES
from stormlake.sources.rasters import SceneFormat
from stormlake.sources.transfer import RetryPolicy


@dataclass(frozen=True)
class Settings:
    """Data sources and storage locations for a pipeline run. Unconfigured sources are skipped.

    Attributes:
        raw: Root directory of the raw zone.
        lake: Root directory of the track and imagery tables.
        landing: Landing directory for downloads. Defaults to a location inside the raw zone.
        track_urls: Track files to download, as a mapping from filename to URL.
        track_manifest: Parquet table of ``request_id, url, filename``, replacing ``track_urls`` for many files.
        recorded_responses: Parquet table of recorded responses to replay instead of using the network.
        bucket: URI of the bucket containing the scenes, such as ``s3://name``.
        bucket_table: Parquet table of objects to use instead of a remote bucket.
        prefix: Literal key prefix of the scenes to copy.
        max_files: Maximum number of objects to copy, in key order.
        part_bytes: Part size for multipart downloads of larger objects. Later runs reuse completed parts.
        retry: Maximum attempts, idle timeout and retry delay for all downloads.
        scene_format: Encoding of the scene files.
    """

    raw: str
    lake: str
    landing: str | None = None
    track_urls: Mapping[str, str] = field(default_factory=dict)
    track_manifest: str | None = None
    recorded_responses: str | None = None
    bucket: str | None = None
    bucket_table: str | None = None
    prefix: str = ""
    max_files: int = 10
    part_bytes: int = PART_BYTES
    retry: RetryPolicy = RetryPolicy()
    scene_format: SceneFormat = SceneFormat()

    def __post_init__(self):
        if self.track_urls and self.track_manifest:
            raise ValueError("give either track_urls or track_manifest")
        if self.bucket and self.bucket_table:
            raise ValueError("give either bucket or bucket_table")

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys match the attributes, with tables for nested settings."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        config["retry"] = RetryPolicy(**config.get("retry", {}))
        config["scene_format"] = SceneFormat(**config.get("scene_format", {}))
        return cls(**config)
