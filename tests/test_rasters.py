"""Tests for decoding scene files of any size from streams, using synthetic valid and corrupt files."""

import io
import sys
import tracemalloc
import zipfile
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pytest

from stormlake import RawZone
from stormlake.operators import acquisition, scene_statistics
from stormlake.operators.scene_names import scene_files
from stormlake.sources import file_systems
from stormlake.sources.rasters import NETCDF, NPZ, SceneFormat
from stormlake.sources.stored import Table
from stormlake.streaming import jobs
from stormlake.streaming.inbox import run_available_now
from tests.builders import archive
from tests.comparison import assert_same_rows, collect_rows

SMALL = archive(CMI=[1, 3])
LARGE = archive(CMI=np.arange(1_001))


def measure_row(
    scene_format: SceneFormat, content=None, location=None, good_only=False
) -> dict:
    """Return the statistics that a Spark task computes for a single file row."""
    batch = pa.record_batch(
        {"content": pa.array([content], pa.binary()), "location": [location]}
    )
    (result,) = scene_statistics._compute_batch_stats(
        scene_format, good_only, [], iter([batch])
    )
    return result.to_pylist()[0]


def read_outcomes(spark, raw_dir: str) -> list[tuple]:
    outcomes_df = scene_statistics.classify_read_outcomes(
        scene_files(RawZone(spark, raw_dir).files()), NPZ
    )
    return collect_rows(
        outcomes_df.selectExpr("filename", "mean_radiance", "left(status, 14)")
    )


@pytest.fixture
def remote(tmp_path, monkeypatch):
    """Return a mock remote URI backed by a local temporary directory."""
    local_fs = pyarrow.fs.SubTreeFileSystem(
        str(tmp_path.parent), pyarrow.fs.LocalFileSystem()
    )
    monkeypatch.setattr(file_systems, "connect", lambda uri: (local_fs, tmp_path.name))
    return "s3a://scenes"


def test_decodes_files_exceeding_binary_file_max_length(spark, configure, tmp_path):
    configure("spark.sql.sources.binaryFile.maxLength", 1_000)
    for name, content in {
        "small.nc": SMALL,
        "large.nc": LARGE,
        "junk.nc": bytes(5_000),
    }.items():
        (tmp_path / name).write_bytes(content)
    with open(tmp_path / "three GiB.nc", "wb") as sparse_file:
        sparse_file.seek(3 << 30)
        sparse_file.write(SMALL)
    expected = [("small.nc", 2.0), ("large.nc", 500.0), ("three GiB.nc", 2.0)]
    actual = read_outcomes(spark, str(tmp_path))
    assert_same_rows(
        actual,
        [("junk.nc", 0.0, "ERROR: BadZipF"), *((*row, "VALID") for row in expected)],
    )


def test_stream_decodes_each_file_exactly_once_regardless_of_size(
    spark, configure, tmp_path
):
    configure("spark.sql.sources.binaryFile.maxLength", 1_000)
    (raw_dir := tmp_path / "raw zone").joinpath("day=1").mkdir(parents=True)
    table = Table(spark, f"{tmp_path}/imagery", jobs.LANDED_IMAGERY_SCHEMA)
    file_batches = (
        {"small é+%20.nc": SMALL, "day=1/nested.nc": SMALL, "notes.txt": SMALL},
        {"large.nc": LARGE, "junk.nc": bytes(5_000), ".draft.nc": SMALL},
    )
    for files in file_batches:
        for name, content in files.items():
            (raw_dir / name).write_bytes(content)
        writer = jobs.append_imagery(
            RawZone(spark, str(raw_dir)).arriving_files(), table, NPZ
        )
        run_available_now(writer, f"{tmp_path}/checkpoint")
    expected = [("small é+%20.nc", 2.0), ("large.nc", 500.0)]
    assert_same_rows(table.read().select("filename", "mean_radiance"), expected)


def test_finds_duplicates_among_standalone_files(spark, tmp_path):
    for name, content in {"a.nc": SMALL, "b.nc": SMALL, "c.nc": LARGE}.items():
        (tmp_path / name).write_bytes(content)
    duplicates_df = acquisition.find_duplicate_files(
        scene_files(RawZone(spark, str(tmp_path)).files())
    )
    assert collect_rows(duplicates_df) == [("b.nc", "a.nc", len(SMALL))]


def test_oversized_file_on_spark_only_filesystem_yields_error_row(
    spark, configure, tmp_path
):
    configure("spark.sql.sources.binaryFile.maxLength", 1_000)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.zone.link./raw", tmp_path.as_uri()
    )
    (tmp_path / "small.nc").write_bytes(SMALL)
    (tmp_path / "large.nc").write_bytes(LARGE)
    actual = read_outcomes(spark, "viewfs://zone/raw")
    assert_same_rows(
        actual, [("small.nc", 2.0, "VALID"), ("large.nc", 0.0, "ERROR: OSError")]
    )


def test_missing_file_yields_error_row_but_unreachable_filesystem_raises(
    tmp_path, monkeypatch
):
    assert (
        "FileNotFound"
        in measure_row(NPZ, location=f"{tmp_path.as_uri()}/gone.nc")["error"]
    )
    monkeypatch.setattr(
        file_systems, "connect", lambda uri: open(tmp_path / "no connection")
    )
    with pytest.raises(OSError):
        measure_row(NPZ, location="s3a://scenes/a.nc")


@pytest.mark.parametrize("save", [np.savez, np.savez_compressed])
@pytest.mark.parametrize("place", ["mounted", "remote", "in the row"])
def test_peak_memory_depends_on_block_size_not_file_size(
    tmp_path, request, save, place
):
    cells = np.arange(16_000_000, dtype=np.int32).reshape(4_000, 4_000) % 4
    save(tmp_path / "scene.npz", CMI=cells, DQF=np.int8(cells == 3), unused=cells)
    base_uri = (
        request.getfixturevalue("remote") if place == "remote" else tmp_path.as_uri()
    )
    inline_row = {"content": (tmp_path / "scene.npz").read_bytes()}
    row = inline_row if place == "in the row" else {"location": f"{base_uri}/scene.npz"}
    tracemalloc.start()
    stats = measure_row(SceneFormat("npz", block_cells=50_000), good_only=True, **row)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (stats["cell_count"], stats["total"]) == (
        12_000_000,
        12_000_000,
    ) and peak_bytes < cells.nbytes / 8


@pytest.mark.parametrize("orders", ["CC", "CF", "FC", "FF"])
def test_quality_flags_align_with_cells_in_any_storage_order(orders):
    cells = np.arange(60).reshape(3, 4, 5)
    arrays = {
        "CMI": np.array(cells, order=orders[0]),
        "DQF": np.array(cells % 7, order=orders[1]),
    }
    stats = measure_row(
        SceneFormat("npz", block_cells=8), archive(**arrays), good_only=True
    )
    assert (stats["masked"], stats["total"]) == (True, sum(range(0, 60, 7)))


@pytest.mark.parametrize("member", ["CMI", "DQF", "unused"])
@pytest.mark.parametrize("good_only", [False, True])
def test_bit_flip_at_end_of_any_archive_member_fails_crc_check(member, good_only):
    arrays = {name: np.zeros(50_000, np.int64) for name in ("CMI", "DQF", "unused")}
    arrays[member][-1] = int.from_bytes(b"the last", "little")
    corrupted = archive(**arrays).replace(b"the last", b"the lasu")
    assert (
        "Bad CRC"
        in measure_row(
            SceneFormat("npz", block_cells=999), corrupted, good_only=good_only
        )["error"]
    )


@pytest.mark.parametrize(
    "change", [lambda data: data[:-8], lambda data: data + bytes(8)]
)
def test_array_length_must_match_header(change):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.writestr(
            "CMI.npy", change(zipfile.ZipFile(io.BytesIO(LARGE)).read("CMI.npy"))
        )
    assert "ValueError" in measure_row(NPZ, buffer.getvalue())["error"]


def test_netcdf_is_read_in_blocks_from_bytes_path_or_remote_stream(
    tmp_path, monkeypatch, request
):
    """The netCDF4 and h5netcdf packages are replaced with stubs."""
    attributes = {
        "_FillValue": -1,
        "_Unsigned": "true",
        "scale_factor": 0.5,
        "units": "K",
    }
    sources, blocks = [], []

    class Variable(np.ndarray):
        ncattrs, getncattr = staticmethod(attributes.keys), staticmethod(attributes.get)

        def __getitem__(self, index):
            blocks.append(np.asarray(self)[index])
            return blocks[-1]

    class Dataset(nullcontext):
        variables = {"CMI": np.int16([[-2, -1, 4]] * 4).view(Variable)}

        def __init__(self, source, mode="r", memory=None):
            super().__init__(self)
            sources.append(
                bytes(memory)
                if memory
                else source if isinstance(source, str) else source.read()
            )

        def set_auto_maskandscale(self, enabled):
            assert not enabled

    monkeypatch.setitem(sys.modules, "netCDF4", SimpleNamespace(Dataset=Dataset))
    monkeypatch.setitem(
        sys.modules,
        "h5netcdf",
        SimpleNamespace(legacyapi=SimpleNamespace(Dataset=Dataset)),
    )
    (tmp_path / "a.nc").write_bytes(b"on disk")
    scene_format = SceneFormat("netcdf", block_cells=6)
    stats = [
        measure_row(scene_format, b"in a row"),
        measure_row(scene_format, location=f"{tmp_path.as_uri()}/a.nc"),
    ]
    stats.append(
        measure_row(scene_format, location=f"{request.getfixturevalue('remote')}/a.nc")
    )
    assert sources == [b"in a row", str(tmp_path / "a.nc"), b"on disk"] and {
        block.size for block in blocks
    } == {6}
    assert {(row["cell_count"], row["lowest"], row["highest"]) for row in stats} == {
        (8, 2.0, 32767.0)
    }

    monkeypatch.setitem(sys.modules, "h5netcdf", None)
    with pytest.raises(ImportError):
        measure_row(scene_format, location="s3a://scenes/a.nc")


def test_missing_decoder_raises_import_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "netCDF4", None)
    with pytest.raises(ImportError):
        NETCDF.opener()
