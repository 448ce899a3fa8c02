"""Block-wise decoding of a satellite file from a seekable stream. This module runs on executors."""

import functools
import io
import math
import os
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass
from typing import Any, BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

# Packing attributes defined by the NetCDF conventions.
_PACKING_ATTRIBUTES = ("_FillValue", "_Unsigned", "scale_factor", "add_offset")
_NUMERIC_KINDS = "iuf"
_SKIP_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 16


@dataclass(frozen=True)
class SceneFormat:
    """Read settings for scene files: the container format, the variables to read and the block size in cells.

    ``container`` is ``netcdf``, or ``npz`` for a NumPy archive that stores the arrays and the packing
    attributes as members. NetCDF requires the netCDF4 package on the executors, plus h5netcdf to read
    standalone files in place from a remote file system.
    """

    container: str = "netcdf"
    variable: str = "CMI"
    quality_variable: str = "DQF"
    block_cells: int = 1 << 20

    def __post_init__(self):
        if self.container not in ("netcdf", "npz"):
            raise ValueError(f"unknown scene container {self.container!r}")

    def opener(self) -> Callable[[BinaryIO], AbstractContextManager["Raster"]]:
        """Return a context manager factory that opens a file stream as a ``Raster``.

        A missing library raises ``ImportError``. This must fail the job; otherwise every file would be
        treated as corrupt and an empty table would overwrite a valid one.
        """
        if self.container == "npz":
            return functools.partial(
                _open_npz, self, functools.lru_cache(1024)(_parse_npy_header)
            )
        import netCDF4

        return functools.partial(_open_netcdf, self, netCDF4)


NETCDF = SceneFormat("netcdf")
NPZ = SceneFormat("npz")


class Raster(NamedTuple):
    """An open raster file.

    ``blocks(with_flags)`` reads the raw cells in a single pass. Corruption may not be detected until then.
    """

    blocks: Callable[[bool], Iterator[tuple[np.ndarray, np.ndarray | None]]]
    packing: Mapping[str, Any]
    has_flags: bool

    def valid_cells(
        self, with_flags: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """Yield each block's unpacked values, excluding fill and NaN, with quality flags if requested and usable."""
        fill_value = self.packing.get("_FillValue")
        is_unsigned = str(self.packing.get("_Unsigned")).lower() in ("true", "1")
        scale = float(self.packing.get("scale_factor", 1))
        offset = float(self.packing.get("add_offset", 0))
        for packed, flags in self.blocks(with_flags and self.has_flags):
            valid_mask = (
                packed == packed
                if fill_value is None
                else (packed == packed) & (packed != fill_value)
            )
            if is_unsigned and packed.dtype.kind == "i":
                packed = packed.view(packed.dtype.str.replace("i", "u"))
            yield packed[valid_mask].astype(np.float64) * scale + offset, (
                None if flags is None else flags[valid_mask]
            )


def _build_raster(
    scene_format: SceneFormat,
    cells,
    packing: Mapping[str, Any],
    flags,
    read_blocks: Callable,
) -> Raster:
    if cells is None:
        raise ValueError(f"no variable {scene_format.variable}")
    if not _is_numeric(cells) or 0 in cells.shape:
        raise ValueError(f"{scene_format.variable} holds no numbers")
    return Raster(
        read_blocks,
        packing,
        flags is not None and _is_numeric(flags) and flags.shape == cells.shape,
    )


def _is_numeric(array) -> bool:
    return np.dtype(array.dtype).kind in _NUMERIC_KINDS


@contextmanager
def _open_netcdf(
    scene_format: SceneFormat, library, stream: BinaryIO
) -> Iterator[Raster]:
    with _open_netcdf_dataset(library, stream) as dataset:
        cells, flags = map(
            dataset.variables.get,
            (scene_format.variable, scene_format.quality_variable),
        )
        attribute_names = cells.ncattrs() if cells is not None else ()
        packing = {
            name: cells.getncattr(name)
            for name in _PACKING_ATTRIBUTES
            if name in attribute_names
        }

        def read_blocks(with_flags: bool) -> Iterator[tuple]:
            for index in _iter_block_slices(cells.shape, scene_format.block_cells):
                yield np.asarray(cells[index]), (
                    np.asarray(flags[index]) if with_flags else None
                )

        yield _build_raster(scene_format, cells, packing, flags, read_blocks)


def _open_netcdf_dataset(library, stream: BinaryIO):
    """Open a dataset without masking or scaling.

    netCDF4 only supports in-memory buffers and file paths, so other streams fall back to h5netcdf.
    """
    if isinstance(stream, pa.BufferReader):
        dataset = library.Dataset("scene.nc", memory=stream.read_buffer())
    elif isinstance(getattr(stream, "raw", None), io.FileIO):
        dataset = library.Dataset(os.fsdecode(stream.name))
    else:
        from h5netcdf import legacyapi

        return legacyapi.Dataset(stream, "r")
    dataset.set_auto_maskandscale(False)
    return dataset


def _iter_block_slices(shape: tuple[int, ...], block_cells: int) -> Iterator[tuple]:
    """Yield index tuples that split an array along its leading axes into blocks of at most ``block_cells``."""
    if not shape:
        yield (Ellipsis,)
    elif (inner_size := math.prod(shape[1:])) > block_cells:
        for index in range(shape[0]):
            yield from (
                (index, *inner_index)
                for inner_index in _iter_block_slices(shape[1:], block_cells)
            )
    else:
        step = block_cells // inner_size
        yield from ((slice(start, start + step),) for start in range(0, shape[0], step))


class _Member(NamedTuple):
    """An array in an NPZ archive, with its stream positioned just after the header."""

    stream: BinaryIO
    shape: tuple[int, ...]
    fortran_order: bool
    dtype: np.dtype

    def blocks(self, block_size: int) -> Iterator[np.ndarray]:
        """Yield blocks of values in storage order."""
        total = math.prod(self.shape)
        for start in range(0, total, block_size):
            count = min(block_size, total - start)
            yield np.frombuffer(
                self.stream.read(count * self.dtype.itemsize), self.dtype, count
            )
        if self.stream.read(1):
            raise ValueError("an array is longer than its header says")

    def blocks_beside(self, other: "_Member", block_size: int) -> Iterator[np.ndarray]:
        """Iterate over blocks in the storage order of ``other``, loading the full array only if the orders differ."""
        if self.fortran_order == other.fortran_order:
            return self.blocks(block_size)
        (values,) = self.blocks(math.prod(self.shape))
        transposed = values.reshape(
            self.shape[::-1] if self.fortran_order else self.shape
        ).T
        return (
            transposed.flat[start : start + block_size]
            for start in range(0, transposed.size, block_size)
        )

    def scalar(self) -> Any:
        """Return the value of a single-element array."""
        ((value,),) = self.blocks(2)
        return value


@contextmanager
def _open_npz(
    scene_format: SceneFormat, layout_of: Callable, stream: BinaryIO
) -> Iterator[Raster]:
    with zipfile.ZipFile(stream) as archive:
        streams = [
            (info.filename.removesuffix(".npy"), archive.open(info))
            for info in archive.infolist()
        ]
        streams_by_name = dict(streams)
        block_size = scene_format.block_cells

        def open_member(name: str) -> _Member | None:
            return (
                _Member(
                    streams_by_name[name],
                    *layout_of(_read_npy_header(streams_by_name[name])),
                )
                if name in streams_by_name
                else None
            )

        def read_blocks(with_flags: bool) -> Iterator[tuple]:
            if with_flags:
                yield from zip(
                    cells.blocks(block_size), flags.blocks_beside(cells, block_size)
                )
            else:
                yield from ((packed, None) for packed in cells.blocks(block_size))
            # A member's checksum is only verified at EOF, so drain every stream.
            for _, member_stream in streams:
                while member_stream.read(_SKIP_BYTES):
                    pass

        cells, flags = open_member(scene_format.variable), None
        with suppress(ValueError):
            flags = open_member(scene_format.quality_variable)
        packing = {
            name: open_member(name).scalar()
            for name in _PACKING_ATTRIBUTES
            if name in streams_by_name
        }
        yield _build_raster(scene_format, cells, packing, flags, read_blocks)


def _read_npy_header(stream: BinaryIO) -> bytes:
    """Read the NPY magic string, version, header length (2 bytes, or 4 from version 2) and header data."""
    prefix = stream.read(10)
    prefix += b"" if prefix[6:7] == b"\x01" else stream.read(2)
    return prefix + stream.read(
        min(int.from_bytes(prefix[8:], "little"), _MAX_HEADER_BYTES)
    )


def _parse_npy_header(header: bytes) -> tuple[tuple[int, ...], bool, np.dtype]:
    """Parse an NPY header. Files of the same product have identical headers, so callers cache the result."""
    stream = io.BytesIO(header)
    if np.lib.format.read_magic(stream) == (1, 0):
        return np.lib.format.read_array_header_1_0(stream)
    return np.lib.format.read_array_header_2_0(stream)
