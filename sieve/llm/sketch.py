"""Count-min sketches that tell which of very many hashes occur more than once.

Each task counts its hashes in a sketch of its own, which leaves it as the cells that are not
empty.  The sketches are added up by slices of cells.  Counts stop at two, so the sum takes a bit for each
cell and can be sent to every task; its width follows the number of hashes up to 2 x 64 MB.  An
estimate is never too low: a hash that is estimated once occurs once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_ROWS = 2
_SLICE_BITS = 18
_CELLS_FOR_EACH = 8
_MOST_BITS = 29
_HELD = 1 << 22
_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def sketch_bits(n: int) -> int:
    """The width of a sketch for ``n`` hashes, as a power of two."""
    return min(max((_CELLS_FOR_EACH * n).bit_length(), _SLICE_BITS), _MOST_BITS)


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    x = hashes.view(np.uint64) * np.uint64(_SEEDS[row])
    return ((x ^ (x >> np.uint64(32))) * np.uint64(_SEEDS[row]) >> np.uint64(64 - bits)).astype(np.int64)


def _own_sketch(bits: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def filled_cells() -> pa.RecordBatch:
            hashes, slices, cells, twice = np.concatenate(held), [], [], []
            held.clear()
            for row in range(_ROWS):
                cell, n = np.unique(_cells(hashes, row, bits), return_counts=True)
                edges = np.flatnonzero(np.diff(cell >> _SLICE_BITS, prepend=-1))
                for part, more in zip(np.split(cell, edges[1:]), np.split(n > 1, edges[1:])):
                    slices.append((row << (bits - _SLICE_BITS)) + int(part[0] >> _SLICE_BITS))
                    cells.append((part & ((1 << _SLICE_BITS) - 1)).astype(np.uint32).tobytes())
                    twice.append(np.packbits(more).tobytes())
            return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(cells, pa.binary()), pa.array(twice, pa.binary())], ["slice", "cells", "twice"])

        for batch in batches:
            held.append(batch.column(0).drop_null().to_numpy())
            if sum(map(len, held)) > _HELD:
                yield filled_cells()
        if sum(map(len, held)):
            yield filled_cells()

    return sketch


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for place, cells, more in zip(*(x.to_pylist() for x in batch.columns)):
            if place not in once:
                once[place], twice[place] = np.zeros(1 << _SLICE_BITS, bool), np.zeros(1 << _SLICE_BITS, bool)
            cell = np.frombuffer(cells, np.uint32)
            twice[place][cell] |= once[place][cell] | np.unpackbits(np.frombuffer(more, np.uint8), count=len(cell)).astype(bool)
            once[place][cell] = True
    yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()), pa.array([np.packbits(x).tobytes() for x in twice.values()], pa.binary())], ["slice", "bits"])


def sketch_of(hashes: DataFrame, bits: int) -> np.ndarray:
    """The summed sketch of the one column of ``hashes``: a bit for each cell counted twice or more."""
    own = hashes.mapInArrow(_own_sketch(bits), "slice int, cells binary, twice binary")
    summed = np.zeros((_ROWS << (bits - _SLICE_BITS), (1 << _SLICE_BITS) // 8), np.uint8)
    for row in own.repartition("slice").mapInArrow(_add, "slice int, bits binary").collect():  # a row for each slice
        summed[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return summed.reshape(_ROWS, -1)


def may_repeat(sketch: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may occur more than once; all others do not."""
    bits = (8 * sketch.shape[1]).bit_length() - 1
    found = np.ones(len(hashes), bool)
    for row in range(_ROWS):
        cell = _cells(hashes, row, bits)
        found &= (sketch[row][cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)
    return found
