"""Count-min sketches that tell which keys of a large table occur once.

A sketch never counts too low: a key that it counts once does occur once.
Counts stop at two, and the finished sketch keeps one bit a cell.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Cells for each key and row of the sketch, and bounds of a row's length (as powers of two).
#: Beyond the upper bound more single keys pass for repeated ones; none is missed.
CELLS_PER_KEY = 4
LEAST_BITS, MOST_BITS = 16, 26
#: Cells that travel in one piece.
_PIECE = 1 << 16


def repeated_cells(keys: DataFrame, columns: list[str]) -> list[np.ndarray]:
    """For each column of 64-bit hashes, one bit per cell: set where two or more rows fell.

    Every task counts its rows and sends the pieces of its sketch that are not
    empty; each piece is then added up as it arrives. Only the bits, 16 MB a
    column at most, reach the driver.
    """
    bits = min(max(int(keys.count() * CELLS_PER_KEY).bit_length(), LEAST_BITS), MOST_BITS)
    cells, width = 1 << bits, len(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(width * cells, np.uint8)
        for batch in batches:
            for row in range(width):
                at, n = np.unique(cell(batch.column(row), cells), return_counts=True)
                at += row * cells
                seen[at] = np.minimum(seen[at] + np.minimum(n, 2), 2)
        for start in range(0, len(seen), _PIECE):
            if seen[start : start + _PIECE].any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([start // _PIECE]), "counts": pa.array([zlib.compress(seen[start : start + _PIECE], 1)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, total = None, None
        finished = lambda: pa.RecordBatch.from_pydict({"piece": pa.array([piece]), "counts": pa.array([np.packbits(total == 2).tobytes()], pa.binary())})
        for batch in batches:
            for at, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(zlib.decompress(packed), np.uint8)
                if at == piece:
                    total = np.minimum(total + counts, 2)
                    continue
                if piece is not None:
                    yield finished()
                piece, total = at, counts
        if piece is not None:
            yield finished()

    shape = "piece long, counts binary"
    pieces = keys.select(*columns).mapInArrow(count, shape).repartition("piece").sortWithinPartitions("piece").mapInArrow(add, shape)
    found = np.zeros(width * cells // 8, np.uint8)
    for part in pieces.collect():
        found[part.piece * _PIECE // 8 : (part.piece + 1) * _PIECE // 8] = np.frombuffer(part.counts, np.uint8)
    return list(found.reshape(width, -1))


def cell(hashes: pa.Array, cells: int) -> np.ndarray:
    """The cell of each hash in a row of ``cells``."""
    return hashes.to_numpy(zero_copy_only=False).astype(np.int64) & (cells - 1)


def may_repeat(sketch: list[np.ndarray], hashes: list[pa.Array]) -> np.ndarray:
    """False for keys that occur once for certain; ``hashes`` has a column for each row of the sketch."""
    found = np.ones(len(hashes[0]), bool)
    for row, column in zip(sketch, hashes):
        at = cell(column, len(row) * 8)
        found &= (row[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
    return found
