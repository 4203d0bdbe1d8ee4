"""Word and byte arrays of a batch of texts, for tasks that work on NumPy arrays.

Words are runs of bytes other than space and the control characters 9 to 13;
case folding touches A-Z only. All hashes are 64-bit, depend on the content
alone and are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in runs of about this many bytes, as their arrays need some fifty times the memory; a longer text makes a run of its own.
RUN_BYTES = 1 << 19

#: Base of the polynomial hashes; odd, so that it has an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: An arbitrary odd number for each byte value.
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: True for the bytes between words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: True for every byte that belongs to no letter; bytes above 127 count as letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = int(BASE)) -> np.ndarray:
    """The first n powers of ``base``, modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs: (first row, bytes, row offsets into the bytes). Null counts as empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset: filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(filled):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + run_bytes, "right")) - 1)
        yield row, data[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row]
        row = stop


def short_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for work that needs much more memory than the rows themselves.

    At the end, memory that Arrow keeps for later use goes back to the system, as a worker process outlives its task.
    """
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)
        del batch
    pa.default_memory_pool().release_unused()


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE,
                starts_with: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a run, and for each row the index of its first word (one more entry at the end).

    With ``starts_with``, the result has a row of hashes for each length in it,
    taken over the first so many bytes of each word, and a last one for whole
    words; a word no longer than that has the same hash in both.
    """
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros((len(starts_with) + 1, 0) if starts_with else 0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    place[: starts[0]] = 0
    value = BYTE_VALUES[_LOWER[data]] * powers(int(place.max()) + 1)[place]
    value[~inside] = 0
    whole = mix(np.add.reduceat(value, starts))
    if starts_with:
        whole = np.stack([mix(np.add.reduceat(np.where(place < k, value, np.uint64(0)), starts))
                          for k in starts_with] + [whole])
    return whole, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes, sorted, of all runs of ``width`` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    width_here = min(width, len(words))
    total = np.full(len(words) - width_here + 1, width_here, np.uint64)
    for k in range(width_here):
        total = mix(total * BASE + words[k: len(words) - width_here + 1 + k])
    return np.unique(total)
