"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and an odd base for polynomial hashes.
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
_HASH_BASE = 0x9E3779B97F4A7C15

ArrowColumn = pa.Array | pa.ChunkedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` hashes, in about log2(width) passes."""
    if width == 1:
        return hashes
    half_width = width // 2
    half_hashes = rolling_hashes(hashes, half_width)
    combined = (
        half_hashes[:-half_width] * pow(_HASH_BASE, half_width, 1 << 64)
        + half_hashes[half_width:]
    )
    return combined[:-1] * _HASH_BASE + hashes[width - 1 :] if width % 2 else combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting integers is several times faster than ``np.unique``'s hashing."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type
) -> np.ndarray:
    """Reduce each segment of ``values`` with ``ufunc``, returning zero for empty segments."""
    results = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    results[is_nonempty] = ufunc.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=dtype
    )
    return results


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment as one value of an Arrow binary column."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def from_binary(
    column: ArrowColumn, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column written by :func:`to_binary` into values and offsets."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a flat Spark DDL schema such as ``"doc_id long, text string"`` to an Arrow schema."""
    return pa.schema(
        (name, "int64" if dtype == "long" else dtype)
        for name, dtype in map(str.split, ddl.split(","))
    )
