"""Words of a text as hashes, and the Arrow plumbing that operators share.

Words are maximal runs of anything but the six ASCII white-space characters.
Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes hashed at a time, so that a text of any length needs bounded memory.
BLOCK_BYTES = 1 << 20

#: Rows that Spark hands to Python at a time. Its own default of 10,000 takes hundreds of
#: megabytes on both sides when texts are long.
BATCH_ROWS = 1000

#: Bytes of a batch that are worked on at a time.
SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[SPACE] = 0
_LOWERED_VALUES = _BYTE_VALUES.copy()
_LOWERED_VALUES[65:91] = _BYTE_VALUES[97:123]
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))
_FAR_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that any of their bits may serve as a key."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions of the first byte of each word."""
    inside = ~SPACE[data]
    inside[1:] &= SPACE[data[:-1]]
    return np.flatnonzero(inside)


def _block_hashes(data: np.ndarray, lower: bool) -> np.ndarray:
    starts = word_starts(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    data = data[starts[0] :]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    weight = _POWERS[place & 0xFFFF]
    if len(data) > 0xFFFF:
        weight = weight + (place >> 16).astype(np.uint64) * _FAR_STEP
    return mix(np.add.reduceat((_LOWERED_VALUES if lower else _BYTE_VALUES)[data] * weight, starts))


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One hash per word in text order; ``lower`` makes A-Z equal to a-z."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= BLOCK_BYTES:
        return _block_hashes(data, lower)
    parts, start = [], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data) and not SPACE[data[end]]:
            gaps = np.flatnonzero(SPACE[data[end : end + BLOCK_BYTES]])
            end = end + int(gaps[0]) if len(gaps) else min(end + BLOCK_BYTES, len(data))
        parts.append(_block_hashes(data[start:end], lower))
        start = end
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in text order; none for fewer words."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    total = words[:count] * _POWERS[0]
    for i in range(1, size):
        total = total + words[i : i + count] * _POWERS[i]
    return mix(total)


def shingle_set(text: bytes, size: int, lower: bool = True) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words. A shorter text counts
    as one run of all its words; a text without words has none."""
    words = word_hashes(text, lower)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about SLICE_BYTES, for functions that build much from little."""
    step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def use_small_batches(df: DataFrame) -> None:
    """Sets the session's rows per batch to BATCH_ROWS, unless it is lower already."""
    setting, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= BATCH_ROWS:
        conf.set(setting, str(BATCH_ROWS))


def map_columns(df: DataFrame, schema: str, function: Callable[[pa.RecordBatch], dict[str, object]], sliced: bool = False) -> DataFrame:
    """Applies a function from a batch to named columns on the executors. If ``sliced``,
    the function gets a large batch in parts. Lowers the session's rows per batch."""
    use_small_batches(df)
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch) if sliced else [batch] * bool(batch.num_rows):
                columns = function(part)
                yield pa.RecordBatch.from_arrays([_as_array(columns[name]) for name in names], names=names)

    return df.mapInArrow(run, schema)


def _as_array(values: object) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names, so that no other
    column of the input can clash with its own."""
    return df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def number_rows(df: DataFrame) -> tuple[DataFrame, str]:
    """Adds a number per row, under a name that no column has. The same rows in the same
    order get the same numbers again."""
    name = "row"
    while name in map(str.lower, df.columns):
        name += "_"
    return df.withColumn(name, F.monotonically_increasing_id()), name


def text_bytes(batch: pa.RecordBatch, name: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of each text; NULL gives no bytes."""
    for value in batch.column(name).cast(pa.large_binary()):
        yield value.as_py() or b""
