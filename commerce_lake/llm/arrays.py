"""Words of whole texts as numpy arrays, straight from Arrow buffers.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes of one class
(see the ``*_BYTES`` tables), and is known by a 64-bit hash, so no Python string
is made per word. Work goes in slices of a few megabytes whatever the size of
the Arrow batch, which bounds the memory of a Python worker.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 21
_CHUNK = 1 << 18

_BYTE = np.arange(256)
#: 1 for every byte that is not ASCII white space.
SPACED_BYTES = np.where((_BYTE == 0x20) | ((_BYTE >= 9) & (_BYTE <= 13)), 0, 1).astype(np.uint8)
#: 1 for ASCII letters, digits and every byte of a non-ASCII character.
ALNUM_BYTES = np.where(
    ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128),
    1,
    0,
).astype(np.uint8)
#: As ALNUM_BYTES, and 2 for punctuation, so that "WORD!!" gives "WORD" and "!!".
TOKEN_BYTES = np.where((SPACED_BYTES == 1) & (ALNUM_BYTES == 0), 2, ALNUM_BYTES).astype(np.uint8)
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def prefix_hashes(values: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums: values[s:e] hashes to (out[e] - out[s]) * base**-s."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=out[1:])
    return out


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; the spans are sorted and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    up, down = powers(min(len(data), 2 * _CHUNK) + 1)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, a + _CHUNK)))
        s, e = starts[i:j] - a, ends[i:j] - a
        if e[-1] > len(up):  # one enormous word
            up, down = powers(int(e[-1]))
        sums = prefix_hashes(_BYTE_VALUE[data[a : a + int(e[-1])]], up)
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()
#: Longer spans are few, and handled one by one.
_LONG_SPAN = 64


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """CRC-32 of each byte span; ``before`` is the CRC-32 of what precedes the span."""
    lengths = ends - starts
    out = np.array(np.broadcast_to(np.asarray(before, np.uint32), len(starts)))
    for i in np.flatnonzero(lengths > _LONG_SPAN):
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(out[i]))
    short = np.flatnonzero(lengths <= _LONG_SPAN)
    falling = np.argsort(-lengths[short].astype(np.int8), kind="stable")
    short = short[falling]
    crc, at = ~out[short], starts[short]
    over = len(short) - np.cumsum(np.bincount(lengths[short], minlength=1))  # spans longer than 0, 1, 2 bytes
    for i, n in enumerate(over[over > 0]):
        crc[:n] = _CRC[(crc[:n] ^ data[at[:n] + i]) & 255] ^ crc[:n] >> 8
    out[short] = ~crc
    return out


class Texts(NamedTuple):
    """Bytes of consecutive texts: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray
    null: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Words of consecutive texts: those of text i are at offsets[i]:offsets[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    null = column.is_null().to_numpy(zero_copy_only=False)
    column = pc.fill_null(column, "") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0], null)


def latin_letters(data: np.ndarray) -> np.ndarray:
    """1 for every byte of A-Z, a-z and U+00C0 to U+00FF; the latter are two bytes, the first being 0xC3."""
    kind = ((data | 32) - np.uint8(97) < 26) | (data == 0xC3)
    kind[1:] |= data[:-1] == 0xC3
    return kind.astype(np.uint8)


def words_of(texts: Texts, classes: np.ndarray | Callable[[np.ndarray], np.ndarray], lower: bool = False) -> Words:
    """Boundaries and hashes of all words; a word never spans two texts."""
    data = LOWER[texts.data] if lower else texts.data
    n = len(data)
    kind = classes(data) if callable(classes) else classes[data]
    cut = np.empty(n + 1, bool)  # cut[i]: a boundary lies before byte i
    cut[1:n] = kind[1:] != kind[:-1]
    cut[texts.offsets] = True
    cut = np.flatnonzero(cut)
    start, end = cut[:-1], cut[1:]
    if n:
        word = kind[start] > 0
        start, end = start[word], end[word]
    return Words(start, end, hash_spans(data, start, end), np.searchsorted(start, texts.offsets))


def grams(values: np.ndarray, n: int) -> np.ndarray:
    """Hashes of n consecutive values; entry i covers values[i:i + n]."""
    if len(values) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(values) - n + 1, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += values[k : k + len(out)]
    return mix(out)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64) + 1)
    lo = 0
    while lo < len(sizes):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield lo, hi
        lo = hi


def quoted(name: str):
    """Column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_texts(
    df: DataFrame,
    text: str,
    compute: Callable[..., list | dict],
    fields: list[StructField],
    keep: list[str] | None = None,
    using: list[str] | None = None,
) -> DataFrame:
    """Add ``fields``, computed from whole texts, to the columns named in ``keep`` (default: all).

    ``compute`` gets a slice of texts and returns one array for each field. It
    may return a dict instead: ``rows`` names the text that each result row
    belongs to (several or none for a text), ``columns`` holds the arrays. The
    columns named in ``using`` are passed to it as further Arrow arrays. A column
    of ``df`` that has the name of a new field is replaced.
    """
    using = using or []
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(
        *[quoted(c).alias(f"__kept{i}") for i, c in enumerate(kept)],  # mapInArrow can't read names with dots
        quoted(text).cast("string").alias("__text"),
        *[quoted(c).alias(f"__using{i}") for i, c in enumerate(using)],
    )
    schema = StructType([StructField(c, source.schema[i].dataType) for i, c in enumerate(kept)] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        types = arrow.types[len(kept) :]
        for batch in batches:
            column = batch.column(len(kept))
            for lo, hi in slices(column):
                more = [c.slice(lo, hi - lo) for c in batch.columns[len(kept) + 1 :]]
                out = compute(texts_of(column.slice(lo, hi - lo)), *more)
                old = [batch.column(i).slice(lo, hi - lo) for i in range(len(kept))]
                if isinstance(out, dict):
                    rows = pa.array(out["rows"], pa.int64())
                    old = [c.take(rows) for c in old]
                    out = out["columns"]
                cols = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(out, types)]
                yield pa.RecordBatch.from_arrays(old + cols, names=arrow.names)

    return source.mapInArrow(run, schema)


def range_sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sum of values[first:last] for each range; empty ranges give 0."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[last] - total[first]
