"""Helpers shared by the operators: Arrow batches, words, hashes and stored intermediate tables."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ratingscope.session import scratch_path

#: Rows and bytes that a step gets at once.  A single row may be larger.
BATCH_ROWS, BATCH_BYTES = 256, 16 << 20

_ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=4)
def _shipped(application: str) -> str:
    folder = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    target = os.path.join(tempfile.mkdtemp(prefix="ratingscope-code-"), "ratingscope")
    return shutil.make_archive(target, "zip", folder, "ratingscope")


def ship_package(spark: SparkSession) -> None:
    """Let executors import this package, wherever the session was started."""
    sc = spark.sparkContext
    archive = _shipped(sc.applicationId)
    if archive not in sc._python_includes and os.path.basename(archive) not in sc._python_includes:
        sc.addPyFile(archive)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int, most: int = BATCH_BYTES
                  ) -> Iterator[pa.RecordBatch]:
    """Cut batches until each holds at most ``rows`` rows and ``most`` bytes, or a single row."""
    for batch in batches:
        waiting = [batch.slice(k, rows) for k in range(0, len(batch), rows)][::-1]
        while waiting:
            part = waiting.pop()
            half = len(part) // 2
            if half and part.nbytes > most:
                waiting += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def map_rows(df: DataFrame, columns: list, step: Callable, schema: str,
             batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Apply ``step(iterator of record batches) -> iterator of column dicts`` to chosen columns.

    Only ``columns`` reach Python, so clashing or extra columns of the input do no harm.  The step gets at
    most ``batch_rows`` rows at once, whatever batches the session sends.
    """
    ship_package(df.sparkSession)
    target = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in step(small_batches(batches, batch_rows)):
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) else pa.array(x, type=f.type)
                 for x, f in ((out[f.name], f) for f in arrow)], schema=arrow)
            del out
        # The worker stays for other tasks, and others need the memory.
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc keeps freed pages
        if trim:
            trim(0)

    return df.select(*columns).mapInArrow(run, target)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [x or "" for x in batch.column(column).to_pylist()]


def lower_ascii(text: str) -> bytes:
    """UTF-8 bytes with A-Z in lower case and everything else unchanged."""
    return text.encode("utf-8", "surrogatepass").translate(_ASCII_LOWER)


def blank_words(text: str) -> list[bytes]:
    """Lower-cased words between ASCII white space (space, tab to carriage return)."""
    return lower_ascii(text).split()


def word_hashes(words: Iterable[bytes], count: int) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as byte planes of their gaps; empty planes compress away."""
    gaps = np.diff(values.astype("<u8"), prepend=np.uint64(0))
    return np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    """The integers that :func:`pack_sorted` packed."""
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``flat[start:start + length]``."""
    total = int(lengths.sum())
    if not total:
        return flat[:0]
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[shift + np.arange(total)]


def crc_bucket(column: str, buckets: int):
    """The crc32 of an id written as text, modulo ``buckets``: a stable split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def bitmap(keys: DataFrame, column: str, size: int = 1 << 19) -> np.ndarray:
    """A bitmap of ``size`` bytes with a bit set for each 64-bit key.

    It thins out rows before a join; more keys let more rows through, but never lose one.
    """
    def mark(batches: Iterator) -> Iterator[dict]:
        bits = np.zeros(8 * size, bool)
        for batch in batches:
            bits[_slots(np.asarray(batch.column("key")), size)] = True
        slices = np.packbits(bits, bitorder="little").reshape(64, -1)
        used = np.flatnonzero(slices.any(1))
        yield {"slice": used, "bits": [x.tobytes() for x in slices[used]]}

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        both = np.bitwise_or.reduce([np.frombuffer(x, np.uint8) for x in group["bits"]])
        return pd.DataFrame({"slice": group["slice"][:1], "bits": [both.tobytes()]})

    parts = map_rows(keys.coalesce(32), [F.col(column).alias("key")], mark, "slice int, bits binary", 4096)
    out = np.zeros((64, size // 64), np.uint8)
    for part, bits in parts.groupBy("slice").applyInPandas(unite, "slice int, bits binary").collect():
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64)) % np.uint64(8 * size)).astype(np.int64)


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be among those a bitmap was made of."""
    slots = _slots(keys, len(bits))
    return bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
