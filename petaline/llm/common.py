"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petaline.session import fresh_dir

#: Words are what stands between these characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that a worker cuts into words at once; a longer text is taken alone.
SLICE_BYTES = 16 << 20


def text_of(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def digest(*columns: Column) -> Column:
    """A 128-bit digest as two numbers, for corpora where 64 bits would collide."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("second"), *columns).alias("b"))


def saved(df: DataFrame) -> DataFrame:
    """Compute once and keep as compressed columns in the session's shared folder.

    The size of what was written is known, so Spark broadcasts small results in
    later joins by itself.
    """
    path = fresh_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts with up to ``most`` bytes each."""
    start, total = 0, 0
    for row, size in enumerate(pc.binary_length(texts).to_pylist()):
        if total and total + size > most:
            yield start, row
            start, total = row, 0
        total += size
    yield start, len(texts)


def small_batches(batch: pa.RecordBatch, *texts: str, rows: int = 512, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with up to ``rows`` rows whose ``texts`` columns hold up to ``most`` bytes together.

    A longer row comes alone.  Arrays over all words of a part take many times its texts' bytes.
    """
    size = np.zeros(len(batch), dtype=np.int64)
    for column in texts:
        size += pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(size), 0
    while at < len(batch):
        full = int(np.searchsorted(ends, ends[at] - size[at] + most, "right"))
        to = min(max(full, at + 1), at + rows, len(batch))
        yield batch.slice(at, to - at)
        at = to
    # Workers outlive their tasks, and what Arrow keeps for later counts against the executor.
    pa.default_memory_pool().release_unused()
