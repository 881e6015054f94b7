"""Text column helpers, and a flat array representation of text batches for NumPy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    substring,
    unhex,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Intermediate arrays use tens of bytes per byte of text, so Arrow batches are split to about this size.
BATCH_BYTES = 2 << 20


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text, returning zero for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def text_key(text: Column) -> Column:
    """Return a 16-byte hash for use as a join or grouping key. Null and empty texts have the same hash."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous UTF-8 buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return a view of the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and their byte offsets, with the total byte length as the last offset."""
        code_points = np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")
        return code_points, np.flatnonzero(np.append(self.data & 0xC0 != 0x80, True))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Copy the given byte ranges into a new batch with one text per range."""
        return Texts(
            self.data[expand_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the batch, returning the distinct texts and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.from_arrow(encoded.dictionary), encoded.indices.to_numpy()


def map_text_batches(
    text: Column, func: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of about ``BATCH_BYTES``.

    A text is never split across batches, and nulls are passed as empty strings.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunk_ids = (
                lengths_to_offsets(pc.binary_length(batch).to_numpy())[:-1]
                // BATCH_BYTES
            )
            _, starts, sizes = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            for start, size in zip(starts, sizes):
                yield func(Texts.from_arrow(batch.slice(start, size)))

    return arrow_udf(process_batches, return_type)(make_valid_utf8(null_to_empty(text)))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
