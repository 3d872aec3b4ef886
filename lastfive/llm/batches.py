"""Process Arrow batches of text inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow array function to a string or binary column, one slice of rows at a time.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for a filter.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))

    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield array slices of about `slice_bytes`. Individual values are never split."""
    end_offsets = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(values)]):
        yield values.slice(start, end - start)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str, payload_col: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key to about `slice_bytes`, keeping each group together."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key_col].to_numpy()
        group_starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        byte_offsets = lengths_to_offsets(
            pc.binary_length(rows[payload_col]).to_numpy()
        )[group_starts]
        boundaries = [0, *group_starts[1:][np.diff(byte_offsets // slice_bytes) > 0]]
        for start, end in pairwise(boundaries):
            yield rows.slice(start, end - start)
        pending = [rows.slice(boundaries[-1])]
    yield from pending


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text `t` is `vocabulary[ids[offsets[t]:offsets[t + 1]]]`. Anything that depends only on the word
    itself is computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on Unicode whitespace."""
        return cls.of_lists(pc.utf8_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from lists of words, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        ids = encoded.indices.to_numpy()[self.ids]
        return Words(encoded.dictionary, ids, self.offsets)._without_empty()

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.offsets)

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.offsets, self.vocabulary.take(self.ids)), " "
        )

    def _without_empty(self) -> "Words":
        empty_id = pc.index(self.vocabulary, "").as_py()
        if empty_id < 0:
            return self
        is_nonempty = self.ids != empty_id
        return Words(
            self.vocabulary,
            self.ids[is_nonempty],
            lengths_to_offsets(is_nonempty)[self.offsets],
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of a numeric array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of non-null strings."""
    utf32 = str(flatten_bytes(strings)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )
