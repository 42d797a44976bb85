"""Vectorized word splitting on flat arrays within a task. Separators are ASCII, so UTF-8 can be split as bytes."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.llm.corpus import WHITE_SPACE

SPACES = WHITE_SPACE.encode()
SPACES_AND_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# Target text size per batch; intermediate arrays take about 20x as much. `ROW_BYTES` covers per-row overhead,
# since empty rows use memory too.
TEXT_BATCH_BYTES = 2 << 20
ROW_BYTES = 16


class Words(NamedTuple):
    """Flattened words for a batch of texts. The words of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def encoded(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the dictionary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def with_ends(self) -> "Words":
        """Return the words with an empty word appended to each text as an end-of-text token."""
        data, offsets = to_raw_bytes(self.values)
        offsets = np.insert(offsets, self.bounds[1:], offsets[self.bounds[1:]])
        return Words(
            from_raw_bytes(data, offsets), self.bounds + np.arange(len(self.bounds))
        )


def split_words(texts: pa.Array, separators: bytes = SPACES) -> Words:
    """Split texts into words on any byte in `separators`, lowercasing ASCII letters."""
    data, offsets = to_raw_bytes(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = raw.translate(LOWER_CASE, separators)
    values = from_raw_bytes(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return Words(values, np.searchsorted(np.flatnonzero(is_word_start), offsets))


def to_raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and its value offsets, including the final end offset."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from a data buffer and offsets. The inverse of `to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into consecutive index ranges that each sum to less than `limit`, excluding their last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `TEXT_BATCH_BYTES` of `text` each."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, TEXT_BATCH_BYTES
        ):
            yield batch.slice(start, end - start)


def apply_numeric_text_udf(
    func: Callable[[pa.Array], np.ndarray], return_type: str, text: Column
) -> Column:
    """Apply `func` to non-null texts in batches, as an Arrow UDF with the SQL type `return_type`."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            func(batch["text"])
            for batch in split_text_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate(results))

    return F.arrow_udf(apply_in_batches, return_type)(text)
