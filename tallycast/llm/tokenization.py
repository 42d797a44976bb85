"""Tokenize text with a `tokenizers` file, several times faster than calling the library directly.

Words repeat heavily in a corpus, so texts are split into chunks at boundaries that no token spans. Only chunks missing
from the worker's cache are tokenized, and Arrow assembles each text's token ids from those of its chunks.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallycast.llm.corpus import share
from tallycast.llm.words import (
    sizes_to_offsets,
    from_raw_bytes,
    split_ranges_by_size,
    to_raw_bytes,
)

MAX_MEMO_BYTES = 32 << 20
MAX_BYTES_PER_CALL = 64 << 10

# Byte flags for finding chunk boundaries. All non-ASCII whitespace starts with one of `WHITESPACE_LEAD_BYTES`.
BLANK, VISIBLE, LETTER, PUNCTUATION = 1, 2, 4, 8
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
BYTE_KINDS = bytes(
    BLANK * (code in b" \n")
    | VISIBLE * (code > 0x20 and code not in WHITESPACE_LEAD_BYTES)
    | LETTER * bytes([code]).isalpha()
    | PUNCTUATION * (code in b".,!?;:")
    for code in range(256)
)

# Sample text with every type of chunk boundary, used to check whether a tokenizer's tokens can span them.
PROBE_TEXT = (
    "It is in the  end,  of the day.\n\nWe'll see:\r\n 12 345  x!? ́e\nété; (a) .\nOK"
)


class Encoder:
    """Encodes text columns. Serialized with just the tokenizer definition; each worker builds its state lazily."""

    def __init__(self, definition: str, end_id: int):
        self.definition, self.end_id = definition, end_id
        self.tokenizer = self.memo = None
        tokenizer = _load_tokenizer(definition)
        self.n_ids = max(*tokenizer.get_vocab().values(), end_id) + 1
        self.can_cut = _supports_chunking(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending `end_id` to each. Returns the flat token ids and per-text offsets."""
        data, offsets = to_raw_bytes(texts)
        boundaries = (
            _find_chunk_boundaries(data, offsets)
            if self.can_cut
            else np.unique(offsets)
        )
        chunks = from_raw_bytes(data, boundaries).dictionary_encode()
        id_lists = self._ids_of(chunks.dictionary).take(chunks.indices)
        bounds = sizes_to_offsets(id_lists.value_lengths().to_numpy())[
            np.searchsorted(boundaries, offsets)
        ]
        return np.insert(
            id_lists.flatten().to_numpy(), bounds[1:], self.end_id
        ), bounds + np.arange(len(bounds))

    def _ids_of(self, chunks: pa.Array) -> pa.LargeListArray:
        if self.tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = _load_tokenizer(self.definition)
        if self.memo is None or self.memo.nbytes > MAX_MEMO_BYTES:
            self.memo = _tokenize_chunks(self.tokenizer, chunks[:0])
        chunk_indices = pc.index_in(self.memo["chunk"], chunks).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.memo) + np.arange(len(cache_misses))
        self.memo = pa.concat_batches(
            [self.memo, _tokenize_chunks(self.tokenizer, chunks.take(cache_misses))]
        )
        return self.memo["ids"].take(cache_indices)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Broadcast an `Encoder`. Executors do not need the file, and each worker reuses its cache across tasks."""
    return share(spark, Encoder(Path(path).read_text(encoding="utf-8"), end_id))


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    """Check that chunking preserves the ids of `PROBE_TEXT` and all added tokens. If not, texts are encoded whole."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    text = pa.array(
        [" ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])], pa.large_binary()
    )
    data, offsets = to_raw_bytes(text)
    chunks = from_raw_bytes(data, _find_chunk_boundaries(data, offsets))
    return (
        _tokenize_chunks(tokenizer, chunks)["ids"]
        .flatten()
        .equals(_tokenize_chunks(tokenizer, text)["ids"].flatten())
    )


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into chunks.

    Boundaries fall between texts, before a space or newline that directly precedes a visible character, and between
    a letter and punctuation.
    """
    byte_flags = np.frombuffer(data.tobytes().translate(BYTE_KINDS) + b"\0", np.uint8)
    is_visible_in_text = (byte_flags & VISIBLE) > 0
    is_visible_in_text[offsets] = False
    is_boundary = np.zeros(len(byte_flags), bool)
    is_boundary[:-1] = ((byte_flags[:-1] & BLANK) > 0) & is_visible_in_text[1:]
    is_boundary[1:] |= ((byte_flags[:-1] & LETTER) > 0) & (
        (byte_flags[1:] & PUNCTUATION) > 0
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _tokenize_chunks(tokenizer: Tokenizer, chunks: pa.Array) -> pa.RecordBatch:
    token_ids = [np.zeros(0, np.uint32)]
    token_counts = []
    for start, end in split_ranges_by_size(
        pc.binary_length(chunks).to_numpy(), MAX_BYTES_PER_CALL
    ):
        texts = (
            chunks[start:end]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        token_ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        token_counts.extend(map(len, id_lists))
    id_lists = pa.LargeListArray.from_arrays(
        sizes_to_offsets(token_counts), np.concatenate(token_ids)
    )
    return pa.record_batch({"chunk": chunks, "ids": id_lists})
