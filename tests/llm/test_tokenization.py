"""Test that encoding with cached chunks produces the same token IDs as the underlying tokenizer."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tallycast.llm import tokenization
from tallycast.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from tallycast.llm.tokenization import Encoder, resolve_tokenizer_path

FRAGMENTS = [*"aAsΣé1 \n\r\t.,!'≮́ \u0085 　\x1c\x00語", "  ", "'ll", "<|endoftext|>"]


@cache
def loaded(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json, end_id=7)


def assert_same_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = loaded(name)
    assert encoder.can_cut
    assert_same_ids(tokenizer, encoder, texts)


def test_chunk_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_MEMO_BYTES", 10)
    tokenizer, encoder = loaded(STORAGE_TOKENIZER)
    for text in ("one two three", "three two"):
        assert_same_ids(tokenizer, encoder, [text])
    assert len(encoder.memo) == 2


def test_falls_back_to_full_text_encoding_when_chunking_is_unsupported():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORAGE_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = Encoder(tokenizer.to_str(), end_id=7)
    assert not encoder.can_cut
    assert_same_ids(tokenizer, encoder, ["one two, three", "", "four"])
