from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from dealcast.llm import tokenizing
from tests.llm.corpus import generate_text, tokenizer_path, tokenize_full_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000,.'s|<>_ΣσµªßÅÿ×Q5½é\u0301中𝔞",
    *("  ", "'ll", "word", "<|endoftext|>"),
]


@cache
def encoder(tokenizer_json: str) -> tokenizing.TextEncoder:
    return tokenizing.TextEncoder(
        SimpleNamespace(value={"definition": tokenizer_json}), end_id=2
    )


def encode(tokenizer_json: str, text: str) -> list[int]:
    ((_, token_ids, lengths),) = encoder(tokenizer_json).encode(
        [pa.record_batch({"text": [text.encode()]})]
    )
    assert lengths.tolist() == [len(token_ids)]
    return token_ids.tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text()

    @settings(max_examples=1500, deadline=None, database=None)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text()
    )
    def assert_encodings_match(text):
        assert encode(tokenizer_json, text) == tokenize_full_text(name, text, 2)

    assert_encodings_match()


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 200)
    tokenizer_json = Path(tokenizer_path("byte_bpe_50k")).read_text()
    text = generate_text(1, 500)
    for _ in range(2):
        assert encode(tokenizer_json, text) == tokenize_full_text(
            "byte_bpe_50k", text, 2
        )


def test_preserves_tokens_across_word_boundaries():
    tokenizer = Tokenizer(models.BPE({"q": 0, " ": 1, "z": 3, "q ": 4}, [("q", " ")]))
    assert encode(tokenizer.to_str(), "q z") == [4, 3, 2]
