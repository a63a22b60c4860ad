"""Text tokenization using a tokenizer file from the `tokenizers` library.

A BPE tokenizer encodes each word independently, and words repeat heavily in a corpus. Each Python
worker therefore caches token ids per word and only calls the library on a cache miss.
"""

import json
import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dealcast.llm.arrays import find_run_starts
from dealcast.runtime import register_pickle_by_value
from dealcast.sources.storage import Storage

register_pickle_by_value(__name__)

# Cache capacity (roughly 400,000 words) and the target amount of text per cache lookup.
_REMEMBERED_BYTES = 4 << 20
_SLICE_BYTES = 4 << 20

# Most words contain only these letters and reach the BPE model without being split.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")

# Flags for the bytes that may end a word and those that may follow it: see `_find_word_boundaries`.
_BY_SPACE, _BY_STOP = 1, 2
_WORD_END_FLAGS = bytes(
    _BY_SPACE * (b > 32 and b != 127) + _BY_STOP * (b < 128 and chr(b).isalnum())
    for b in range(256)
)
_DELIMITER_FLAGS = bytes(
    _BY_SPACE * (b in b" \n") + _BY_STOP * (b in b",.") for b in range(256)
)

# The word-splitting regex used by CLIP-style tokenizers.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer steps known to process the two sides of a word boundary independently.
_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SAFE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SAFE_POST_SPLIT_STEPS = ({"type": "ByteLevel", "add_prefix_space": False},)


def load_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> "TextEncoder":
    """Read a tokenizer file from any Spark-supported file system and broadcast it to executors."""
    definition = Storage(spark).read_text(tokenizer_path)
    return TextEncoder(spark.sparkContext.broadcast({"definition": definition}), end_id)


class TextEncoder:
    """Tokenizes texts on executors, appending `end_id` to each. No other special token is added."""

    def __init__(self, broadcast_state: Broadcast, end_id: int):
        # Workers reuse broadcast values across tasks, so the word cache stored there persists too.
        self._shared = broadcast_state
        self._end_id = end_id

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize binary `text` in slices, yielding (rows, flat token ids, token count per row)."""
        state = self._shared.value
        if "words" not in state:
            state["words"] = _WordTokenCache(state["definition"])
        for batch in batches:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            total_bytes = cumulative_bytes.max(initial=0) + 1
            boundaries = [
                *find_run_starts(
                    cumulative_bytes * round(total_bytes / _SLICE_BYTES) // total_bytes
                ),
                len(batch),
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                rows = batch[start:end]
                ids, offsets = state["words"].encode(rows["text"].to_pylist())
                # Otherwise Arrow retains the memory of the lookup's hash tables in every worker.
                pa.default_memory_pool().release_unused()
                yield rows, np.insert(ids, offsets[1:], self._end_id), np.diff(
                    offsets
                ) + 1


class _WordTokenCache:
    """Per-worker cache mapping words to token ids, in insertion order."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._model = self._tokenizer.model
        self._spelling = {
            ord(c): self._spell(c) for c in f" {_LATIN_LETTERS}" if self._by_word
        }
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = (
            _find_word_boundaries(data, text_offsets) if self._by_word else text_offsets
        )
        buffers = [
            None,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        ids = self._look_up(
            pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        )
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = [
            self._ask(word) for word in encoded.dictionary[n_cached:].to_pylist()
        ]
        ids = pa.concat_arrays([self._ids, pa.array(new_ids, self._ids.type)])
        n_retained = len(ids)
        word_sizes = pc.binary_length(encoded.dictionary).to_numpy()
        if word_sizes.sum() > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to be cached early.
            n_retained = np.searchsorted(np.cumsum(word_sizes), 0.8 * _REMEMBERED_BYTES)
        self._words, self._ids = encoded.dictionary[:n_retained], ids[:n_retained]
        return ids.take(encoded.indices[n_cached:])

    def _ask(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if self._by_word and _PLAIN_WORD.fullmatch(text):
            # Fast path: normalizing and pre-tokenizing cost several times as much as the model.
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _spell(self, character: str) -> str:
        """Return `character` after normalization and pre-tokenization."""
        if self._tokenizer.normalizer is not None:
            character = self._tokenizer.normalizer.normalize_str(character)
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(character)
        return "".join(piece for piece, _ in pieces)


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that split UTF-8 texts into words, each with its leading whitespace.

    A word ends where a space or line feed follows a non-whitespace character, or where a comma or
    full stop follows an ASCII letter or digit.
    """
    raw = np.frombuffer(data, np.uint8)
    end_flags, delimiter_flags = (
        np.frombuffer(data.translate(table), np.uint8)
        for table in (_WORD_END_FLAGS, _DELIMITER_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = end_flags[:-1] & delimiter_flags[1:]
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    is_boundary[2:-1] &= raw[:-2] != 0xC2
    is_boundary[3:-1] &= (raw[:-3] < 0xE1) | (raw[:-3] > 0xE3)
    is_boundary[text_offsets] = True
    return is_boundary.nonzero()[0]


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether words can safely be encoded independently. If not, texts are encoded whole."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return config[stage].get(sequence_key, [config[stage]]) if config[stage] else []

    def all_allowed(steps: list[dict], allowlist: tuple[dict, ...]) -> bool:
        return all(
            any(step | allowed == step for allowed in allowlist) for step in steps
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and all_allowed(pre_tokenizers[:1], _SAFE_PRE_TOKENIZERS)
        and all_allowed(pre_tokenizers[1:], _SAFE_POST_SPLIT_STEPS)
        and all_allowed(get_steps("normalizer", "normalizers"), _SAFE_NORMALIZERS)
        and all_allowed(
            config["added_tokens"], ({"rstrip": False, "single_word": False},)
        )
        and all(
            re.fullmatch(r"<[^\s,.]+>", token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def to_list_array(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `ids` into consecutive lists of the given `lengths` without copying."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), ids
    )


def checksums(id_lists: pa.Array) -> pa.Array:
    """Return the unsigned CRC-32 of each id list, serialized as little-endian 32-bit integers."""
    ids = id_lists.values.to_numpy().astype("<i4", copy=False)
    offsets = id_lists.offsets.to_pylist()
    return pa.array(
        [crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])], pa.int64()
    )
