"""Encode batches of texts to token ids, running the tokenizer once per distinct pre-token.

A tokenizer spends most of its time on repeated words. Texts are therefore split at positions where
its own pre-tokenizer is guaranteed to split, and only pre-tokens missing from the worker's cache
are tokenized. The resulting ids are identical to those from tokenizing the whole text.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from codecs import charmap_build, charmap_decode, charmap_encode
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cuadra.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    ranges,
    slice_by_bytes,
    flatten_texts,
)
from cuadra.llm.words import Words, byte_class

ID_TYPE = np.dtype("<u4")

# The split pattern of tokenizers that drop whitespace and use end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes that never start a Unicode whitespace character.
_VISIBLE_BYTE_PATTERN = rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]"
# A run of Latin-1 letters is a single pre-token in both model types and is already in NFC.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map the space and unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# These limits cap each worker's cache at about 60 MB.
_SLOTS = 1 << 22
_MAX_CACHED_PRE_TOKENS = 1_000_000
_REMEMBERED_IDS = 5_000_000
_PRE_TOKENS_PER_CHUNK = 500


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file. Its bytes are shipped with tasks, so executors need no local copy."""
    return Path(path).read_bytes()


def remove_added_tokens(vocabulary: bytes) -> bytes:
    """Remove added tokens from a ``tokenizers`` vocabulary so they are encoded as plain text."""
    return json.dumps(
        json.loads(vocabulary) | {"added_tokens": []}, ensure_ascii=False
    ).encode()


def pre_tokenize(
    texts: pa.Array, find_splits: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[pa.StringArray, np.ndarray]:
    """Split before each byte ``find_splits`` flags and return pre-tokens and per-text offsets."""
    data, bounds = flatten_texts(texts)
    split_mask = np.append(find_splits(data, bounds), True)
    split_mask[bounds] = True
    offsets = np.flatnonzero(split_mask)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers), np.searchsorted(
        offsets, bounds
    )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: bytes) -> "Encoder":
    """Return the per-process encoder, whose pre-token cache is reused across tasks."""
    return Encoder(vocabulary)


class CachingEncoder(ABC):
    """Base class for encoders that keep a bounded cache of token ids per pre-token."""

    def __init__(self) -> None:
        # Each hash slot holds a cached pre-token's index. Free slots hold 0, the empty string.
        self._known = pa.array([""])
        self._slots = np.zeros(_SLOTS, np.int32)
        self._ids = np.zeros(0, ID_TYPE)
        self._bounds = np.zeros(2, np.int64)

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each slice's doc ids, token ids with ``end_id`` after every text, and offsets."""
        for batch in batches:
            for rows, ids, bounds in self.encode_slices(batch):
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                yield rows["doc_id"].to_numpy(), terminated_ids, bounds + np.arange(
                    len(bounds)
                )

    def encode_slices(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each slice's rows, the token ids of their ``text``, and per-row offsets."""
        for group in slice_by_bytes(batch["text"], BATCH_BYTES):
            yield from self._encode_group(batch[group])

    def _encode_group(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        chunks = [batch[chunk] for chunk in slice_by_bytes(batch["text"])]
        pre_tokenized = [pre_tokenize(chunk["text"], self._cuts) for chunk in chunks]
        cache_indices = self._look_up([words for words, _ in pre_tokenized])
        offset = 0
        for chunk, (words, text_bounds) in zip(chunks, pre_tokenized):
            chunk_indices = cache_indices[offset : offset + len(words)].astype(np.intp)
            offset += len(words)
            starts = self._bounds[chunk_indices]
            lengths = self._bounds[chunk_indices + 1] - starts
            yield chunk, self._ids[ranges(starts, lengths)], lengths_to_offsets(
                lengths
            )[text_bounds]
        # Evict the newest entries, since pre-tokens seen first tend to be the most frequent.
        cache_size = min(
            np.searchsorted(self._bounds, _REMEMBERED_IDS) - 1, _MAX_CACHED_PRE_TOKENS
        )
        self._known, self._bounds = (
            self._known[:cache_size],
            self._bounds[: cache_size + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]

    def _look_up(self, words: list[pa.Array]) -> np.ndarray:
        """Return the cache index of each pre-token, tokenizing and caching any misses."""
        dict_encoded = pc.dictionary_encode(pa.concat_arrays(words))
        distinct_words, (data, bounds) = dict_encoded.dictionary, flatten_texts(
            dict_encoded.dictionary
        )
        slots = (
            Words(data.tobytes(), bounds[:-1], np.diff(bounds), bounds).hashes % _SLOTS
        )
        cache_indices = self._slots[slots]
        cache_indices[cache_indices >= len(self._known)] = 0
        is_free = cache_indices == 0
        misses = np.flatnonzero(
            pc.not_equal(self._known.take(cache_indices), distinct_words)
        )
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._slots[slots[is_free]] = cache_indices[is_free]
        self._learn(distinct_words.take(misses))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        lengths = [np.diff(self._bounds)]
        for start in range(0, len(words), _PRE_TOKENS_PER_CHUNK):
            chunk = words[start : start + _PRE_TOKENS_PER_CHUNK].to_numpy(
                zero_copy_only=False
            )
            encoded = self._tokenize(chunk)
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            lengths.append(np.fromiter(map(len, encoded), np.int64))
        self._known, self._ids = pa.concat_arrays([self._known, words]), np.concatenate(
            ids
        )
        self._bounds = lengths_to_offsets(np.concatenate(lengths))

    @abstractmethod
    def _tokenize(self, words: Iterable[str]) -> list[list[int]]:
        """Return the token ids of each pre-token as it would be encoded within a text."""

    @abstractmethod
    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a pre-token."""


class Encoder(CachingEncoder):
    """Encoder for a ``tokenizers`` model that does not add special tokens, truncate or pad.

    Falls back to tokenizing whole texts if the pre-tokenizer is not one of the two supported types.
    """

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__()
        config = json.loads(vocabulary)
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._cuts_words = _splits_at_words(config)
        self._folds_words = self._cuts_words and config["normalizer"] is not None
        # Whitespace before an added token ends a separate segment, so it is split differently.
        is_visible = bytearray(byte_class(_VISIBLE_BYTE_PATTERN))
        for token in config["added_tokens"]:
            is_visible[token["content"].encode()[0]] = 0
        self._visible = bytes(is_visible)

    def spellings(self) -> pa.BinaryArray:
        """Return the raw bytes of each token in a byte-level vocabulary, indexed by token id."""
        unicode_to_byte = charmap_build(_BYTE_TO_UNICODE)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [
                charmap_encode(token or "", "ignore", unicode_to_byte)[0]
                for token in tokens
            ]
        )

    def _tokenize(self, words: Iterable[str]) -> list[list[int]]:
        return [*map(self._ids_of, words)]

    def _ids_of(self, word: str) -> list[int]:
        """Tokenize one pre-token. Plain words bypass the full pipeline for a 3x speedup."""
        if not (self._cuts_words and _PLAIN_WORD.fullmatch(word)):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lstrip().lower() if self._folds_words else word
        byte_level_word, _ = charmap_decode(word.encode(), "strict", _BYTE_TO_UNICODE)
        return [token.id for token in self._model.tokenize(byte_level_word)]

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a pre-token.

        Splits fall before a space or newline that directly precedes a word, after such a newline,
        and before a period or comma that follows an ASCII letter.
        """
        split_mask = np.zeros(len(data), bool)
        if self._cuts_words:
            current_byte, next_byte = data[:-1], data[1:]
            is_visible = np.frombuffer(bytearray(data).translate(self._visible), bool)
            is_visible[bounds[bounds < len(data)]] = False
            word_follows = is_visible[1:]
            is_newline = current_byte == ord("\n")
            is_letter = (current_byte | 0x20) - np.uint8(ord("a")) < 26
            split_mask[:-1] = word_follows & (is_newline | (current_byte == ord(" ")))
            split_mask[1:] |= word_follows & is_newline
            split_mask[1:] |= is_letter & (
                (next_byte == ord(".")) | (next_byte == ord(","))
            )
        return split_mask


def _splits_at_words(config: dict) -> bool:
    """Return whether the model encodes both sides of every :class:`Encoder` split independently."""
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    for token in config["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if (
            is_context_sensitive
            or token["content"].isalpha()
            or set(token["content"]) & set(" \n.,")
        ):
            return False
    if not split_steps:
        return last_step.get("use_regex", True) and not normalizer
    word_split = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    expected_normalizers = [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}]
    return (
        split_steps == [{"type": "Split", **word_split}]
        and normalizer.get("normalizers") == expected_normalizers
    )
