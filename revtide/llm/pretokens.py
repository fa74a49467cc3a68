"""Tokenize a corpus by encoding each distinct pre-token once.

A subword tokenizer first splits a text into pre-tokens (roughly words, numbers and runs of punctuation) and never
merges across them. This module splits text only where the adjacent bytes guarantee such a boundary. Elsewhere, such
as next to non-ASCII letters, a few pre-tokens stay joined and are left for the tokenizer to split.
"""

import os
import re
import string
from collections.abc import Iterable
from itertools import batched, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from revtide.llm.batches import (
    WHITESPACE,
    TextBatch,
    byte_mask,
    to_bytes_list,
    fixed_width_keys,
    flatten,
    unflatten,
)

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Each worker caches up to this many pre-tokens, skipping long ones as they rarely recur. The cache takes 60 MB, or
# 85 MB if the ids need more than 16 bits.
CACHE_ENTRIES = 1 << 20
CACHE_KEY_BYTES = 32
MAX_CACHED_IDS = 12
SLOTS_PER_SET = 4

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = string.punctuation.encode()

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Most pre-tokens are plain words: ASCII and Latin-1 letters with an optional leading space.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]{{1,64}}")

_PROBE_TEXT = "It's 12,345 km.\n\nWe'll see:  a-b (c)\tÉté,\u00a0\u3000 x_1 = [2];\r\n  THE end.\nNew York ... \n"


class PretokenCache:
    """A set-associative cache from pre-tokens to token ids, backed by fixed-size flat arrays.

    A pre-token's hash selects a set of slots and a tag that locates it within the set. Frequent pre-tokens tend to
    appear early, so inserting into a full set evicts its most recent entry.
    """

    def __init__(self, entries: int, largest_id: int):
        self._tags = np.zeros(
            (max(entries // SLOTS_PER_SET, 1), SLOTS_PER_SET), np.uint16
        )
        self._keys = np.zeros((self._tags.size, CACHE_KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (self._tags.size, MAX_CACHED_IDS), np.min_scalar_type(largest_id)
        )
        self._lengths = np.zeros(self._tags.size, np.uint8)

    def get(self, pretokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of cache hits and the token ids of those hits."""
        keys, _, slots = self._locate(pretokens)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        lengths = self._lengths[slots[is_hit]].astype(np.int64)
        ids = self._ids.take(slots[is_hit], axis=0)[
            np.arange(MAX_CACHED_IDS) < lengths[:, None]
        ]
        return is_hit, unflatten(ids.astype(ID_TYPE), np.append(0, lengths.cumsum()))

    def put(self, pretokens: pa.Array, encoded: pa.Array) -> None:
        keys, tags, slots = self._locate(pretokens)
        ids, offsets = flatten(encoded, ID_TYPE)
        key_sizes = np.diff(flatten(pretokens)[1])
        lengths = np.diff(offsets)
        cacheable = np.flatnonzero(
            (key_sizes < CACHE_KEY_BYTES) & (lengths <= MAX_CACHED_IDS)
        )
        slots, first_per_slot = np.unique(slots[cacheable], return_index=True)
        stored = cacheable[first_per_slot]
        self._keys[slots], self._tags.flat[slots], self._lengths[slots] = (
            keys[stored],
            tags[stored],
            lengths[stored],
        )
        self._ids[slots] = np.pad(ids, (0, MAX_CACHED_IDS))[
            offsets[stored, None] + np.arange(MAX_CACHED_IDS)
        ]

    def _locate(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pre-token's key, tag and slot: the first in its set that has the tag, is free or is the last."""
        keys, hashes = fixed_width_keys(pretokens, CACHE_KEY_BYTES)
        set_indices = (hashes % len(self._tags)).view(np.int64)
        tags = (hashes >> 48 | 1).astype(np.uint16)
        slot_tags = self._tags.take(set_indices, axis=0)
        is_candidate = (slot_tags == tags[:, None]) | (slot_tags == 0)
        is_candidate[:, -1] = True
        return keys, tags, set_indices * SLOTS_PER_SET + is_candidate.argmax(axis=1)


class PretokenEncoder:
    """Splits texts into pre-tokens and encodes them using a bounded cache."""

    def __init__(self, definition: str, cache_entries: int = CACHE_ENTRIES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = PretokenCache(
            cache_entries, max(self.tokenizer.get_vocab().values())
        )
        self._spelling = _build_plain_char_map(self.tokenizer)

        added_tokens = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        # The last whitespace character of a run is split off only if plain text follows it.
        self._unsure_starts = (
            WHITESPACE
            + _UNICODE_SPACE_LEAD_BYTES
            + bytes(token[0] for token in added_tokens)
        )
        split_table = np.zeros((256, 256), bool)
        split_table[np.ix_(list(_ALPHANUMERIC), list(_PUNCTUATION))] = True
        split_table[np.ix_(list(_ALPHANUMERIC + _PUNCTUATION), list(WHITESPACE))] = True
        for added_token in added_tokens:
            for byte_pair in pairwise(added_token):
                split_table[byte_pair] = False
        self._splits = split_table.ravel()
        self._trial_text = _PROBE_TEXT.encode() + b" \n".join(added_tokens)

    def cut(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pre-tokens, and return it with each text's offset into that array."""
        data = np.frombuffer(texts.data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._splits[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_last_space = (
            byte_mask(texts.data, WHITESPACE)[:-1]
            & ~byte_mask(texts.data, self._unsure_starts)[1:]
        )
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] |= is_last_space & (data[:-1] != ord(" "))
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return unflatten(data, boundaries), np.searchsorted(boundaries, texts.offsets)

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, calling the tokenizer only for cache misses."""
        is_hit, cached_ids = self._cache.get(pretokens)
        misses = pretokens.filter(~is_hit)
        new_ids = self._tokenize(misses)
        self._cache.put(misses, new_ids)
        return _interleave(is_hit, cached_ids, new_ids)

    def token_ids(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offset into that array."""
        pretokens, text_offsets = self.cut(texts)
        dict_encoded = pretokens.dictionary_encode()
        ids, offsets = flatten(
            self.encode(dict_encoded.dictionary).take(dict_encoded.indices), ID_TYPE
        )
        return ids, offsets[text_offsets]

    def cuts_are_safe(self) -> bool:
        """Return whether a probe text with every kind of boundary encodes to the same ids split or whole."""
        text = self._trial_text
        ids, _ = self.token_ids(TextBatch(pa.nulls(1), text, np.array([0, len(text)])))
        return (
            ids.tolist()
            == self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def _tokenize(self, pretokens: pa.Array) -> pa.Array:
        words = [
            pretoken.decode("utf-8", "replace") for pretoken in to_bytes_list(pretokens)
        ]
        is_plain = np.array(
            [bool(self._spelling and _PLAIN_WORD.fullmatch(word)) for word in words],
            bool,
        )
        return _interleave(
            is_plain,
            self._by_model(compress(words, is_plain)),
            self._by_tokenizer(compress(words, ~is_plain)),
        )

    def _by_model(self, plain_words: Iterable[str]) -> pa.Array:
        """Call the model directly, skipping normalization and pre-tokenization (75% of the tokenizer's time)."""
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in plain_words:
            ids += [token.id for token in tokenize(word.translate(self._spelling))]
            offsets.append(len(ids))
        return unflatten(np.array(ids, ID_TYPE), np.array(offsets))

    def _by_tokenizer(self, pretokens: Iterable[str]) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for words in batched(pretokens, 512):
            encoding = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            encoded.append(unflatten(np.array(encoding.ids, ID_TYPE), offsets))
        return pa.concat_arrays(encoded)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file, so the file need not exist on the executors."""
    definition = Path(path).read_text("utf-8")
    if not PretokenEncoder(definition).cuts_are_safe():
        raise ValueError(
            f"The tokens of {path} depend on neighbouring words, so it can't be applied by pre-token."
        )
    return spark.sparkContext.broadcast({"definition": definition})


def get_worker_encoder(tokenizer: Broadcast) -> PretokenEncoder:
    """Return this worker's encoder, stored in its copy of the broadcast so that the cache persists across tasks."""
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = PretokenEncoder(worker_state["definition"])
    return worker_state["encoder"]


def _build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each character of a plain word to its form after normalization and pre-tokenization.

    The map is empty if the tokenizer may split a plain word, or doesn't transform it character by character.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    char_map[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(char_map[ord("a")])
    probe = _LETTERS + _LETTERS[::-1]
    is_equivalent = all(
        pre_tokenize(word) == [word.translate(char_map)]
        for word in (probe, f" {probe}")
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        char_map
        if is_equivalent
        and all(content.strip(f" {_LETTERS}") for content in added_tokens)
        else {}
    )


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    indices = np.where(mask, mask.cumsum(), len(true_values) + (~mask).cumsum()) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
