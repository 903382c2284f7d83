"""Encode a batch of texts into a flat array of token ids using the ``tokenizers`` library."""

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nightledger.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets
from nightledger.llm.words import TokenizedBatch

# Maximum number of words whose token ids are cached per worker, at about 50 bytes each.
WORD_CACHE_SIZE = 1 << 22

_BYTES_PER_CACHED_WORD = 24
_ENCODE_BATCH_SIZE = 256
_PROBE_TEXTS = [
    "It's 12 words, isn't it?",
    " Lead  and\ttrail \r\n",
    "a\x0bb\x0cc\n\nΟΔΟΣ e ́ . . 畳 ?!",
    " ",
    "x",
]

# A plain word is ASCII letters plus an optional trailing punctuation mark, expected to be a separate pre-token.
_PLAIN_WORD_PATTERN = "^[A-Za-z]+[.,;:!?]?$"
_PLAIN_WORD_PROBES = [
    "a",
    "camelCase",
    "XQZJK",
    "long" * 40,
    *(f"word{mark}" for mark in ".,;:!?"),
]
_WORDS_PER_LINE = 64


class _WordCache:
    """Fixed-size cache from words to token ids, with batched lookups.

    Words and their ids alternate in a single buffer, which is reset when full. A word hashes to a slot that points
    to the latest entry written there. To handle collisions, a lookup is only a hit if the stored word matches.
    """

    def __init__(self, n_words: int):
        self._slots = np.zeros(2 * n_words, np.int32)
        self._data = np.zeros(_BYTES_PER_CACHED_WORD * n_words, np.uint8)
        self._offsets = np.zeros(2 * n_words + 1, np.int32)
        # Empty slots point to the first entry, a sentinel holding the empty word with no ids.
        self._n_values = 2

    def ids(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the token ids of each word as bytes, calling ``encode`` on cache misses. Words must be distinct."""
        data, offsets = flatten_to_bytes(words)
        # Leading or trailing whitespace produces an empty word, so pad by one byte to keep its start in bounds.
        word_batch = TokenizedBatch(
            np.append(data, np.uint8(0)),
            offsets[:-1],
            offsets[1:],
            np.array([0, len(words)]),
        )
        slots = word_batch.hashes() % len(self._slots)
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), self._n_values, buffers)
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(cached.take(entries), words.cast(pa.binary()))
        )
        new_words = words.take(misses)
        new_ids = encode(new_words)
        order = np.arange(len(words))
        order[misses] = len(words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [cached.take(entries + 1).cast(new_ids.type), new_ids]
        ).take(order)
        self._remember(
            slots[misses], pa.concat_arrays([new_words.cast(new_ids.type), new_ids])
        )
        return ids

    def _remember(self, slots: np.ndarray, words_then_ids: pa.Array) -> None:
        data, offsets = flatten_to_bytes(
            words_then_ids.take(np.arange(2 * len(slots)).reshape(2, -1).T.ravel())
        )
        value_start = self._n_values
        byte_start = int(self._offsets[self._n_values])
        if value_start + len(offsets) > len(self._offsets) or byte_start + len(
            data
        ) > len(self._data):
            self._slots[:], self._n_values = 0, 2
            return
        self._data[byte_start : byte_start + len(data)] = data
        self._offsets[value_start : value_start + len(offsets)] = byte_start + offsets
        self._slots[slots] = value_start + 2 * np.arange(len(slots))
        self._n_values += 2 * len(slots)


def _expected_piece_counts(plain_words: pa.Array) -> np.ndarray:
    return 2 - pc.ascii_is_alpha(plain_words).to_numpy(zero_copy_only=False)


class TokenEncoder:
    """Batch encoder that matches ``tokenizers`` output exactly, without added special tokens, padding or truncation.

    A tokenizer that discards whitespace encodes each word independently, so each distinct word is encoded only once,
    which is many times faster. Other tokenizers receive whole texts. If tokens also carry an end-of-word suffix,
    plain words are joined into lines for encoding and split again on that suffix, halving the cost of a cache miss.

    Attributes:
        id_type: The smallest little-endian dtype that fits every token id.
    """

    def __init__(self, definition: str, cached_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._cache = _WordCache(cached_words)
        added_tokens = [
            token["content"] for token in json.loads(definition)["added_tokens"]
        ]
        self._ends_piece = self._find_piece_ends(added_tokens)
        probes = pa.array(_PROBE_TEXTS + added_tokens)
        self.is_wordwise = self._by_word(probes).equals(self._by_text(probes))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text counts, including an ``end_id`` appended to each text.

        Nulls are treated as empty strings.
        """
        texts = texts.fill_null("")
        data, offsets = flatten_to_bytes(
            self._by_word(texts) if self.is_wordwise else self._by_text(texts)
        )
        offsets = offsets // self.id_type.itemsize
        return (
            np.insert(data.view(self.id_type), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    def _by_text(self, texts: pa.Array) -> pa.Array:
        """Encode each text whole and return its token ids as bytes."""
        id_lists = [
            encoding.ids
            for batch in batched(
                texts.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), self.id_type)
        return to_binary_array(
            ids.view(np.uint8),
            lengths_to_offsets(list(map(len, id_lists))) * self.id_type.itemsize,
        )

    def _find_piece_ends(self, added_tokens: list[str]) -> np.ndarray | None:
        """Return a mask of the token ids that end a pre-token, or None if plain words cannot be split on them."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        if not suffix or any(
            re.fullmatch("[A-Za-z.,;:!? ]+", token) for token in added_tokens
        ):
            return None
        has_suffix = np.zeros(max(vocabulary.values()) + 1, bool)
        has_suffix[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        counts = [
            has_suffix[self._tokenizer.encode(word, add_special_tokens=False).ids].sum()
            for word in _PLAIN_WORD_PROBES
        ]
        return (
            has_suffix
            if np.array_equal(
                counts, _expected_piece_counts(pa.array(_PLAIN_WORD_PROBES))
            )
            else None
        )

    def _in_lines(self, plain_words: pa.Array) -> pa.Array:
        """Encode words joined into lines and return each word's token ids as bytes.

        Falls back to encoding the words individually if any line has an unexpected number of pre-tokens.
        """
        lines = map(
            " ".join,
            batched(plain_words.to_numpy(zero_copy_only=False), _WORDS_PER_LINE),
        )
        data, line_offsets = flatten_to_bytes(
            self._by_text(pa.array(lines, pa.string()))
        )
        piece_offsets = np.append(
            0, np.flatnonzero(self._ends_piece[data.view(self.id_type)]) + 1
        )
        cumulative_pieces = lengths_to_offsets(_expected_piece_counts(plain_words))
        if len(piece_offsets) == cumulative_pieces[-1] + 1:
            offsets = piece_offsets[cumulative_pieces] * self.id_type.itemsize
            if np.array_equal(
                [*offsets[:-1:_WORDS_PER_LINE], offsets[-1]], line_offsets
            ):
                return to_binary_array(data, offsets)
        return self._by_text(plain_words)

    def _new_words(self, words: pa.Array) -> pa.Array:
        if self._ends_piece is None:
            return self._by_text(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = pa.concat_arrays(
            [
                self._in_lines(words.filter(is_plain)),
                self._by_text(words.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        data, word_offsets = flatten_to_bytes(
            self._cache.ids(words.dictionary, self._new_words).take(words.indices)
        )
        return to_binary_array(
            data,
            word_offsets[lengths_to_offsets(word_lists.value_lengths().to_numpy())],
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return the encoder for a tokenizer's JSON definition. Workers reuse it, and its word cache, across tasks."""
    return TokenEncoder(definition)
