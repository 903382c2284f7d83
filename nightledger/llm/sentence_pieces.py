"""Encode documents to SentencePiece token ids and decode them back to text."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession

from nightledger.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    overlapping_view,
)
from nightledger.llm.piece_lattice import Segmenter
from nightledger.llm.piece_vocabulary import (
    SEPARATOR_BYTE,
    SPACE_MARK,
    UnsupportedModelError,
    Vocabulary,
)
from nightledger.llm.workspace import slice_bounds, make_text_udf, value_sizes

DEFAULT_MODEL = "piece_bpe_32k.model"

# Target size in bytes of the distinct words indexed by one suffix array.
_INDEX_BYTES = 1 << 19
_PROBE_TEXT = (
    " Unnormalised  ﬁgures: 12,345\tnaïve Ａ internationalisations\n\U0001d11e "
)


def _encode_words(segmenter: Segmenter, words: pa.Array) -> pa.Array:
    """Segment the words as one delimited byte buffer and return the token ids of each word."""
    data, offsets = flatten_to_bytes(words)
    data = np.insert(data, offsets[1:], SEPARATOR_BYTE[0])
    offsets = offsets + np.arange(len(offsets))
    ids, ends = segmenter.segment(data)
    is_text = ~np.isin(ends, offsets, kind="table")
    return pa.ListArray.from_arrays(ends[is_text].searchsorted(offsets), ids[is_text])


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode a batch of texts as lists of token ids.

    Texts are split into words at every byte bigram that occurs in no piece, such as before a space or a comma. Words
    encode independently, so each distinct word is indexed only once.
    """
    unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    data, offsets = flatten_to_bytes(
        pc.if_else(
            pc.equal(unescaped, ""),
            unescaped,
            pc.binary_join_element_wise("", unescaped, " "),
        )
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = ~vocabulary.inner_pairs[overlapping_view(data, "<u2")[:-1]]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = to_binary_array(data, word_offsets).dictionary_encode()

    segmenter = Segmenter(vocabulary)
    bounds = slice_bounds(value_sizes(words.dictionary), _INDEX_BYTES)
    chunks = [
        _encode_words(segmenter, words.dictionary[start:end]) for start, end in bounds
    ]
    ids = (
        pa.chunked_array(chunks, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())[
        word_offsets.searchsorted(offsets)
    ]
    return pa.ListArray.from_arrays(id_offsets, ids.flatten(), mask=texts.is_null())


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode a batch of token id lists to text, stripping the leading space added during encoding."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.lengths)), ids, vocabulary.unknown_id
    )
    data, piece_offsets = flatten_to_bytes(vocabulary.surfaces.take(ids))
    offsets = piece_offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = [
        text.removeprefix(b" ").decode(errors="replace")
        for text in to_binary_array(data, offsets).to_pylist()
    ]
    return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def _round_trip(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = encode_texts(vocabulary, texts)
    n_tokens = ids.value_lengths().fill_null(0).cast(pa.int64())
    is_lossless = pc.equal(decode_ids(vocabulary, ids), texts).fill_null(True)
    return pa.StructArray.from_arrays(
        [ids, n_tokens, is_lossless], ["token_ids", "n_tokens", "round_trip"]
    )


@lru_cache(maxsize=4)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a model's vocabulary and validate that a probe text encodes exactly as in the SentencePiece library."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    vocabulary = Vocabulary.of(model)
    if encode_texts(vocabulary, pa.array([_PROBE_TEXT])).to_pylist() != [
        model.encode(_PROBE_TEXT)
    ]:
        raise UnsupportedModelError(
            f"{model_file} is not a BPE model over unnormalised text"
        )
    return vocabulary


class PieceCodec:
    """Column functions that encode and decode text using a SentencePiece BPE model with byte fallback.

    Token ids match the SentencePiece library, without BOS or EOS tokens. Strings such as ``<s>`` are treated as plain
    text. Round trips are lossless, except that U+2581, the model's whitespace marker, becomes a space. Null and
    out-of-range ids decode as the unknown piece, and invalid UTF-8 decodes as U+FFFD.

    Null input returns null, and an empty string encodes to an empty array. Texts are never truncated. Merge rank ties
    go to the leftmost merge. Rows are processed independently, so duplicates are preserved, other columns do not
    affect the result, and empty input produces empty output.

    Args:
        spark: the session used to broadcast the vocabulary to executors.
        model_file: path to the model. Defaults to ``DEFAULT_MODEL`` in the directory given by the ``TOKENIZER_DIR``
            environment variable.
    """

    def __init__(self, spark: SparkSession, model_file: str | None = None):
        vocabulary = load_vocabulary(
            str(model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        )
        broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
        self._encode = make_text_udf(
            spark,
            lambda texts: encode_texts(broadcast_vocab.value, texts),
            "array<int>",
        )
        self._decode = make_text_udf(
            spark, lambda ids: decode_ids(broadcast_vocab.value, ids), "string"
        )
        schema = "token_ids array<int>, n_tokens long, round_trip boolean"
        self._round_trip = make_text_udf(
            spark, lambda texts: _round_trip(broadcast_vocab.value, texts), schema
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text."""
        return self._decode(ids)

    def with_ids(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``round_trip``, a flag for whether the ids decode back to ``text``.

        Existing columns with these names are overwritten.
        """
        encoded = self._round_trip("text")
        return docs.withColumns(
            {name: encoded[name] for name in ("token_ids", "n_tokens", "round_trip")}
        )
