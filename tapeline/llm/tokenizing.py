"""Tokenize texts with the same output as the `tokenizers` library, encoding each distinct word once.

A tokenizer never merges across pre-token boundaries. Texts are split into chunks at guaranteed
pre-token boundaries, the library encodes the distinct chunks, and each Python worker keeps a
bounded cache of the results across tasks. A plain-word chunk is a single pre-token and is passed
directly to the tokenizer's model. A probe detects tokenizers that violate these assumptions, in
which case texts are encoded whole.
"""

import itertools
import os
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tapeline.llm.texts import (
    Terms,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_BYTES = 32

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")

_PUNCTUATION = ".,;:!?#$%&*"
_OTHER, _VISIBLE, _MARK, _ALPHANUMERIC, _SPACE, _NEWLINE = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = _VISIBLE
_BYTE_CLASSES[list(_PUNCTUATION.encode())] = _MARK
_BYTE_CLASSES[[byte for byte in range(128) if chr(byte).isalnum()]] = _ALPHANUMERIC
_BYTE_CLASSES[list(b" \n")] = _SPACE, _NEWLINE
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_IN_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer loaded from a `tokenizers` JSON file and broadcast, so tasks don't need the file.

    No tokens are added, and truncation and padding are disabled. Special token strings that appear
    in a text are encoded as special tokens.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._spelling = _build_char_mapping(tokenizer)
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` after each text, and the text offsets."""
        tokenizer = self._tokenizer()
        char_mapping = self._spelling
        tokenize = tokenizer.model.tokenize

        def encode_chunk(chunk):
            if char_mapping and _PLAIN_WORD_PATTERN.fullmatch(chunk):
                ids = [token.id for token in tokenize(chunk.translate(char_mapping))]
            else:
                ids = tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                    0
                ].ids
            return struct.pack(f"<{len(ids)}I", *ids)

        chunks = self._chunks(texts)
        encoded = pa.array(self._recall("ids", chunks, encode_chunk), pa.large_binary())
        ids, offsets = _expand_chunks(chunks, *from_binary(encoded, TOKEN_ID_DTYPE))
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def pre_tokens(self, texts: pa.Array) -> Terms:
        """Return the pre-tokens of each text, in the form passed to the tokenizer's model."""
        pre_tokenize = _pre_tokenizer(self._tokenizer(), self._spelling)

        def pre_tokenize_chunk(chunk):
            # 0xFF never occurs in UTF-8, so it is a safe pre-token terminator.
            return b"\xff".join([*pre_tokenize(chunk), b""])

        chunks = self._chunks(texts)
        joined = pa.array(
            self._recall("pre-tokens", chunks, pre_tokenize_chunk), pa.large_binary()
        )
        content, offsets = from_binary(joined, np.uint8)
        ends = np.flatnonzero(content == 0xFF)
        terms = to_binary(
            content[content != 0xFF], np.append(0, ends - np.arange(len(ends)))
        )
        chunk_terms = Terms.of(terms, np.searchsorted(ends, offsets))
        return Terms(
            chunk_terms.distinct,
            *_expand_chunks(chunks, chunk_terms.codes, chunk_terms.bounds),
        )

    def count_pieces(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the number of tokens the model produces for each pre-token."""
        tokenize = self._tokenizer().model.tokenize
        return [len(tokenize(term.decode())) if term else 1 for term in pre_tokens]

    def _tokenizer(self) -> Tokenizer:
        state = self._shared.value
        if "tokenizer" not in state:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
        return state["tokenizer"]

    def _chunks(self, texts: pa.Array) -> Terms:
        return (
            split_chunks(texts)
            if self._spelling
            else Terms.of(texts, np.arange(len(texts) + 1))
        )

    def _recall(self, cache_name: str, chunks: Terms, compute: Callable) -> list[bytes]:
        """Apply `compute` to each distinct chunk, reusing results cached on this worker."""
        cache = self._shared.value.setdefault(cache_name, {})
        distinct_chunks = chunks.spellings()
        results = list(map(cache.get, distinct_chunks))
        for i in [i for i, result in enumerate(results) if result is None]:
            chunk = distinct_chunks[i]
            results[i] = compute(chunk.decode())
            if (
                len(cache) < _MAX_CACHED_CHUNKS
                and len(chunk) <= _MAX_CACHED_CHUNK_BYTES
            ):
                cache[chunk] = results[i]
        return results


def split_chunks(texts: pa.Array) -> Terms:
    """Split before whitespace runs, between a word and punctuation, and after a single newline."""
    content, offsets = from_binary(texts, np.uint8)
    classes = _BYTE_CLASSES[content]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _MARK)

    spaces = np.flatnonzero(classes[2:-1] >= _SPACE) + 2
    after_multibyte = (content[spaces - 1] >= 0x80) & ~_MAY_END_IN_SPACE[
        content[spaces - 2]
    ]
    prev_class = classes[spaces - 1]
    spaces = spaces[
        after_multibyte | ((prev_class >= _VISIBLE) & (prev_class <= _ALPHANUMERIC))
    ]
    is_boundary[spaces] = True
    is_boundary[
        spaces[(classes[spaces] == _NEWLINE) & (classes[spaces + 1] == _ALPHANUMERIC)]
        + 1
    ] = True

    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Terms.of(
        to_binary(content, boundaries), np.searchsorted(boundaries, offsets)
    )


def _expand_chunks(
    chunks: Terms, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each chunk with the slice of `values` that `offsets` gives for its dictionary code."""
    lengths = np.diff(offsets)[chunks.codes]
    return (
        values[concat_ranges(offsets[chunks.codes], lengths)],
        lengths_to_offsets(lengths)[chunks.bounds],
    )


def _pre_tokenizer(
    tokenizer: Tokenizer, char_mapping: dict[int, str] | None = None
) -> Callable[[str], list[bytes]]:
    """Build a function that normalizes and pre-tokenizes text.

    An added token is always a single token and is represented by an empty pre-token.
    """
    if not _added_tokens_are_literal(tokenizer):
        raise ValueError(
            "added tokens that strip white space or match loosely are not supported"
        )
    added_tokens = sorted(
        tokenizer.get_added_tokens_decoder().values(), key=lambda t: -len(t.content)
    )
    added_pattern = re.compile(
        "|".join(re.escape(token.content) for token in added_tokens) or "(?!)"
    )
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer

    def pre_tokenize(text):
        if char_mapping and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [text.translate(char_mapping).encode()]
        terms = []
        for part in added_pattern.split(text):
            part = (
                part
                if normalizer is None or not part
                else normalizer.normalize_str(part)
            )
            splits = (
                [(part, 0)]
                if splitter is None or not part
                else splitter.pre_tokenize_str(part)
            )
            terms += [term.encode() for term, _ in splits if term]
            terms.append(b"")
        return terms[:-1]

    return pre_tokenize


def _added_tokens_are_literal(tokenizer: Tokenizer) -> bool:
    has_normalizer = tokenizer.normalizer is not None
    return not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or (token.normalized and has_normalizer)
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each plain-word character to its representation in the model.

    Return None unless chunked pre-tokenization with this mapping matches whole-text
    pre-tokenization on a probe that covers combinations of adjacent character classes.
    """
    if not _added_tokens_are_literal(tokenizer):
        return None
    pre_tokenize = _pre_tokenizer(tokenizer)
    char_mapping = {
        ord(letter): b"".join(pre_tokenize(letter)).decode() for letter in _LETTERS
    }
    char_mapping[ord(" ")] = (
        b"".join(pre_tokenize(" a")).decode().removesuffix(char_mapping[ord("a")])
    )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    combinations = "".join(map("".join, itertools.product("sA1é.' \n", repeat=4)))
    probe = " ".join(
        [
            combinations,
            _LETTERS,
            *(f"a{mark}a 1{mark}1" for mark in _PUNCTUATION),
            *added_tokens,
        ]
    )
    pre_tokenize_chunk = _pre_tokenizer(tokenizer, char_mapping)
    chunks = split_chunks(pa.array([probe]))
    chunk_terms = [pre_tokenize_chunk(chunk.decode()) for chunk in chunks.spellings()]
    reassembled = [term for code in chunks.codes for term in chunk_terms[code]]
    return char_mapping if reassembled == pre_tokenize(probe) else None
