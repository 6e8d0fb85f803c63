"""Byte-level BPE encoding and decoding of text columns, using an automaton compiled from a tokenizer's merges.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. Each task pre-tokenizes its
texts and runs the automaton once per distinct word, with no shuffle. Every input row, including duplicates, produces
one output row. Null or empty text has no tokens, texts and words are never truncated, and output columns overwrite
existing columns with the same name.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from parcelshift.llm.batches import (
    BlockFunction,
    binary_array,
    list_array,
    sizes_to_offsets,
    map_text_blocks,
    struct_array,
)
from parcelshift.llm.bpe_automaton import Automaton, compile_merges
from parcelshift.llm.corpus import with_struct_fields
from parcelshift.llm.words import RaggedArray, dictionary_encode_words, split_words

# Default split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pattern for vocabularies with an end-of-word suffix. Matches never contain whitespace, so text can be pre-split on it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPLIT_WORDS = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_EMPTY_VOCABULARY = {
    "added_tokens": [],
    "model": {"type": "BPE", "vocab": {}, "merges": []},
}
# Automaton input has one character per byte, so this code point is unused and can mark the end of a word.
_WORD_END = "Ā"
# Code points below this one are split and normalized identically in every Unicode version.
_END_OF_LATIN = "\u0250"
_WORD_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Tokenizer:
    """A compiled ``tokenizer.json``. Produces the same ids as the tokenizers library, without adding special tokens.

    That library's Unicode tables differ from Python's for recent characters, so non-Latin text is pre-tokenized by
    the library itself via ``splitter``. The splitter has an empty vocabulary: all ids come from the automaton.
    """

    tables: Broadcast
    labels: Broadcast
    special_ids: dict[str, int]
    splitter: tokenizers.Tokenizer
    lowercase: bool
    pattern: str
    word_end: str
    decodes_to_bytes: bool

    @staticmethod
    def from_file(spark: SparkSession, path: str | Path) -> Tokenizer:
        """Compile a byte-level BPE file. Raise ``ValueError`` for unsupported settings that would change the ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
        normalizers = _get_component_steps(config["normalizer"], "normalizers")
        if not _is_supported(config, normalizers, pre_tokenizers):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _byte_alphabet()
        base_tokens = {vocab[char]: chr(byte) for char, byte in alphabet.items()}
        if suffix:
            base_tokens |= {
                vocab[char + suffix]: chr(byte) + _WORD_END
                for char, byte in alphabet.items()
            }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        tables = compile_merges(
            base_tokens,
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )

        decodes_to_bytes = config["decoder"] is not None
        labels = [b""] * (1 + max((vocab | special_ids).values()))
        for token, token_id in (vocab | special_ids).items():
            is_byte_level = decodes_to_bytes and alphabet.keys() >= set(token)
            labels[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        return Tokenizer(
            tables=spark.sparkContext.broadcast(tables),
            labels=spark.sparkContext.broadcast(pa.array(labels, pa.binary())),
            special_ids=special_ids,
            splitter=tokenizers.Tokenizer.from_str(
                json.dumps(config | _EMPTY_VOCABULARY)
            ),
            lowercase={"type": "Lowercase"} in normalizers,
            pattern=WORD_PATTERN if len(pre_tokenizers) == 2 else BYTE_LEVEL_PATTERN,
            word_end=_WORD_END if suffix else "",
            decodes_to_bytes=decodes_to_bytes,
        )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Tokenize ``text_column`` into a ``token_ids`` column."""

    def init_task() -> BlockFunction:
        encoder = _Encoder(tokenizer)
        return lambda texts: list_array(*encoder.encode(texts))

    return docs.withColumn(
        "token_ids", map_text_blocks(text_column, init_task, "array<int>")
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. A null array is treated as empty; null and unknown ids are skipped.

    A tokenizer with a byte-level decoder produces text. One without a decoder produces space-separated tokens.
    """

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(tokenizer, ids)

    vocab_size = len(tokenizer.labels.value)
    valid_ids = F.filter(
        coalesce(ids_column, F.array()),
        lambda token_id: token_id.between(0, vocab_size - 1),
    )
    return df.withColumn("decoded", decode_udf(valid_ids))


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``packed_ids`` (the ids as little-endian 32-bit integers) and ``decoded`` in one pass."""

    def init_task() -> BlockFunction:
        encoder = _Encoder(tokenizer)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            id_lists = list_array(*ids)
            packed = binary_array(ids.values.astype("<u4"), ids.offsets)
            return struct_array(
                token_ids=id_lists,
                packed_ids=packed,
                decoded=_decode_token_ids(tokenizer, id_lists),
            )

        return round_trip

    result_type = "struct<token_ids: array<int>, packed_ids: binary, decoded: string>"
    return with_struct_fields(
        docs, map_text_blocks(text_column, init_task, result_type)
    )


class _Encoder:
    """Per-task encoder that holds the automaton and caches the token ids of recently seen words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._automaton = Automaton(**tokenizer.tables.value)
        self._find_words = regex.compile(tokenizer.pattern).findall
        special_pattern = "|".join(
            map(regex.escape, sorted(tokenizer.special_ids, key=len, reverse=True))
        )
        self._split_at_specials = regex.compile(f"({special_pattern or '(?!)'})").split
        self._known_words: dict[str, bytes] = {}
        self._known_pieces: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._tokenizer.pattern == WORD_PATTERN:
            pieces, distinct = split_words(texts)
            packed = _encode_words_cached(
                distinct.to_numpy(zero_copy_only=False),
                self._known_pieces,
                self._split_and_walk,
            )
        else:
            words = pa.array(
                map(self._pre_split, texts.to_pylist()), pa.list_(pa.string())
            )
            pieces, distinct = dictionary_encode_words(words)
            packed = _encode_words_cached(
                distinct.to_numpy(zero_copy_only=False), self._known_words, self._walk
            )
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        token_ids = RaggedArray(
            np.frombuffer(b"".join(packed), np.int32), sizes_to_offsets(sizes)
        ).take(pieces.values)
        return RaggedArray(token_ids.values, token_ids.offsets[pieces.offsets])

    def _split_and_walk(self, piece: str) -> bytes:
        return b"".join(
            _encode_words_cached(self._pre_split(piece), self._known_words, self._walk)
        )

    def _pre_split(self, text: str) -> list[str]:
        """Pre-tokenize text into normalized words, leaving special tokens unchanged."""
        words = []
        for index, part in enumerate(self._split_at_specials(text)):
            words += [part] if index % 2 else self._normalized_words(part)
        return words

    def _normalized_words(self, text: str) -> list[str]:
        if max(text, default="") < _END_OF_LATIN:
            return self._find_words(text.lower() if self._tokenizer.lowercase else text)
        splitter = self._tokenizer.splitter
        text = splitter.normalizer.normalize_str(text) if splitter.normalizer else text
        return [
            text[start:stop]
            for _, (start, stop) in splitter.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _walk(self, word: str) -> bytes:
        if word in self._tokenizer.special_ids:
            return array("i", [self._tokenizer.special_ids[word]]).tobytes()
        return array(
            "i",
            self._automaton.path(
                word.encode().decode("latin-1") + self._tokenizer.word_end
            ),
        ).tobytes()


def _encode_words_cached(
    words: Iterable[str], cache: dict[str, bytes], encode_word: Callable[[str], bytes]
) -> list[bytes]:
    """Return each word's packed token ids, encoding only cache misses. A cache over its size limit is cleared first."""
    if len(cache) > _WORD_CACHE_SIZE:
        cache.clear()
    return [
        cache.get(word) or cache.setdefault(word, encode_word(word)) for word in words
    ]


def _decode_token_ids(tokenizer: Tokenizer, ids: pa.Array) -> pa.Array:
    tokens = list_array(
        tokenizer.labels.value.take(ids.flatten()),
        sizes_to_offsets(pc.list_value_length(ids).to_numpy()),
    )
    if not tokenizer.decodes_to_bytes:
        return pc.binary_join(tokens, b" ").cast(pa.string())
    return pa.array(
        [
            text.decode(errors="replace")
            for text in pc.binary_join(tokens, b"").to_pylist()
        ],
        pa.string(),
    )


def _byte_alphabet() -> dict[str, int]:
    """Map each printable character of the byte-level alphabet to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _is_supported(
    config: dict, normalizers: list[dict], pre_tokenizers: list[dict]
) -> bool:
    model = config["model"]
    drops_whitespace = pre_tokenizers[:-1] == [_SPLIT_WORDS]
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *[_COLLAPSE_SPACE] * drops_whitespace,
    ]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(step in supported_normalizers for step in normalizers)
        and len(pre_tokenizers) == 1 + drops_whitespace
        and pre_tokenizers[-1]["type"] == "ByteLevel"
        and not pre_tokenizers[-1]["add_prefix_space"]
        and pre_tokenizers[-1]["use_regex"] != drops_whitespace
        and (config["decoder"] or pre_tokenizers[-1])["type"] == "ByteLevel"
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
