from __future__ import annotations

import hashlib
import json
import os
import random
import struct
from itertools import product
from pathlib import Path

import pytest
import tokenizers

from parcelshift.llm.bpe import Tokenizer, decode, encode, encode_and_decode
from parcelshift.llm.bpe_automaton import Automaton, compile_merges
from parcelshift.llm.queries import TOKENIZER_FILE, token_digests
from parcelshift.operators.rows import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    get_executed_plan,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TRICKY = (
    "It's WE'LL don't ''s 'S 1234 ½ ² e\u0301 \u0301 Å ǅ ﬁ 日本語 한글 ᄒ\u1161 مرحبا a</w>b",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext <|endoftext|>\u0301",
    "a\x1cb\x1fc\x85d\u180ee\u200bf\ufeffg\u3000h   i \n\n j\t",
    "a\u0558b \u1c89 \ua7cb a\u0315\u07fd\u0334",
    " ".join(f"a{char}b!{char}!" for char in map(chr, range(0x300))),
)


def merge_by_rank(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for pair in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_tokenization_matches_merge_by_rank(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) <= 6:
            merges.append(pair)
            tokens.append("".join(pair))
    merge_ids = [
        (tokens.index(left), tokens.index(right), tokens.index(left + right))
        for left, right in merges
    ]
    automaton = Automaton(**compile_merges({0: "a", 1: "b"}, merge_ids))
    for word in (
        "".join(letters)
        for length in range(10)
        for letters in product("ab", repeat=length)
    ):
        assert [tokens[token_id] for token_id in automaton.path(word)] == merge_by_rank(
            word, merges
        )


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library_on_edge_cases(spark, file):
    rng = random.Random(0)
    random_texts = (
        "".join(rng.choices("".join(TRICKY[:-1]), k=40)) for _ in range(300)
    )
    long_texts = (
        "a" * 100_001,
        random_text(rng, 9_000).replace(" ", ""),
        random_text(rng, 40_000),
    )
    texts = [*EDGE_CASE_TEXTS, *TRICKY, *TRICKY, *random_texts, *long_texts]
    reference = tokenizers.Tokenizer.from_file(str(TOKENIZER_DIR / file))
    tokenizer = Tokenizer.from_file(spark, TOKENIZER_DIR / file)
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (ids, reference.decode(ids, skip_special_tokens=False)) for ids in expected_ids
    ]
    for result in (
        decode(encode(docs, tokenizer), tokenizer),
        encode_and_decode(docs, tokenizer),
    ):
        actual = result.collect()
        assert [(row.token_ids, row.decoded) for row in actual] == expected
        assert preserves_conflicting_columns(
            actual
        ) and "Exchange" not in get_executed_plan(result)
    assert encode_and_decode(docs.limit(0), tokenizer).collect() == []

    invalid_ids_df = create_small_dataframe(
        spark, [(None,), ([None, -1, 64, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode(invalid_ids_df, tokenizer).collect()] == [
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    config = json.loads((TOKENIZER_DIR / TOKENIZER_FILE).read_text()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(spark, tmp_path / "other.json")
    with pytest.raises(ValueError, match="earlier"):
        compile_merges({0: "a"}, [(1, 0, 2), (0, 0, 1)])


def test_token_digests_match_tokenizers_library(spark, small_dir):
    reference = tokenizers.Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))
    expected = set()
    for doc in read_parquet_rows(small_dir, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert set(map(tuple, token_digests(spark, small_dir).collect())) == expected
