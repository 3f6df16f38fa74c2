import os
import zlib

import numpy as np
import pytest

from ledgerwise.llm.bpe import FragmentEncoder, encode_documents
from ledgerwise.llm.packing import encoded, pack
from ledgerwise.llm.settings import tokenizer_path
from ledgerwise.llm.token_counts import count_tokens, single_spaces
from ledgerwise.llm.tokens import PieceCache, load, read_tokenizer

WORD, BYTE = "word_bpe_49k.json", "byte_bpe_50k.json"

# Made up for the test: odd spacing, controls, marks, special strings and mixed scripts.
TEXTS = [None, "", " ", "\n\n", "Plain words, and more.", "It's we'll I'VE  two  spaces\n\n new\tline \r\n end  ",
         "a<|endoftext|>b <|startoftext|> c <|endoftext|>", "x\x1cy \x1d!\x1f z\x85w v　u", "é ́x İstanbul ΣΑΣ ẞ",
         "漢字かな交じり文 😀👍🏽 123456 3.14e-5 $%^&*()", "zzqx" * 300, "thonre " * 3000, "​zero᠎width﻿", "!!\x1c!! 'S 're"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3] if i != 11 else "big", 1) for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids int")


def test_encoding_and_decoding_equal_the_library(docs):
    tokenizer = load(read_tokenizer(tokenizer_path(WORD)))
    got = {r["doc_id"]: r for r in encode_documents(docs, tokenizer_path(WORD)).collect()}
    assert len(got) == 2 * len(TEXTS)
    for i, row in got.items():
        ids = tokenizer.encode(TEXTS[i % len(TEXTS)] or "", add_special_tokens=False).ids
        assert row["ids"] == " ".join(map(str, ids)), TEXTS[i % len(TEXTS)]
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)


@pytest.mark.parametrize("name,normalise", [(WORD, single_spaces), (BYTE, lambda text: text)])
def test_counts_equal_the_library_and_are_stored_once(spark, docs, tmp_path, name, normalise):
    tokenizer, cache = load(read_tokenizer(tokenizer_path(name))), str(tmp_path / "cache")
    for _ in range(2):
        got = {r["doc_id"]: r for r in count_tokens(docs, tokenizer_path(name), cache, normalise).collect()}
        for i, row in got.items():
            text = TEXTS[i % len(TEXTS)] or ""
            assert row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids), text
            assert row["n_bytes"] == len(text.encode())
        assert len(got) == 2 * len(TEXTS)
        known = spark.read.parquet(cache)
        assert known.count() == known.select("content").distinct().count() <= len(TEXTS) - 1


def test_packing_holds_every_id_once_without_gaps(spark, docs):
    tokenizer = load(read_tokenizer(tokenizer_path(BYTE)))
    rows = pack(docs.union(docs.limit(3)), tokenizer_path(BYTE), window=256, quantum=32).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS * 2)}
    by_doc, by_sequence = {}, {}
    for r in rows:
        want = np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], dtype="<u4").tobytes()
        assert bytes(r["ids"]) == want and r["ids_crc32"] == zlib.crc32(want) and r["doc_tokens"] == len(ids[r["doc_id"]])
        by_doc.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["source"]))
    assert sum(n for x in by_doc.values() for _, n in x) == sum(map(len, ids.values())) + sum(len(ids[i]) for i in range(3))
    assert {i for i in by_doc} == set(ids)
    lengths = []
    for _, parts in sorted(by_sequence.items()):
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        lengths.append(end)
    assert set(lengths[:-1]) <= {256} and 0 < lengths[-1] <= 256 and sorted(by_sequence) == list(range(len(lengths)))


def test_windows_keep_the_mixture(spark):
    rows = [(i, "word " * (40 + i % 7), "big" if i % 4 else f"s{i % 3}") for i in range(1200)]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), tokenizer_path(BYTE),
               window=1024, quantum=64, with_ids=False).toPandas()
    share = got[got.source == "big"].length.sum() / got.length.sum()
    by_window = got[got.source == "big"].groupby("sequence_id").length.sum().iloc[:-1]
    assert (abs(by_window - share * 1024) <= 2 * 64).all()


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert encode_documents(none, tokenizer_path(WORD)).count() == 0
    assert count_tokens(none, tokenizer_path(WORD), os.path.join(tmp_path, "c")).count() == 0
    assert pack(none, tokenizer_path(BYTE)).count() == 0


def test_packing_encodes_latin_texts_whole():
    asked = []
    cache = PieceCache(lambda texts: asked.append(sorted(texts)) or [len(x) for x in texts])
    assert encoded("Some  words,\nand é", cache) == [18]
    assert sum(encoded("слово and слово", cache)) == 15
    assert asked == [["Some  words,\nand é"], [" and", " слово", "слово"]]


def test_short_and_long_fragments_merge_alike():
    encoder, rng = FragmentEncoder(read_tokenizer(tokenizer_path(WORD))), np.random.default_rng(2)
    fragments = [tuple(rng.choice(list("aehnotirs"), n)) for n in range(1, 65) for _ in range(5)] + [("a",) * 63]
    for fragment in fragments:
        assert encoder.merged_short(fragment) == encoder.merged_long(fragment)
