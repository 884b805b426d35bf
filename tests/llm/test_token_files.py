"""Token tables: the tokenizers library is the measure, and every stretch must read back."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millwright.llm import jobs, token_files

END = 2


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    with open(jobs.default_tokenizer(), encoding="utf-8") as file:
        return token_files.Encoder(file.read())


def mixed_texts(n):
    parts = ["a", "Be", "é", ".", ",", "'s", "'", " ", "  ", "\n", "\n\n", "1", "日", "<|endoftext|>", "\t", "\x1f", "\x85", "　", "×", "🙂"]
    draw = random.Random(5)
    return ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(n)]


@pytest.mark.parametrize("at_once", [10_000, 7])
def test_stretches_encode_as_whole_texts(library, encoder, monkeypatch, at_once):
    monkeypatch.setattr(token_files, "LEARNT_AT_ONCE", at_once)
    encoder.__init__(library.to_str())
    texts = mixed_texts(3000)
    for _ in range(2):  # the second time from memory
        ids, counts = encoder.encode(pa.array(texts))
        found = np.split(ids, np.cumsum(counts)[:-1])
        assert [list(f) for f in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_full_memory_keeps_what_comes_again(library, encoder, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    encoder.forget()
    encoder.forget()
    for text in ("Well known words", "Well known été", "Well × 5 known ÷ naïve\n"):
        ids, _ = encoder.encode(pa.array([text]))
        assert list(ids) == library.encode(text, add_special_tokens=False).ids
    assert encoder.known.to_pylist()[:2] == ["Well", " known"]


@pytest.mark.parametrize("least", [2, 8])
def test_grammar_gives_any_stretch_back(least):
    draw = np.random.default_rng(1)
    for tokens in ([], [7], [3] * 1001, [1, 2] * 500 + [1], draw.integers(0, 5, 3000), draw.integers(0, 50000, 3000)):
        tokens = np.array(tokens, np.int64)
        grammar = token_files.compress(tokens, least)
        assert np.array_equal(grammar.tokens(), tokens)
        for first, past in draw.integers(0, len(tokens) + 1, (20, 2)):
            assert np.array_equal(grammar.tokens(first, past), tokens[first:past])
    assert len(token_files.compress(np.full(4096, 9)).sequence) < 40


def test_planes_hold_large_numbers():
    numbers = np.array([0, 1, 255, 256, 70_000, (1 << 32) - 1])
    assert np.array_equal(token_files.unpack(token_files.pack(numbers)), numbers)


def test_table_reads_back(spark, tmp_path, library, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    texts = mixed_texts(60) + ["long " * 400, None, "", "twice", "twice"]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(6, "same number", "y"), (None, "no number", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    path = f"{tmp_path}/blocks"
    token_files.write_tokens(docs.repartition(5), path, jobs.default_tokenizer(), END)
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    whole = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in found])
    assert [r.start for r in found] == [0, *np.cumsum([len(r.tokens) // 4 for r in found])[:-1]]
    ids = {tuple(library.encode(t or "", add_special_tokens=False).ids) + (END,) for _, t, _ in rows}
    assert {tuple(np.frombuffer(r.tokens, "<u4")) for r in found} == ids
    for first, count in ((0, 10), (45, 120), (len(whole) - 3, 50), (len(whole), 5)):
        assert np.array_equal(token_files.read_stretch(spark, path, first, count), whole[first : first + count])


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{tmp_path}/none", jobs.default_tokenizer(), END)
    assert token_files.read_documents(spark, f"{tmp_path}/none").count() == 0


def test_stored_tokens_of_a_folder(spark, tmp_path, library):
    texts = [None, "one two", "three"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, END]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in jobs.stored_tokens(spark, str(tmp_path)).collect()) == want
