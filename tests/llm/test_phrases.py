"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from millwright.llm import phrases


def plain(rows, least, top):
    """(lang, rank, phrase, a, l, r, n, score) by counting everything in memory."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    frequent = [(lang, p) for (lang, p), a in counts.items() if len(p) > 1 and a >= least]
    covered = set()
    for lang, p in frequent:
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                if 100 * counts[lang, p] >= 80 * counts[lang, p[i : i + size]]:
                    covered.add((lang, p[i : i + size]))
    for lang, p in frequent:
        if (lang, p) not in covered:
            a = counts[lang, p]
            halves = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, (left, right) = min((2_000_000 * a // sum(h), k, h) for k, h in enumerate(halves))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, totals[lang], -score)
        for lang, all_ in found.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(all_)[:top], 1)
    )


def texts():
    draw, rows = random.Random(3), []
    for i in range(120):
        words = draw.choices(["The", "the", "old", "mill", "é", "É", "x\xa0y", "'s", "wheel"], [9, 9, 4, 4, 2, 2, 1, 1, 3], k=draw.randint(0, 60))
        gaps = draw.choices([" ", "  ", "\t", ". ", ",", "\n", "\r\n", " ? "], [30, 2, 2, 2, 1, 1, 1, 1], k=len(words))
        rows.append(("".join(w + g for w, g in zip(words, gaps)), draw.choice(["en", "en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", "fr"), ("...", None), ("one", "xx"), ("old mill " * 700, "en"), ("old mill", "")]


@pytest.mark.parametrize("most, slice_bytes", [(2_000_000, 8 << 20), (0, 8 << 20), (2_000_000, 300)])
def test_same_as_a_plain_count(spark, monkeypatch, most, slice_bytes):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", most)  # 0: everything is counted by the shuffle
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    rows = texts()
    docs = spark.createDataFrame([(t, lang, i) for i, (t, lang) in enumerate(rows)], "text string, lang string, phrase long")
    found = phrases.collocations(docs.repartition(3), least=4, top=25)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 4, 25)


def test_empty_and_rare(spark):
    docs = spark.createDataFrame([("all words differ here", "en")], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.where("false")).count() == 0


def test_trie_accepts_its_phrases_only():
    draw = np.random.default_rng(2)
    known = np.unique(np.concatenate((draw.integers(0, 40, (900, 3)), draw.integers(0, 70_000, (900, 3)))), axis=0)
    draw.shuffle(known)
    trie = phrases.Trie(known, 70_000)
    asked = np.array([[a, b, c] for a in range(40) for b in range(0, 40, 3) for c in range(-1, 40)] + known.tolist())
    states = np.zeros(len(asked), np.int64)
    for symbols in asked.T:
        states = trie.read(states, symbols)
    rows = {tuple(k): i for i, k in enumerate(known.tolist())}
    assert [trie.accepts[s] if s >= 0 else -1 for s in states] == [rows.get(tuple(a), -1) for a in asked.tolist()]
