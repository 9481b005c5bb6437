"""Spelling variants against all pairs of words compared one by one, on words made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from oddpairs.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """All words one edit away."""
    halves = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in halves if b} | {a + c + b for a, b in halves for c in letters} | {a + c + b[1:] for a, b in halves if b for c in letters}
    return found - {word}


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    letters = "".join(sorted(set("".join(counts))))
    found = {}
    for word, n in counts.items():
        near = sorted((w for w in edits(word, letters) if w in counts), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        found[word] = (n, len(near), form, counts.get(form))
    roots = {}
    for word in found:
        root = word
        while found[root][2]:
            root = found[root][2]
        roots[word] = root
    return {word: (*row, roots[word]) for word, row in found.items()}


def result(frame) -> dict[str, tuple]:
    rows = spelling.group_variants(frame).collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}


def test_variants_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("abé"), size)) for size in rng.integers(3, 9, 900)}
    words |= {"😀abcde", "abcde", "abcd\U0001f601", "x" * 3000, "x" * 2999, "aaaaa", "aaaaaa", "aaaaaaa"}
    counts = {w: int(rng.integers(1, 60)) for w in sorted(words)}
    frame = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").withColumns({"shorter": spelling.F.lit("a"), "form": spelling.F.lit("b")})
    wanted = expected({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert sum(form is not None for _, _, form, _, _ in wanted.values()) > 100
    assert result(frame) == wanted
    monkeypatch.setattr(spelling, "TILE", 3)
    monkeypatch.setattr(spelling, "CELLS", 500)
    assert result(frame) == wanted
    assert result(frame.limit(0)) == {}


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Straße STRASSE straße, naïve-Naïve d'Été", "no2no", "É é", "Word " * 20_000, "İx"]
    rows = [(t, "a", 1) for t in texts]
    found = {r["word"]: r["n"] for r in spelling.count_words(spark.createDataFrame(rows, "text string, word string, n int")).collect()}
    small = str.maketrans(spelling.UPPER, spelling.UPPER.lower())
    assert found == dict(Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")))
