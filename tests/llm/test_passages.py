"""Repeated passages against a plain search for every window, on texts made up for the test."""

from __future__ import annotations

import re

import numpy as np

from oddpairs.llm import passages


def expected(docs: list[tuple[int | None, str | None]]) -> dict:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in docs}
    seen, found = set(), {}
    for i in sorted(words, key=lambda i: (i is not None, i or 0)):
        gone = set()
        for k in range(len(words[i]) - 19):
            window = tuple(words[i][k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        found[i] = (len(words[i]), len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone))
    return found


def made_up(rng) -> list[tuple[int | None, str | None]]:
    """Texts that share passages, edited or whole, in few and in many documents, and odd ones."""
    pool = [f"w{i}" for i in range(300)]

    def text(n: int) -> list[str]:
        return rng.choice(pool, n).tolist()

    shared, licence = [text(int(n)) for n in rng.integers(18, 90, 12)], text(45)
    docs = []
    for i in range(260):
        words = text(int(rng.integers(0, 60)))
        for _ in range(int(rng.integers(0, 3))):
            part = list(shared[rng.integers(len(shared))])
            if rng.random() < 0.5:
                part[rng.integers(len(part))] = "edited"
            at = int(rng.integers(0, len(words) + 1))
            words[at:at] = part
        docs.append((3 * i % 260 if i else None, " ".join(words + licence * (i % 3 == 0))))
    odd = ["", None, "a " * 3000, " \n".join(licence), "x" * 9000, " ".join(licence[:20]), " ".join(licence[:19]), "é　ü " * 30, "\x1c b " * 25]
    return docs + [(1000 + i, t) for i, t in enumerate(odd)]


def test_repeats_match_a_plain_search(spark, monkeypatch):
    docs = made_up(np.random.default_rng(5))
    frame = spark.createDataFrame([(i, t, "a", 1, "b") for i, t in docs], "doc_id long, text string, doc string, n_words int, start string").repartition(5)
    wanted = expected(docs)
    for crowded, letters in ((2000, 400_000), (5, 300)):
        monkeypatch.setattr(passages, "CROWDED", crowded)
        monkeypatch.setattr(passages, "LETTERS", letters)
        rows = passages.remove_repeats(frame).collect()
        assert len(rows) == len(docs)
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in rows} == wanted
    assert passages.remove_repeats(frame.limit(0)).count() == 0


def test_repeated_rows_count_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text + " more")]
    found = sorted((r["doc_id"], r["n_removed"], r["kept_text"]) for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    assert found == [(1, 0, text), (1, 0, text), (2, 30, "more")]
