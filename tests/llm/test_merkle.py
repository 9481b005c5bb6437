"""The manifest against a plain statement of its trees, on small rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from oddpairs.llm import merkle

SCHEMA = "doc_id long, text string, lang string, received string, leaf string, root string, place long, row int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], at: int, arity: int) -> tuple[str, list[tuple[str, str]]]:
    """The root of ``nodes`` and what stands left and right of node ``at`` on each level."""
    path = []
    while len(nodes) > 1:
        begin = at - at % arity
        path.append(("".join(nodes[begin:at]), "".join(nodes[at + 1 : begin + arity])))
        nodes = [digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        at //= arity
    return nodes[0], path


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_matches_a_plain_tree(spark, arity):
    langs = ["en"] * 11 + ["de"] * 3 + ["é"] + [None] * 2 + [""] * 4
    # made-up texts, some null, empty, repeated or long; every fifth arrives changed
    texts = [[None, "", "same", "ü" * 5000, f"text {i}"][i % 5] for i in range(len(langs))]
    rows = [(i * 7 % 31, text, lang, "changed" if i % 5 == 0 else text, "a", "b", 1, 2) for i, (text, lang) in enumerate(zip(texts, langs))]
    rows += [rows[4], (None, "no id", "en", "no id", "a", "b", 1, 2), (rows[4][0], "same id", "en", "same id", "a", "b", 1, 2)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)

    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append(((r[0] is not None, r[0] or 0), leaf(r[0], r[2], r[1]), r))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = [climb([d for _, d, _ in sorted(trees[lang], key=lambda x: x[:2])], 0, arity)[0] for lang in order]
    expected = []
    for at, lang in enumerate(order):
        leaves = sorted(trees[lang], key=lambda x: x[:2])
        for i, (_, own, r) in enumerate(leaves):
            subroot, below = climb([d for _, d, _ in leaves], i, arity)
            root, above = climb(subroots, at, arity)
            path, folded = below + above, leaf(r[0], r[2], r[3])
            for left, right in path:
                folded = digest(left, folded, right)
            expected.append((r[0], own, subroot, root, digest(*(a + b for a, b in path)), folded, folded == root))

    found = merkle.verify_rows(frame, ["doc_id", "lang", "text"], {"text": "received"}, arity=arity)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "x", "en", "x", "a", "b", 1, 2)], SCHEMA)
    row = merkle.verify_rows(one, ["text"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf("x") and row["proof_sha256"] == digest("")
    assert merkle.verify_rows(one.limit(0), ["text"]).count() == 0
