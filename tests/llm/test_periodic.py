"""Periodic runs held against a check of every period at every place. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from weblogs.llm.periodic import found_runs, run_report, with_runs
from weblogs.llm.suffix_tree import SuffixTree

SCHEMA = "doc_id bigint, text string, runs int, collapsed string"


def by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    taken, found, n = set(), [], len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(24, 3 * q) and (start, length) not in taken:
                taken.add((start, length))
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_text(r: random.Random) -> str:
    words = []
    for _ in range(r.randrange(1, 6)):
        letters = "abcdefgh"[: r.randrange(1, 9)]
        root = [r.choice(letters) for _ in range(r.randrange(1, 14))]
        words += root * r.randrange(1, 12) + root[: r.randrange(len(root) + 1)]
        words += [r.choice("abwxyz") for _ in range(r.randrange(4))]
    return r.choice([" ", "\n", " \t"]).join(words)


def test_suffix_tree_orders_and_compares_suffixes():
    r = random.Random(1)
    for _ in range(60):
        words = [r.randrange(1, 4) for _ in range(r.randrange(1, 60))]
        tree = SuffixTree(np.array(words))
        assert sorted(range(len(words) + 1), key=lambda i: words[i:]) == np.argsort(tree.rank).tolist()
        pairs = [(i, j) for i in range(len(words)) for j in range(i)]
        for (i, j), n in zip(pairs, tree.common(*np.array(pairs).T) if pairs else []):
            assert words[i : i + n] == words[j : j + n] and words[i + n : i + n + 1] != words[j + n : j + n + 1]


def test_runs_equal_brute_force():
    r = random.Random(2)
    some = 0
    for _ in range(400):
        text = looping_text(r)
        found = [tuple(x) for x in found_runs(np.frombuffer(text.encode(), np.uint8))[0].tolist()]
        assert found == by_hand(text.split())
        some += len(found)
    assert some > 200


def test_report(spark):
    r = random.Random(3)
    texts = [looping_text(r) for _ in range(60)] + [None, "", " \n", "x " * 23, "x " * 24, "é\u00a0b c " * 30_000, "a b " * 20 + "z " + "c d " * 20]
    rows = [(i, t, 1, "k") for i, t in enumerate(texts)] + [(None, texts[0], 1, "k"), (4, texts[4], 1, "k")]
    wanted = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = by_hand(words) if len(words) < 5000 else [(0, len(words), 2)]
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        top = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        best = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
        wanted.append((doc_id, len(runs), *best, digest("".join("%d,%d,%d\n" % x for x in runs)), digest(" ".join(kept))))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, run_report(docs).collect()), key=repr) == sorted(wanted, key=repr)
    assert with_runs(docs.limit(0)).count() == run_report(docs.limit(0)).count() == 0
