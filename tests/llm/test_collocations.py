"""Phrase mining held against a count of all phrases in plain Python. All texts are made up for the test."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from weblogs.llm import collocations, words
from weblogs.llm.automata import CountAutomaton

SCHEMA = "doc_id bigint, text string, lang string, n int, word string, part int"


def by_hand(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts = collections.defaultdict(collections.Counter)
    for _, text, lang, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                for i in range(len(found) - size + 1):
                    counts[lang or "und"][tuple(found[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        inside = collections.Counter()
        for phrase, a in f.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inner = phrase[i : i + size]
                    inside[inner] = max(inside[inner], a if a >= least else 0)
        scored = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (inside[phrase] and 100 * inside[phrase] >= 80 * a):
                cuts = [(2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    r = random.Random(3)
    phrases = "new york|new york city|once upon a time|of the|the|a|of|city|Été très|x\x00y|time".split("|")
    text = lambda n: "".join(r.choice(phrases) + r.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(n))
    found = [(i, text(r.randrange(80)), r.choice(["en", "fr", None, "und"]), 1, "w", 2) for i in range(60)]
    same_word = "b" * 2000
    return found + [found[0]] * 5 + [(90, None, "en", 1, "w", 2), (91, "", None, 1, None, 2), (None, (same_word + " end ") * 9, "en", 1, "w", 2), (92, text(20_000), "fr", 1, "w", 2)]


@pytest.mark.parametrize("top, held", [(2000, 1 << 20), (7, 100)])
def test_phrases_equal_a_plain_count(spark, rows, top, held, monkeypatch):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "WORDS_PER_RANGE", 10 * held)
    monkeypatch.setattr(words, "CHUNK", 20 * held)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = collocations.collocations(docs, least=6, top=top).collect()
    assert sorted(map(tuple, found)) == sorted(by_hand(rows, 6, top))


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_automata_add_up():
    rng = np.random.default_rng(0)
    rows = rng.integers(1, 6, (500, 3)).astype(np.uint64)
    rows[np.arange(3) >= rng.integers(1, 4, 500)[:, None]] = 0
    counts = rng.integers(1, 9, 500)
    wanted = collections.Counter()
    for row, n in zip(rows.tolist(), counts.tolist()):
        wanted[tuple(row)] += n
    parts = [CountAutomaton.from_bytes(CountAutomaton.of(rows[i::4], counts[i::4]).to_bytes()) for i in range(4)]
    total = CountAutomaton.union([*parts, CountAutomaton([])])
    assert {tuple(s): n for s, n in zip(*(x.tolist() for x in total.sequences()))} == dict(wanted)
    asked = rng.integers(0, 7, (300, 3)).astype(np.uint64)
    asked[:, 1:] *= asked[:, :-1] > 0
    asked[:, 2] *= asked[:, 1] > 0
    assert total.counts(asked).tolist() == [wanted[tuple(a)] for a in asked.tolist()]
