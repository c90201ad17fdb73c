"""The class-based language model: exact counts and base scores, sound probabilities, and sense of word order.

All texts are made up for the test.
"""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from weblogs.llm import class_model, words

SCHEMA = "doc_id bigint, text string, n int, row int, codes string"
NOUNS, VERBS = [f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)]


def sentence(r: random.Random, size: int = 30) -> str:
    """Nouns and verbs take turns."""
    return " ".join(r.choice((NOUNS, VERBS)[i % 2]) for i in range(size))


@pytest.mark.parametrize("known, clustered", [(1 << 17, 1 << 13), (20, 10)])
def test_scores(spark, monkeypatch, known, clustered):
    monkeypatch.setattr(class_model, "KNOWN", known)
    monkeypatch.setattr(words, "CHUNK", 50 * known)
    r = random.Random(4)
    texts = [sentence(r) for _ in range(200)] + ["Zebra! zebra\x0bÄrger", None, "", " \n", "x" * 2000, "x" * 1999 + "y", "a b " * 30_000]
    learned = [(i, t, 1, 2, "k") for i, t in enumerate(texts)] + [(3, texts[3], 1, 2, "k"), (None, texts[4], 1, 2, "k")]
    asked = learned + [(900, "never seen words n1 v1", 1, 2, "k"), (901, None, 1, 2, "k")]
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = collections.Counter(t for row in learned for t in tokens(row[1]))
    total, distinct = sum(counts.values()), len(counts)
    wanted = [
        (row[0], len(t := tokens(row[1])), sum(counts[w] > 0 for w in t), round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t), 5))
        for row in asked
    ]
    model = class_model.fit(spark.createDataFrame(learned, SCHEMA).repartition(3))
    assert (model.tokens, model.distinct) == (total, distinct)
    found = class_model.with_scores(spark.createDataFrame(asked, SCHEMA).repartition(3), model).collect()
    assert sorted([(f.doc_id, f.n_tokens, f.n_known, round(f.base_score, 5)) for f in found], key=repr) == sorted(wanted, key=repr)
    assert all(f.score < 0 for f in found)


def test_word_order_counts(spark):
    r = random.Random(5)
    model = class_model.fit(spark.createDataFrame([(i, sentence(r), 1, 2, "k") for i in range(300)], SCHEMA))
    tests = [(i, sentence(r)) for i in range(20)]
    shuffled = [(100 + i, " ".join(sorted(t.split()))) for i, t in tests]
    scores = {x.doc_id: x for x in class_model.with_scores(spark.createDataFrame(tests + shuffled, "doc_id bigint, text string"), model).collect()}
    assert all(scores[i].score > scores[i].base_score + 5 and scores[i].score > scores[100 + i].score + 5 for i in range(20))


def test_probabilities_sum_to_one(spark):
    r = random.Random(6)
    docs = spark.createDataFrame([(i, sentence(r), 1, 2, "k") for i in range(50)], SCHEMA)
    found = words.word_counts(docs)
    lexicon = class_model.Lexicon.of(found)
    classes, transitions = class_model.clustered(class_model.neighbours(docs, lexicon), rounds=3)
    assert np.allclose(class_model.smoothed(transitions).sum(axis=1), 1)
    assert transitions.sum() == 50 * 31
    sizes = class_model.class_sizes(found, lexicon, classes, ends=50)
    unseen = 1 << class_model.ENDING_BITS
    assert math.isclose(sizes.sum(), 50 * 31 + 0.1 * (found.count() + 1 + unseen))


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = class_model.fit(none)
    assert class_model.with_scores(none, model).count() == 0
    row = class_model.with_scores(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), model).first()
    assert (row.n_tokens, row.n_known, round(row.base_score, 6)) == (3, 0, 0.0) and row.score < 0
