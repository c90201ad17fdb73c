"""Corpus operators on small tables built here, held against brute force, round trips and known answers.

All texts are made up for the tests, damaged ones included.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weblogs.llm import (
    decontamination,
    features,
    language,
    mixing,
    near_duplicates,
    packing,
    positive_unlabelled,
    quality_rules,
    repeats,
    shards,
    warc,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words int, _key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, words: str = "river stone cloud märz été walks under seven lamps and the of it quiet") -> str:
    r = random.Random(seed)
    return " ".join(r.choice(words.split()) + r.choice(["", "", "s", "ed", ",", "."]) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, repeated rows and ids, near copies and shared passages."""
    base, passage = prose(1, 400), prose(2, 60)
    texts = [base, base, base.replace("river", "brook", 2), base + " end", prose(3, 40) + passage, passage + prose(4, 300)]
    texts += [None, "", " \n\t ", "one", "one two three", "One two three", "é" * 90, "a" * 700, "x y\n" * 90, prose(5, 30_000)]
    texts += [prose(i, 5 + 7 * i) for i in range(10, 40)]
    rows = [(i, t, None if i == 3 else "en", None if i % 7 == 0 else f"s{i % 3}", 1, "k") for i, t in enumerate(texts)]
    return rows + [rows[0], rows[9], (4, prose(99, 80), "en", "s1", 1, "k"), (None, prose(98, 80), "en", "s1", 1, "k")]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "t")
    spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(found, wanted) -> None:
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicate_groups_equal_brute_force(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = WORD.findall(lower(row.text))
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = collections.defaultdict(list)
    for row, g in zip(rows, group):
        ids[g].append(row.doc_id)
    wanted = [(r.doc_id, len(s), min((i for i in ids[g] if i is not None), default=None)) for r, s, g in zip(rows, sets, group)]
    same(near_duplicates.with_groups(docs).select("doc_id", "n_shingles", "component_id").collect(), wanted)
    assert near_duplicates.with_groups(empty).count() == 0


def test_links_are_found_beside_the_hub_of_a_crowded_bucket(spark):
    """Variants of one text, most too far apart to be linked: three of 29 places are changed, and links share two of them."""
    r = random.Random(5)
    changed = [set(r.sample(range(29), 3)) for _ in range(200)]
    rows = [(i, " ".join(f"w{k}x" if k % 5 == 2 and k // 5 in c else f"w{k}" for k in range(149))) for i, c in enumerate(changed)]
    group = list(range(len(rows)))
    for i, a in enumerate(changed):
        for j, b in enumerate(changed[:i]):
            if len(a & b) >= 2:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.with_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert 1 < len(set(group)) < len(rows)
    same(found.select("doc_id", "component_id").collect(), list(enumerate(group)))


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and 1 not in ids and 2 not in ids and 3 not in ids
    assert {6, 7, 8} <= set(ids) and ids.count(9) == 1 and ids.count(4) == 2


def test_the_pipeline_drops_copies_that_overlap_by_80_percent(spark):
    """Copies with two of 104 words changed share 90 of 110 shingles, those with three 85 of 115."""
    rows = [(10 * t + n, " ".join(f"t{t}w{k}" + "x" * (k in (20, 50, 80)[:n]) for k in range(104))) for t in range(5) for n in (0, 2)]
    rows += [(100 + n, " ".join(f"w{k}" + "x" * (k in (20, 50, 80)[:n]) for k in range(104))) for n in (0, 3)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 10, 20, 30, 40, 100, 103]


def test_signatures_estimate_overlap():
    r = np.random.default_rng(0)
    a = r.integers(0, 1 << 63, 900).astype(np.uint64)
    b = np.concatenate([a[:600], r.integers(0, 1 << 63, 300).astype(np.uint64)])
    equal = near_duplicates.superminhash(a, 2000) == near_duplicates.superminhash(b, 2000)
    assert abs(equal.mean() - 0.5) < 0.04


def test_repeated_passages_equal_brute_force(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    wanted = []
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        wanted.append((doc_id, len(text), hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()))
    same(repeats.without_repeats(docs).select("doc_id", "n_bytes", F.sha2("kept", 256)).collect(), wanted)
    assert repeats.without_repeats(empty).count() == 0


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 700])
def test_benchmark_hits_equal_brute_force(spark, docs, empty, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    items = [(1, prose(2, 60)), (1, prose(2, 60)), (2, "One, two three"), (3, None), (None, prose(30, 40)), (4, "..."), (5, prose(77, 90))]
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = pattern.findall(lower(text))
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[i : i + 13])].add(item)
    wanted = []
    for row in docs.collect():
        words = pattern.findall(lower(row.text))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[w]
        wanted.append((row.doc_id, len(words), len(hit), sorted(str(i) for i in found - {None})))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.with_hits(docs, benchmark, prefix="b_").select("doc_id", "b_n_words", "b_n_hit", "b_items")
    same(got.collect(), wanted)
    assert any(w[2] for w in wanted)
    assert decontamination.with_hits(docs, benchmark.limit(0), prefix="b_").filter("b_contaminated").count() == 0
    assert decontamination.with_hits(empty, benchmark, prefix="b_").count() == 0


def test_quality_rules(spark, docs, empty):
    good = [(prose(i, 90), 1) for i in range(200, 260)]
    bad = [(" ".join(w + "###" for w in prose(i, 90).split()), 0) for i in range(300, 340)]
    model = quality_rules.fit_quality(spark.createDataFrame(good + bad + [(None, 1), ("x", None)], "text string, mark int"))
    tests = spark.createDataFrame([(1, prose(400, 90)), (2, " ".join(w + "###" for w in prose(401, 90).split())), (3, "a b c " * 40)], "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in quality_rules.with_quality(tests, model).collect()} == {1: True, 2: False, 3: False}
    found = quality_rules.with_quality(docs, model, prefix="q_")
    wanted = []
    for row in docs.collect():
        words = WORD.findall(row.text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        wanted.append((row.doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)))
    same(found.select("doc_id", "q_n_words", "q_word_chars", "q_n_dup_lines", "q_n_repeat_words").collect(), wanted)
    assert quality_rules.with_quality(empty, model, prefix="q_").count() == 0
    one_class = quality_rules.fit_quality(spark.createDataFrame(good[:5], "text string, mark int"))
    assert quality_rules.with_quality(tests, one_class).filter("doc_id = 1 and kept").count() == 1


def test_positive_unlabelled_scores(spark, docs, empty):
    bad = [" ".join(w + "###" for w in prose(i, 60).split()) for i in range(500, 640)]
    rows = [(prose(i, 60), 1) for i in range(1000, 1480)] + [(prose(i, 60), 0) for i in range(2000, 2360)] + [(t, 0) for t in bad[:120]]
    weights, bias = positive_unlabelled.fit_positive_unlabelled(spark.createDataFrame(rows, "text string, mark int"))
    tests = [(i, t) for i, t in enumerate([prose(i, 60) for i in range(20)] + bad[120:])]
    scores = {r.doc_id: r.score for r in positive_unlabelled.with_score(spark.createDataFrame(tests, "doc_id bigint, text string"), weights, bias).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i < 20) for i in scores]) > 0.9
    assert positive_unlabelled.with_score(docs, weights, bias).filter("score between 0 and 1").count() == docs.count()
    none = positive_unlabelled.fit_positive_unlabelled(positive_unlabelled.good_and_unlabelled(empty, empty))
    assert positive_unlabelled.with_score(empty, *none).count() == 0


def test_the_share_of_good_text_is_taken_from_the_whole_corpus(spark, monkeypatch):
    """A fifth of the corpus is good, but half of the few unlabelled texts drawn from it."""
    texts = [prose(i, 40) if i < 400 else " ".join(w + "###" for w in prose(i, 40).split()) for i in range(2000)]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    drawn = [(i, texts[i], 1) for i in range(100)] + [(i, texts[i], 0) for i in range(350, 450)]
    priors, estimate = [], positive_unlabelled.class_prior
    monkeypatch.setattr(positive_unlabelled, "class_prior", lambda *a: priors.append(estimate(*a)) or priors[-1])
    positive_unlabelled.fit_positive_unlabelled(spark.createDataFrame(drawn, "doc_id bigint, text string, mark int"), corpus=corpus)
    assert abs(priors[0] - 0.2) < 0.04


def test_languages(spark, docs, empty):
    lexicon = {"de": "der und nicht schnell wasser strasse über", "en": "the and not quickly water street over"}
    rows = [(prose(i, 40, words), lang) for lang, words in lexicon.items() for i in range(30)] + [(None, "en"), ("x", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(1, "nicht über der strasse"), (2, "not over the street"), (3, "12 !?"), (4, None)]
    found = language.with_language(spark.createDataFrame(tests, "doc_id bigint, text string"), *model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "de", 2: "en", 3: "und", 4: "und"}
    assert language.with_language(docs, *model).count() == docs.count()
    assert language.with_language(spark.createDataFrame(tests, "doc_id bigint, text string"), *language.fit_languages(empty)).filter("lang_pred = 'und'").count() == 4


def test_mix_meets_its_targets(docs, empty):
    taken = mixing.with_taken(docs)
    rows = taken.collect()
    assert sum(r.size for r in rows) == sum(len(WORD.findall(r.text or "")) for r in docs.collect())
    by_source = collections.defaultdict(list)
    for r in rows:
        assert r.taken <= 3 * r.size
        by_source[r.source].append(r)
    assert abs(sum(g[0].target for g in by_source.values()) - sum(r.size for r in rows)) < 1e-6
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 0.01 * group[0].target + 1
    same(taken.collect(), [tuple(r) for r in rows])
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.n_words())).first()[0] == sum(r.taken for r in rows)
    assert mixing.with_taken(empty).count() == mixing.mixed(empty).count() == 0


def test_a_tiny_source_meets_its_target_beside_a_huge_one(spark):
    rows = [(1, "three small words", "tiny"), (2, "word " * 400_000, "huge")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert {r.source: (r.target, r.taken) for r in mixing.with_taken(docs).collect()} == {"tiny": (9, 9), "huge": (399_994, 399_994)}
    assert mixing.mixed(docs).filter("source = 'tiny'").count() == 3


def test_quotas_go_by_the_highest_quotients(spark):
    sizes = [(f"s{i:03}", int(4e9 * (i + 1) ** -1.5)) for i in range(1000)] + [("none", 0)]
    rows = mixing.quotas(mixing.targets(spark.createDataFrame(sizes, "source string, source_size bigint"))).collect()
    assert len(rows) == len(sizes)
    assert all(abs(r.words - r.target) <= 0.001 * r.target + 0.5 for r in rows)
    few = spark.createDataFrame([("a", 5, 15.0), ("b", 40, 31.0), ("c", 90, 89.0)], "source string, source_size bigint, target double")
    found = {r.source: r.quota for r in mixing.quotas(few, least_blocks=3).collect()}
    wanted = collections.Counter({"a": 0, "b": 0, "c": 0})
    for _ in range(27):
        wanted[max("abc", key=lambda s: {"a": 15, "b": 31, "c": 89}[s] / (2 * wanted[s] + 1))] += 1
    assert found == dict(wanted)


def test_packing_loses_nothing(docs, empty):
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    token = {rank: data for data, rank in ranks.items()}
    parts = collections.defaultdict(list)
    packed = packing.packed(docs.filter("doc_id > 9"), ranks, row_tokens=256).collect()
    for row in packed:
        ids, positions = (np.frombuffer(x, np.uint16) for x in (row.ids, row.positions))
        assert len(ids) == len(positions) == 256
        for doc_id, part, start, end in zip(row.doc_ids, row.parts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            parts[doc_id].append((part, ids[start:end].tolist()))
    for row in docs.filter("doc_id > 9").collect():
        ids = [i for _, piece in sorted(parts[row.doc_id]) for i in piece]
        assert b"".join(token[i] for i in ids[:-1]).decode() == row.text
    assert packing.packed(empty, ranks).count() == 0


def test_long_white_space_keeps_its_ids(spark):
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = packing.tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(8)
    for _ in range(300):
        text = "".join(r.choice(["a", "é", "x1", "!", " ", "   ", "\n", "\n\n\n", "\t ", "\u3000 ", "\x1c"]) * r.randrange(4) for _ in range(12))
        assert packing.encoded(encoding, text, long_run=3) == encoding.encode_ordinary(text)
    texts = [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b"]
    rows = packing.packed(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), ranks).collect()
    token = {rank: data for data, rank in ranks.items()}
    parts = {}
    for row in rows:
        ids = np.frombuffer(row.ids, np.uint16)
        parts |= {(d, p): ids[s:e].tolist() for d, p, s, e in zip(row.doc_ids, row.parts, row.cu_seqlens, row.cu_seqlens[1:])}
    for doc_id, text in enumerate(texts):
        ids = [i for key in sorted(parts) if key[0] == doc_id for i in parts[key]]
        assert b"".join(token[i] for i in ids[:-1]).decode() == text


def test_large_vocabularies_take_wider_ids(spark):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 70_000}
    row = packing.packed(spark.createDataFrame([(1, "abc")], "doc_id bigint, text string"), ranks, row_tokens=4).first()
    assert np.frombuffer(row.ids, packing.id_type(ranks)).tolist() == [70_000, 99, 70_001, 70_001]


def test_best_fit_takes_the_fullest_row():
    assert packing.best_fit([5, 7, 3, 2, 10], 10) == [[4], [1, 2], [0, 3]]


def test_archives_round_trip(spark, tmp_path):
    shared = "<p>WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" + "é" * 90
    pages = [(5, "http://a.example/x?q=1#top", shared), (2, "http://b.example", shared), (2, "http://b.example", shared), (7, None, "short"), (8, "http://c.example/\r\nX: 1", "short")]
    pages += [(9, "u", None), (None, "v", shared)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    records = warc.read_records(spark, str(tmp_path / "w"))
    found = warc.captures(records).collect()
    size = len(shared.encode())
    wanted = [(5, size, "revisit", 2), (2, size, "response", None), (2, size, "revisit", 2), (7, 5, "response", None), (8, 5, "response", None)]
    wanted += [(9, 0, "response", None), (None, size, "revisit", 2)]
    same([(r.metadata.page_id, r.response.payload_bytes, r.response.type, r.original) for r in found], wanted)
    assert {r.response.payload.decode() for r in found if r.response.payload is not None} == {shared, "short", ""}
    assert all(r.request.concurrent_to == r.response.record_id for r in found)
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"))


def test_archives_of_a_shuffled_table_keep_every_payload(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", f"<p>{i % 40}</p>" * 40) for i in range(400)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(7).repartition(5)
    warc.write_archives(table, str(tmp_path / "w"))
    found = {r.metadata.page_id: r for r in warc.captures(warc.read_records(spark, str(tmp_path / "w"))).collect()}
    payload = {i: r.response.payload for i, r in found.items()}
    for i, _, html in pages:
        assert found[i].original == (i % 40 if i >= 40 else None)
        assert payload[i if i < 40 else found[i].original].decode() == html


def test_shards_share_slots_evenly_and_move_little(docs, empty):
    names = [f"s{i}" for i in range(10)]
    table = shards.filled_table(names, 1009)
    counts = collections.Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    fewer = shards.filled_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer)) < 0.3 * 1009
    placed = shards.sharded(docs, "doc_id", names)
    same(placed.select(docs.columns).collect(), [tuple(r) for r in docs.collect()])
    assert placed.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).filter("n > 1").count() == 0
    with pytest.raises(ValueError):
        shards.filled_table(["a", "a"])


def test_labelled_texts_are_bounded(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert features.labelled_texts(docs, labels, "quality", max_rows=3).count() <= 6
