"""Phrases against a plain count of every run of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import phrases
from paddock.llm.phrases import collocations

COLUMNS = "doc_id long, text string, lang string, n string, words string"


def plain_phrases(rows, min_count, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            for size in range(1, 5):
                counts["und" if lang is None else lang].update(words[i:i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = defaultdict(int)
        for p, a in known.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        best = []
        for p, a in known.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min(
                    (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def made_up_rows():
    # Made-up texts; one passage stands in many of them.
    rng = random.Random(5)
    words = ["a", "B", "b", "é", "ß.", "c,", "the", "The", "of", "x\ty", "q!", "long" * 50, "\n", "\x0b", "漢"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["All rights of the house are kept here. " + rng.choice(words)] * 40
    rows = [(i, t, rng.choice(["en", "en", "de", None, "und"]), "x", "y") for i, t in enumerate(texts)]
    return rows + [(900, None, "en", None, None), (901, "", None, None, None), (902, " .,. ", "fr", None, None),
                   (903, "of the " * 3000, "en", None, None)] + rows[:7]


@pytest.mark.parametrize("min_count,top", [(3, 2000), (30, 2000), (5, 9)])
def test_phrases_equal_a_plain_count(spark, min_count, top):
    rows = made_up_rows()
    got = collocations(spark.createDataFrame(rows, COLUMNS).repartition(5), min_count, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, min_count, top)


def test_a_shuffled_join_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BROADCAST_IDS", 5)
    rows = made_up_rows()
    got = collocations(spark.createDataFrame(rows, COLUMNS), 3)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, 3, 2000)


def test_texts_without_frequent_phrases_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two three", "en", "", ""), (2, None, None, "", "")], COLUMNS)
    assert collocations(docs).count() == collocations(docs.limit(0)).count() == 0


def test_windows_of_many_tasks_become_one_row_each():
    words = np.random.default_rng(3).integers(1, 4, (900, phrases.MAX_WORDS)).astype(np.uint64)
    cells = np.ones(len(words), phrases.WINDOW_CELL)
    cells["words"] = words
    packed = pa.Table.from_batches([phrases._packed_windows(*phrases._added_up([part])) for part in np.split(cells, 9)])
    assert packed.num_rows < len(words)
    batches = packed.sort_by("range").combine_chunks().to_batches(max_chunksize=7)
    rows = [tuple(row.values()) for got in phrases._sum_windows(iter(batches)) for row in got.to_pylist()]
    assert sorted(rows) == sorted((*w, n) for w, n in Counter(map(tuple, words.tolist())).items())


def test_counts_given_out_early_add_up(monkeypatch):
    monkeypatch.setattr(phrases, "GATHERED_ROWS", 4)
    texts = ["a b c a", "d e f g h", "a a", "b i j k l m", "a"]
    batches = [pa.RecordBatch.from_pydict({"text": [t], "lang": ["en"]}) for t in texts]
    rows = [row for got in phrases._count_words(iter(batches)) for row in got.to_pylist()]
    found = Counter()
    for row in rows:
        found[row["text"]] += row["n"]
    assert found == Counter(" ".join(texts).split()) and len(rows) > len(found)
