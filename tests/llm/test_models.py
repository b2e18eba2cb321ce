"""Token counts against the tokenizer library, and the two learned models on held-out texts."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import class_model
from paddock.llm.class_model import exchange_classes, score_texts
from paddock.llm.language_id import ByteNetwork, identify_languages
from paddock.llm.token_counts import token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_token_counts_equal_the_library(spark):
    rng = random.Random(3)
    parts = "aAb  \n\t\r'st0９١é漢字🙂　\x85\x1c\xa0​.,!|<llre"
    texts = [None, "", "a", "   ", "ab" * 5000, "a" * 999, "<|endoftext|>x <|endoftext|>", " " * 500 + "b"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(500)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 1024)
    assert token_counts(docs.limit(0)).count() == 0


def test_network_gradients_equal_differences():
    network, rng = ByteNetwork(["a", "b", "c"], 1), np.random.default_rng(0)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    codes, language = rng.integers(0, 256, (6, 5)), rng.integers(0, 3, 5)
    _, gradients = network.gradients(codes, language)
    for name, gradient in gradients.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        loss = []
        for step in (1e-3, -2e-3):
            network.weights[name][at] += step
            loss.append(network.gradients(codes, language)[0])
        network.weights[name][at] += 1e-3
        assert (loss[0] - loss[1]) / 2e-3 == pytest.approx(gradient[at], rel=0.02)


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    odd = [(-1, None, None), (-2, "", "en"), (-3, "12 !?", None), (-4, "the " * 20_000, None)]
    training = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    docs = docs.unionAll(spark.createDataFrame(odd, docs.schema))
    got = {r.doc_id: r for r in identify_languages(docs, training).collect()}
    held_out = docs.where(~training & F.col("lang").isNotNull() & (F.col("doc_id") >= 0)).collect()
    assert np.mean([got[r.doc_id].lang_pred == r.lang for r in held_out]) > 0.97
    assert [got[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3 and got[-4].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())
    unlabelled = identify_languages(docs.withColumn("lang", F.lit(None).cast("string")), training)
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_exchange_finds_words_that_share_neighbours():
    rng = np.random.default_rng(0)
    pairs = np.zeros((12, 12), int)
    for i in range(12):
        for j in range(12):
            pairs[i, j] = 50 + rng.integers(9) if (i % 3 + 1) % 3 == j % 3 else rng.integers(3)
    found = exchange_classes(pairs, 12, 3)
    assert len({(i % 3, int(c)) for i, c in enumerate(found)}) == 3


@pytest.mark.parametrize("frequent", [1 << 18, 1500])
def test_words_outside_the_clusters_have_classes(spark, monkeypatch, frequent):
    # Made-up texts in which words of two kinds take turns; the last ones of each kind are the rarest.
    monkeypatch.setattr(class_model, "FREQUENT", frequent)
    rng = random.Random(1)
    word = lambda kind: f"{kind}{min(rng.randrange(1000), rng.randrange(1000))}"
    rows = [(i, " ".join(word("ab"[k % 2]) for k in range(i, i + 200))) for i in range(300)]
    rows += [(1000 + k, f"a{k % 9} b{900 + k}") for k in range(80)] + [(2000 + k, f"b{k % 9} b{900 + k}") for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert np.mean([got[1000 + k] - got[2000 + k] for k in range(80)]) > 1


def test_class_model_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text")
    docs = docs.where("doc_id < 3000").unionAll(spark.createDataFrame(
        [(-1, None), (-2, ""), (-3, " A neverseenword "), (-3, " A neverseenword ")], docs.schema))
    training = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    words = {r.doc_id: [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")), None] for r in docs.collect()}
    counts = Counter()
    for r in docs.collect():
        if zlib.crc32(str(r.doc_id).encode()) % 5 != 1:
            counts.update(words[r.doc_id])
    total, distinct = counts.total(), len(counts)
    got = score_texts(docs, training).collect()
    assert len(got) == docs.count()
    for r in got:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(counts[w] > 0 for w in words[r.doc_id]), total)
    held_out = [r for r in got if zlib.crc32(str(r.doc_id).encode()) % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(docs.limit(0), training).count() == 0
    assert all(math.isfinite(r.score) for r in score_texts(docs.where("doc_id < 20"), F.lit(False)).collect())
