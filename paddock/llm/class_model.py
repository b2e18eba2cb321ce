"""Score texts with a class-based bigram model, learned from the corpus.

Each word seen at least twice belongs to the class that makes the corpus's
class sequence most likely. Exchange clustering forms the classes from the
CLUSTERED most frequent words, on a table of that size; every other word then
joins the class whose words follow the same classes as it does. Words seen once
stand for those never seen. A word's probability is that of its class after the
previous class, times that of the word within its class, both smoothed.

Word counts cover every training text. The counts and classes of the FREQUENT
most frequent words go to every task, which scores them in place; only rarer
words are joined with the full vocabulary, and these have no hot keys. Before
another word, the rarer ones count as one class. Words are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.support import stored
from paddock.llm.words import hash_words, text_chunks

CLUSTERED = 1024
CLASSES = 40
EXCHANGE_ROUNDS = 6
FREQUENT = 1 << 18
# Frequency ranks at which the classes of words outside the clusters begin.
BAND_RANKS = (CLUSTERED, 1 << 13, 1 << 15)
# Symbols of the bigram table: clustered words, bands, rare or unseen words, end of text.
RARE = CLUSTERED + len(BAND_RANKS)
END = RARE + 1
SYMBOLS = END + 1
# Classes of the model: the clusters, words seen once or never, end of text.
UNSEEN = CLASSES
ENDING = UNSEEN + 1
KINDS = ENDING + 1
# In place of a class: frequent words that have none yet, and words outside the frequent ones.
LATER, OUTSIDE = -1, -2
PRIOR = 0.5  # added to each word's count
CLASS_PRIOR = 20.0  # weight of a class's overall share after any class
COUNT_ROWS = 4_000_000
_SLOT_BITS = 22


class FrequentWords:
    """Finds words by hash: ``rank_of`` gives frequency ranks, or -1 for others."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes).astype(np.int32)
        self.keys = np.append(hashes[self.order], np.uint64(0))
        slots = np.arange(1 << _SLOT_BITS, dtype=np.uint64) << np.uint64(64 - _SLOT_BITS)
        self.slot = np.searchsorted(self.keys[:-1], slots).astype(np.int32)
        self.deepest = int(np.bincount((hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)).max()) if len(hashes) else 0

    def rank_of(self, hashes: np.ndarray) -> np.ndarray:
        ranks = np.full(len(hashes), -1, np.int32)
        at = self.slot[(hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
        for _ in range(self.deepest):
            found = self.keys[at] == hashes
            found &= at < len(self.order)
            ranks[found] = self.order[at[found]]
            at = np.minimum(at + 1, len(self.order))
        return ranks


def _symbols(ranks: np.ndarray) -> np.ndarray:
    band = CLUSTERED - 1 + np.searchsorted(BAND_RANKS, ranks, "right")
    return np.where(ranks < 0, RARE, np.where(ranks < CLUSTERED, ranks, band))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words seen so far, given out whenever many have gathered."""
    waiting, size = [], 0

    def counted() -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    for batch in batches:
        for _, _, data, starts in text_chunks(batch["text"]):
            waiting.append(hash_words(data, starts, lower=True).hashes)
            size += len(waiting[-1])
            if size > COUNT_ROWS:
                yield counted()
                waiting, size = [], 0
    if size:
        yield counted()


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """Values of all texts in a row, with ``end`` after each text's last."""
    return np.insert(values, first[1:], end)


def _count_pairs(words: FrequentWords):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        for batch in batches:
            for _, _, data, starts in text_chunks(batch["text"]):
                found = hash_words(data, starts, lower=True)
                symbols = _with_ends(_symbols(words.rank_of(found.hashes)), found.first[:len(starts)], END)
                before = np.concatenate([[END], symbols[:-1]])
                pairs += np.bincount(before * SYMBOLS + symbols, minlength=len(pairs))
        cells = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(pairs[cells])], names=["cell", "n"])
    return run


def _entropy_terms(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, movable: int, classes: int, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """Class of each symbol, by moving one word at a time to the class that makes the pairs most likely.

    ``pairs[i, j]`` counts symbol j after i. The first ``movable`` symbols share
    ``classes`` classes; each symbol after them keeps a class of its own.
    """
    n = len(pairs)
    pairs = pairs.astype(np.float64)
    of = np.concatenate([np.arange(movable) % classes, classes + np.arange(n - movable)])
    total = classes + n - movable
    member = np.zeros((n, total))
    member[np.arange(n), of] = 1
    after, before = pairs @ member, pairs.T @ member  # counts of a word with the classes next to it
    table = member.T @ after
    for _ in range(rounds):
        moved = 0
        for w in range(movable):
            own, self_pairs = of[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[own] -= self_pairs
            into[own] -= self_pairs
            if not out.any() and not into.any() and not self_pairs:
                continue
            table[own] -= out
            table[:, own] -= into
            table[own, own] -= self_pairs
            rows, columns = table[:classes], table[:, :classes].T
            gain = (_entropy_terms(rows + out) - _entropy_terms(rows)).sum(1)
            gain += (_entropy_terms(columns + into) - _entropy_terms(columns)).sum(1)
            k = np.arange(classes)
            corner = table[k, k]
            gain += (_entropy_terms(corner + out[k] + into[k] + self_pairs) + _entropy_terms(corner)
                     - _entropy_terms(corner + out[k]) - _entropy_terms(corner + into[k]))
            left, right = table.sum(1)[:classes], table.sum(0)[:classes]
            gain -= _entropy_terms(left + out.sum() + self_pairs) - _entropy_terms(left)
            gain -= _entropy_terms(right + into.sum() + self_pairs) - _entropy_terms(right)
            best = int(gain.argmax())
            if gain[best] <= gain[own] + 1e-6:
                best = own
            table[best] += out
            table[:, best] += into
            table[best, best] += self_pairs
            if best != own:
                of[w] = best
                after[:, own] -= pairs[:, w]
                after[:, best] += pairs[:, w]
                before[:, own] -= pairs[w]
                before[:, best] += pairs[w]
                moved += 1
        if not moved:
            break
    return of


def _steps(words: FrequentWords, classes: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """The frequency ranks of the words, and for each word and end of text the class before it and its own."""
    ranks = words.rank_of(hashes)
    own = _with_ends(np.append(classes, OUTSIDE)[ranks], first, ENDING)
    return ranks, np.append(ENDING, np.where(own < 0, UNSEEN, own)[:-1]), own


def _count_steps(words: FrequentWords, classes: np.ndarray, wanted: int):
    """How often each class follows another, and each ``wanted`` word by itself, with class -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(KINDS * KINDS, np.int64)
        rows = lambda *columns: pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(c, t)) for c, t in zip(columns, (np.int64, np.int32, np.int32, np.int64), strict=True)],
            names=["word", "before", "class", "n"])
        for batch in batches:
            for _, _, data, starts in text_chunks(batch["text"]):
                found = hash_words(data, starts, lower=True)
                at = found.first[:len(starts)]
                _, before, own = _steps(words, classes, found.hashes, at)
                known, other = own >= 0, own == wanted
                table += np.bincount(before[known] * KINDS + own[known], minlength=len(table))
                size = int(other.sum())
                yield rows(_with_ends(found.hashes, at, 0)[other].view(np.int64), before[other], np.full(size, -1), np.ones(size))
        cells = np.flatnonzero(table)
        yield rows(np.zeros(len(cells)), cells // KINDS, cells % KINDS, table[cells])
    return run


def _choose_classes(table: np.ndarray):
    """Each word's most likely class by the classes before it, from how often the classes follow each other."""
    weights = np.log((table[:, :CLASSES] + PRIOR) / (table[:, :CLASSES].sum(0) + PRIOR * KINDS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, size = batch["near"].flatten(), batch.num_rows
            row = np.repeat(np.arange(size), np.diff(batch["near"].offsets.to_numpy()))
            before, n = near.field("before").to_numpy(), near.field("n").to_numpy()
            follows = np.bincount(row * KINDS + before, n, size * KINDS).reshape(size, KINDS)
            total = follows.sum(1).astype(np.int64)
            chosen = np.where(total > 1, (follows @ weights).argmax(1), UNSEEN)
            yield pa.RecordBatch.from_arrays(
                [batch["word"], pa.array(total), pa.array(chosen.astype(np.int32)), batch["near"]],
                names=["word", "n", "class", "near"])
    return run


def _classified(training: DataFrame, words: FrequentWords, classes: np.ndarray, wanted: int) -> tuple[np.ndarray, DataFrame]:
    """How often known classes follow each other, and ``word, n, class, near`` of all ``wanted`` words."""
    steps = stored(training.select("text").mapInArrow(
        _count_steps(words, classes, wanted), "word long, before int, class int, n long")
        .groupBy("word", "before", "class").agg(F.sum("n").alias("n")))
    table = np.zeros((KINDS, KINDS))
    known = steps.where("class >= 0").toArrow()
    table[known["before"].to_numpy(), known["class"].to_numpy()] = known["n"].to_numpy()
    others = steps.where("class < 0").groupBy("word").agg(F.collect_list(F.struct("before", "n")).alias("near"))
    return table, stored(others.mapInArrow(
        _choose_classes(table), "word long, n long, class int, near array<struct<before:int,n:long>>"))


@dataclass
class ClassModel:
    """Log10 probabilities that score a text."""

    words: FrequentWords
    classes: np.ndarray  # of each frequent word
    transition: np.ndarray  # [class before, class]
    emission: np.ndarray  # of each frequent word in its class
    base: np.ndarray  # of each frequent word on its own
    in_class: np.ndarray  # smoothed count of each class's words
    tokens: int
    distinct: int
    end_base: float


def _most_frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of at most FREQUENT words, most frequent first.

    Words seen once stay among the rare ones, so that the model learns where
    unseen words are likely. A histogram of the counts gives the lowest count that still fits, so that
    the table needn't be sorted.
    """
    step = F.floor(F.log2("n") * 16)
    taken, lowest, counts = 0, None, counts.where("n > 1")
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        taken += row["count"]
        if taken > FREQUENT:
            break
        lowest = row["step"]
    top = counts.where(step >= F.lit(lowest)).toArrow()
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    order = np.lexsort((words, -n))
    return words[order].view(np.uint64), n[order]


def fit_class_model(training: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn from all of ``training``'s texts; returns the model and ``word, n, class`` of words outside the frequent ones."""
    counts = stored(training.select("text").mapInArrow(_count_words, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")))
    texts = training.count()
    words, distinct = (counts.agg(F.sum("n"), F.count("*")).first())
    words, distinct = words or 0, distinct + (texts > 0)
    hashes, n = _most_frequent(counts)
    frequent = FrequentWords(hashes)

    pairs = np.zeros(SYMBOLS * SYMBOLS, np.int64)
    found = (training.select("text").mapInArrow(_count_pairs(frequent), "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    pairs[found["cell"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(SYMBOLS, SYMBOLS)
    classes = np.full(len(n), LATER)
    classes[:CLUSTERED] = exchange_classes(pairs, CLUSTERED, CLASSES)[:min(CLUSTERED, len(n))]
    found = _classified(training, frequent, classes, LATER)[1].select("word", "class").toArrow()
    classes[frequent.rank_of(found["word"].to_numpy().view(np.uint64))] = found["class"].to_numpy()
    table, others = _classified(training, frequent, classes, OUTSIDE)

    in_class = np.bincount(classes, n + PRIOR, KINDS)
    in_class[UNSEEN] += PRIOR
    for row in others.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        in_class[row["class"]] += row["n"] + PRIOR * row["words"]
    near = others.select("class", F.explode("near").alias("near")).groupBy("near.before", "class").agg(F.sum("near.n").alias("n"))
    for row in near.collect():
        table[row["before"], row["class"]] += row["n"]
    share = (table.sum(0) + PRIOR) / (table.sum() + PRIOR * KINDS)
    transition = np.log10((table + CLASS_PRIOR * share) / (table.sum(1, keepdims=True) + CLASS_PRIOR))
    tokens = words + texts
    base_total = tokens + PRIOR * (distinct + 1)
    return ClassModel(
        frequent, classes, transition, np.log10((n + PRIOR) / in_class[classes]), np.log10((n + PRIOR) / base_total),
        in_class, tokens, distinct, float(np.log10((texts + PRIOR) / base_total))), others.drop("near")


def _score_batches(model: ClassModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, known, base, score = (np.zeros(batch.num_rows) for _ in range(4))
            rare, rare_before = [], []
            for first, last, data, starts in text_chunks(batch["text"]):
                found = hash_words(data, starts, lower=True)
                at = found.first[:last - first + 1]
                ranks, before, own = _steps(model.words, model.classes, found.hashes, at)
                text = np.repeat(np.arange(first, last), np.diff(at))
                inside = ranks >= 0
                total = lambda of, weights: np.bincount(of, weights, batch.num_rows)
                known += total(text[inside], None)
                base += total(text[inside], model.base[ranks[inside]])
                score += total(text[inside], model.emission[ranks[inside]])
                classed = own >= 0
                score += total(np.repeat(np.arange(first, last), np.diff(at) + 1)[classed], model.transition[before[classed], own[classed]])
                n_tokens[first:last] = np.diff(at) + 1
                ends = np.cumsum(np.bincount(text[~inside] - first, minlength=last - first))[:-1]
                rare += np.split(found.hashes.view(np.int64)[~inside], ends)
                rare_before += np.split(before[~classed].astype(np.int32), ends)
            ended = model.end_base if model.tokens else np.log10(PRIOR / (PRIOR * (model.distinct + 1)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(n_tokens.astype(np.int64)),
                 pa.array(known.astype(np.int64) + (model.tokens > 0)), pa.array(base + ended), pa.array(score),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(rare_before, pa.list_(pa.int32()))],
                names=["doc_id", "text_key", "n_tokens", "n_known", "base_score", "score", "rare", "before"])
    return run


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text with a class model of the texts that meet ``training``.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one end
    of text), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the class model); ``perplexity`` is the model's per token.
    Letters A-Z count as lower case. A null text is empty: an end alone.
    Unseen words count as one more word of those seen once. Other columns are ignored.
    """
    model, others = fit_class_model(docs.where(training))
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    local = stored(keyed.mapInArrow(_score_batches(model), (
        "doc_id long, text_key long, n_tokens long, n_known long, base_score double, score double, "
        "rare array<long>, before array<int>")))
    rare = local.where(F.size("rare") > 0).dropDuplicates(["doc_id", "text_key"]).select(
        "doc_id", "text_key", F.explode(F.arrays_zip("rare", "before")).alias("rare")).select(
        "doc_id", "text_key", F.col("rare.rare").alias("word"), "rare.before")
    # What a word of a class adds after another class, beside its own count.
    after = docs.sparkSession.createDataFrame(
        [(b, k, float(model.transition[b, k] - np.log10(model.in_class[k]))) for b in range(KINDS) for k in range(ENDING)
         if model.in_class[k]], "before int, class int, weight double")
    n = F.coalesce("n", F.lit(0)) + PRIOR
    base_total = model.tokens + PRIOR * (model.distinct + 1)
    sums = (rare.join(others, "word", "left").withColumn("class", F.coalesce("class", F.lit(UNSEEN)))
            .join(F.broadcast(after), ["before", "class"]).groupBy("doc_id", "text_key").agg(
                F.count("n").alias("more_known"), F.sum(F.log10(n / base_total)).alias("more_base"),
                F.sum(F.log10(n) + F.col("weight")).alias("more_score")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return (local.drop("rare", "before").join(sums, ["doc_id", "text_key"], "left")
            .select("doc_id", "n_tokens", plus("n_known", "more_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
                    plus("base_score", "more_base"), plus("score", "more_score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
