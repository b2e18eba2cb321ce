"""Document operators against brute-force versions, on small invented texts with odd rows."""

import random
import re
from collections import Counter

import pytest

from paddock.llm.decontamination import find_benchmark_items
from paddock.llm.mixing import mix_sources
from paddock.llm.near_dup import near_duplicates
from paddock.llm.personal_data import KINDS, find_personal_data, redact, spans_text
from paddock.llm.quality import repetition_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, component string, band long, n long, rank double"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def invented_texts() -> dict[int, str | None]:
    """Random words, copies with edits, repeated lines, and null, empty, blank and very long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE", 5: "x " * 30_000, 6: "line a b\n" * 40}
    for i in range(10, 60):
        texts[i] = " ".join(rng.choices(vocabulary, k=rng.randint(1, 90)))
    for i in range(60, 160):
        words = texts[10 + rng.randrange(6)].split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts[i] = rng.choice([" ", "\n"]).join(words)
    return texts


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside, and one row twice."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 5}", "x", "y", 1, None, 0.5) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[12]], SCHEMA)


def shingle_set(text, size):
    words = WORD.findall(lower(text))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, texts, size):
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    leader = {i: i for i in texts}
    for _ in range(len(texts)):
        before = dict(leader)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    leader[a] = leader[b] = min(leader[a], leader[b])
        if before == leader:
            break
    got = near_duplicates(docs, size).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), leader[i], leader[i] == i) for i in texts}
    assert len(set(leader.values())) < len(leader) - 20


def repeated_words(text, size):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    inside = {i + j for i in range(len(words) - size + 1) if runs[tuple(words[i:i + size])] > 1 for j in range(size)}
    return words, inside


def test_quality_measures_equal_a_count_by_hand(docs, texts):
    for r in repetition_quality(docs).distinct().collect():
        text = texts[r.doc_id] or ""
        words, inside = repeated_words(text, 8)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.base_failed) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)), failed)
        words, inside = repeated_words(text, 5)
        share = sum(len(words[i]) for i in inside) / max(sum(map(len, words)), 1)
        assert r.ngram_shares[0] == pytest.approx(share)
        assert not (r.kept and failed)


def test_benchmark_items_are_found_whole_or_nearly_so(spark, docs, texts):
    item = " ".join(f"w{i}" for i in range(40))
    edited = item.upper().replace("W1 ", "other ")  # two of 36 shingles differ
    planted = [(900, f"before, {item}! after it"), (901, edited), (902, "two words " * 20 + item[:60]), (903, item + " " + item)]
    rows = [(i, t, None, None, None, None, None, None) for i, t in planted]
    benchmark = spark.createDataFrame(
        [(1, item, "x"), (1, item, "x"), (2, "too short", "x"), (3, None, "x"), (4, "", "x")], "item_id long, text string, words string")
    found = find_benchmark_items(docs.unionAll(spark.createDataFrame(rows, SCHEMA)), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(900, 1, 1), (901, 1, 0), (903, 1, 0)}
    assert find_benchmark_items(docs, benchmark).count() == 0


def test_benchmark_search_equals_all_windows(spark):
    """Every window is compared with every item, also where halves are swapped, ends edited or words missing."""
    rng = random.Random(11)
    items = {i: [f"w{i}x{rng.randrange(60)}" for _ in range(n)] for i, n in enumerate((14, 15, 23, 40, 80))}
    items[9] = items[3][:36] + ["other"] * 4
    docs = {}
    for i in range(120):
        words = list(items[rng.choice(list(items))])
        half = rng.choice([0, 0, len(words) // 2])
        words = words[half:] + words[:half]
        for _ in range(rng.choice([0, 1, 2, 4])):
            words[rng.choice([0, 1, -1, -2, rng.randrange(len(words))])] = "edited"
        words = words[rng.choice([0, 0, 3]):]
        around = [f"a{rng.randrange(99)}" for _ in range(rng.choice([0, 3, 30]))]
        docs[i] = around + words + around[::-1] + (words if i % 10 == 0 else [])
    shingles = lambda words: Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    wanted = {}
    for i, doc in docs.items():
        for j, item in items.items():
            there, best = shingles(item), 0
            for at in range(max(len(doc) - len(item), 0) + 1):
                here = shingles(doc[at:at + len(item)])
                best = max(best, (here & there).total() / max((here | there).total(), 1))
            if best >= 0.8:
                wanted[i, j] = pytest.approx(best)
    found = find_benchmark_items(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == wanted
    assert len(wanted) > 40


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def spans_by_hand(text):
    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) < 256 for x in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in rules for m in re.finditer(p, text or "") if ok(m[0]))


def test_personal_data_spans_equal_plain_patterns(spark):
    # Addresses and numbers made up for the test.
    parts = ["a@b.co", "_x@d.org", "%", "+1 (555) 222-3333", "4111 1111 1111 1111", "4111-1111-1111-1111-", "1.2.3.4",
             "256.1.1.1", ".5.6.7.8", "é🙂", "@", "a", "12", "--", " ", "+", "+4+49 30 1234567", "5500005555555559", "\n"]
    rng = random.Random(2)
    texts = {i: "".join(rng.choices(parts, k=rng.randint(0, 12))) for i in range(600)}
    texts |= {1000: None, 1001: "a" * 100_000, 1002: "1" * 50_000, 1003: "a@b.cd " * 500}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = find_personal_data(docs).select("doc_id", spans_text(tuple(k.name for k in KINDS)).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {i: spans_by_hand(t) for i, t in texts.items()}


def test_terms_that_give_a_person_away_are_removed_with_the_address(spark):
    # A made-up person; the name only ever stands beside the address.
    people = [(i, f"note {'abcdefgh'[i]} from Zebulon jz@mail.example about the {'hgfedcba'[i]} plan", "k") for i in range(8)]
    others = [(100 + i, f"a plain note about the plan from someone number {i}", None) for i in range(200)]
    docs = spark.createDataFrame(people + others + [(999, None, None)], "doc_id long, text string, _key2 string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[0] == "note a from  <EMAIL> about the h plan"
    assert all(clean[i] == t for i, t, _ in others) and clean[999] is None and len(clean) == 209


def test_disclosing_terms_go_from_the_whole_document(spark):
    # Made-up people: one known from several notes, one from a single note.
    far = " and the plan went on from there" * 3
    known = [(i, f"Zebulon wrote note {'abcdefgh'[i]} today{far}, ask jz@mail.example about it{far} said Zebulon") for i in range(8)]
    single = [(50, f"Ask Quillon at q7@mail.example about it{far} said Quillon{far} rarely")]
    others = [(100 + i, f"Ask someone at the plan about it, today wrote note {i} and said{far}") for i in range(200)]
    docs = spark.createDataFrame(known + single + others, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[0] == f" wrote note a today{far}, ask <EMAIL> about it{far} said "
    assert clean[50] == f"Ask  at <EMAIL> about it{far} said {far} rarely"
    assert all(clean[i] == t for i, t in others)


def test_names_go_with_an_address_however_often_it_stands(spark):
    # Made-up people: addresses that repeat in one note, stand in two notes, or in copies of one note.
    notes = {1: "Ask Quillon at q@mail.example today. Yes, q@mail.example is where Quillon reads. Or try q@mail.example by noon",
             2: "Ask Zebulon at z@mail.example today", 3: "Or try Zebulon z@mail.example by noon",
             4: "Ask Yorick y@mail.example today", 5: "Ask Yorick y@mail.example today", 6: "Ask Yorick y@mail.example today"}
    others = [(100 + i, f"Ask at noon today. Yes, {i} is where someone reads. Or try by noon") for i in range(200)]
    docs = spark.createDataFrame([*notes.items(), (None, notes[2]), *others], "doc_id long, text string")
    clean = [r.text for r in redact(docs).collect()]
    assert len(clean) == 207 and sum("<EMAIL>" in t for t in clean) == 7
    assert not any(name in t for t in clean for name in ("Quillon", "Zebulon", "Yorick", "mail.example"))


def test_mix_reaches_targets_without_exceeding_copies(spark, docs):
    rng = random.Random(1)
    rows = [(1000 + i, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "c", None]), None, None, None, None, None)
            for i in range(900)]
    both = docs.unionAll(spark.createDataFrame(rows, SCHEMA))
    mixed = mix_sources(both).select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert len(mixed) == both.count()
    assert sorted(mixed, key=str) == sorted(mix_sources(both).select(*mixed[0].asDict()).collect(), key=str)
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in target:
        assert target[source] <= 2 * size[source] + 1e-6
    for source in ("a", "b", "c"):
        assert taken[source] == pytest.approx(target[source], abs=60)


def test_empty_tables_give_empty_results(spark, docs):
    nothing = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(nothing), repetition_quality(nothing), find_benchmark_items(nothing, items),
                   find_benchmark_items(docs, items), find_personal_data(nothing), redact(nothing), mix_sources(nothing)):
        assert result.count() == 0
