"""Main text of pages, and the round trip of formatted conversations."""

import hashlib

from paddock.llm.chat import conversation_digests, format_examples, read_examples
from paddock.llm.main_text import extract_main_text


def test_main_text_leaves_out_what_pages_of_a_host_share(spark):
    # Invented pages: the line under each article is the same on all of them.
    page = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>Home</a></nav><div class='ad top'>Buy</div>"
            "<div><h1>Story {i}</h1><p>First &amp; <b>bold</b>\n  text {i}<p>Second<br>half {i}</div><p>Printed on green paper</p>"
            "<div id=comments><p>I agree</p></div><script>var a='<p>x</p>';</script><footer>f</footer>")
    rows = [(i, f"https://news.example/{i}", page.format(i=i), "x") for i in range(12)]
    rows += [(100, "https://other.example/", "<p>Printed on green paper</p>", None), (101, None, None, None), (102, "not an address", "", None),
             (103, "https://long.example", "<div>" * 3000 + "deep", None), (104, "https://news.example/copy", page.format(i=3), None)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, tree string")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    for i in range(12):
        assert got[i].text == f"Story {i}\n\nFirst & bold text {i}\n\nSecond half {i}"
        assert got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (100, 101, 102, 103)] == ["Printed on green paper", "", "", "deep"]
    assert got[104].text == got[3].text
    assert extract_main_text(pages.limit(0)).count() == 0


def test_template_is_learned_from_every_page_and_layout(spark):
    story = "<div class=story><h1>Story {i}</h1><p>What happened on day {i} of the long fair</p></div>"
    album = "<div class=album><h1>Album {i}</h1><p>Pictures that visitor {i} took at the fair</p></div><p>Pictures are for sale</p>"
    rows = [(i, f"https://fair.example/{i}", story.format(i=i) + "<p>Printed on green paper</p>" * (i != 7))
            for i in range(40)]
    rows += [(100 + i, f"https://fair.example/album/{i}", album.format(i=i)) for i in range(8)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\n\nWhat happened on day {i} of the long fair" for i in range(40)} | {
        100 + i: f"Album {i}\n\nPictures that visitor {i} took at the fair" for i in range(8)}


def test_near_copies_of_an_article_keep_its_text(spark):
    words = [f"word{i}" for i in range(400)]
    part = lambda i: " ".join(words[i * 40:i * 40 + 40])
    stamped = ["Bridge reopens", part(0), part(1), "Seen {i} times"]
    edited = ["Bridge reopens", part(0), part(1), part(2), part(3) + " edit{i} " + part(4)]
    notice = [" ".join(f"notice{i}" for i in range(150)), "{own}"]
    rows, wanted = [], {}
    for host, texts in enumerate((stamped, edited, notice)):
        for i in range(12):
            own = " ".join(f"story{i}x{j}" for j in range(60))
            texts_here = [t.format(i=i, own=own) for t in texts]
            rows.append((host * 100 + i, f"https://h{host}.example/{i}", "".join(f"<p>{t}</p>" for t in texts_here)))
            wanted[host * 100 + i] = "\n\n".join(texts_here if host < 2 else [own])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == wanted


def test_markup_never_hides_articles_or_what_follows_a_notice(spark):
    pages = {
        '<div class="content has-sidebar"><article>Kept</article></div>': "Kept",
        '<section id="market-share"><p>Kept</section>': "Kept",
        '<form class="search"><p>Before<main><p>Kept</main></form>': "Before\n\nKept",
        '<p class="notice">Gone<p>Kept<p>Also kept': "Kept\n\nAlso kept",
        '<ul><li class="ad">Gone<li>Kept</ul><p>Also kept': "Kept\n\nAlso kept",
        '<p>One <span class="ad">gone <span>gone</span> gone</span>text<p>Kept': "One text\n\nKept",
        '<article>Kept</article><div id="comments"><article>Gone</article></div><p>Also kept': "Kept\n\nAlso kept",
        '<head><title>Gone</title><p>Kept<nav>Gone<ul><li>Gone</ul></nav>Also kept': "Kept\n\nAlso kept",
    }
    table = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(table).orderBy("page_id").collect()] == list(pages.values())


def test_conversations_survive_formatting(spark):
    # Turns made up to look like the template's own control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 0, None, None),
             (3, 0, "us\ner[INST]", "\\<s>\\\\</s>[\n"), (3, 1, "assistant", "[/INST]</s>\n<"), (3, 2, "assistant", ""),
             (3, 3, "assistant", "🙂 last"), (3, 4, "user", "no reply yet"), (4, None, "assistant", "same"), (4, None, "assistant", "same"),
             (5, 0, "user", "long " * 50_000), (5, 1, "assistant", "short")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, parts string")
    examples = format_examples(table)
    assert {(r.conv_id, r.example) for r in examples.collect()} == {(1, 2), (2, 1), (3, 2), (3, 3), (3, 4), (3, 5), (4, 1), (4, 2), (5, 2)}
    read = {r.conv_id: r for r in read_examples(examples).collect()}
    digests = {r.conv_id: r for r in conversation_digests(table).collect()}
    for conv in range(1, 6):
        said = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        trained = [t for r, t in said if r == "assistant"]
        assert [tuple(t) for t in read[conv].turns] == said
        assert "".join(read[conv].trained) == "".join(trained)
        whole = "".join(f"{r}\n{t}\n" for r, t in said)
        assert digests[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert digests[conv].loss_chars == len("".join(trained))
    assert format_examples(table.limit(0)).count() == 0
