"""Find personal data in texts, and the terms that give it away.

Addresses and numbers are found by patterns and checks on each kind. Terms are
judged by what they tell about a protected value: over the whole corpus, the
information that a term gives about a value is -log2 p(value) + log2 p(value |
term), estimated from the documents that hold them. A term that gives nearly
all of a value's information, and does so in several different sentences, is
marked wherever it stands in the value's documents and removed with it. All
rare words of a document would tell a value that hardly occurs elsewhere; for
such a value, only terms that stand beside it are judged.

Everything is column expressions: positions come from the lengths of the
pieces between matches, so no Python code sees a text. Only words of documents
with protected values are shuffled; terms are counted over every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.support import keep_ids, sent_if_small, stored

# Code points of context on either side of a protected value that count as beside it.
CONTEXT = 40
# A term is disclosing if it gives this share of the value's information, in so many different contexts.
# For values known from fewer different texts, the terms beside them need no more than they have.
DISCLOSED_SHARE = 0.95
MIN_CONTEXTS = 3
BROADCAST_ROWS = 1_000_000

_TERM = r"[\p{L}\p{N}]+"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a string that any match holds, and a check on matches.

    The patterns find the leftmost longest runs. A look-behind lets a search
    start only where a run starts, or where the last match ended, so that long
    runs without a match are read once.
    """

    name: str
    pattern: str
    hint: str

    def holds(self, value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        if self.name == "ip":
            return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
        if self.name == "card":
            return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
        if self.name == "phone":
            return F.length(digits).between(8, 15)
        return F.lit(True)


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9][.][0-9]"),
    Kind("card", r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+", "[0-9](?:[ -]?[0-9]){15}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
)
TERM = "term"


def match_spans(text: Column, pattern: str | Column) -> Column:
    """All matches in order as structs of start, end (code points, end exclusive) and value."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        found = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    return F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()),
                       F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda state: state["found"])


def base_spans(text: Column, kind: Kind) -> Column:
    found = F.when(text.rlike(kind.hint), F.filter(match_spans(text, kind.pattern), lambda s: kind.holds(s["value"])))
    return F.coalesce(found, F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _context_terms(found: DataFrame) -> DataFrame:
    """Each term near a protected value, with the side and the text where it stands."""
    values = F.concat(*[F.transform(k.name, lambda s: F.struct(
        F.concat(F.lit(k.name + ":"), F.lower(s["value"])).alias("value"), s["start"].alias("start"),
        s["end"].alias("end"))) for k in KINDS])
    around = found.select("text_key", "text", F.explode(values).alias("v")).select(
        "text_key", "v.value", F.explode(F.array(
            F.struct(F.greatest(F.col("v.start") - CONTEXT, F.lit(0)).alias("from"), F.col("v.start").alias("to"),
                     F.lit(True).alias("before")),
            F.struct(F.col("v.end").alias("from"), (F.col("v.end") + CONTEXT).alias("to"),
                     F.lit(False).alias("before")))).alias("side"), "text").select(
        "text_key", "value", "side.*",
        F.substring("text", F.col("side.from") + 1, F.col("side.to") - F.col("side.from")).alias("near"))
    terms = around.withColumn("context", F.xxhash64("near")).withColumn(
        "term", F.explode(match_spans(F.col("near"), _TERM)))
    # A term at the outer edge may be cut; it belongs to no context.
    cut = F.when(F.col("before"), (F.col("from") > 0) & (F.col("term.start") == 0)).otherwise(
        (F.length("near") == CONTEXT) & (F.col("term.end") == CONTEXT))
    return terms.where(~cut).select("text_key", "value", "context", F.lower("term.value").alias("term"))


def _holders(found: DataFrame) -> DataFrame:
    """The protected values of each document."""
    values = F.concat(*[F.transform(k.name, lambda s: F.concat(F.lit(k.name + ":"), F.lower(s["value"]))) for k in KINDS])
    return found.select("text_key", F.explode(F.array_distinct(values)).alias("value"))


def disclosing_terms(found: DataFrame, holders: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of ``value`` and ``term`` where the term gives the value away.

    ``found`` has the documents with protected values, ``holders`` their
    values, and ``texts`` the whole corpus.
    """
    near = stored(_context_terms(found))
    # Each value is searched beside it, in whole documents, or both. Only values with different surroundings
    # in as many texts leave the first search; they are among those of the second.
    varied = stored(near.groupBy("value", "text_key").agg(F.min("context").alias("context"))
                    .groupBy("value").agg(F.count_distinct("context").alias("contexts"))
                    .where(F.col("contexts") >= MIN_CONTEXTS).select("value"))
    beside = (near.join(sent_if_small(varied, BROADCAST_ROWS), "value", "left_anti")
              .groupBy("value", "term").agg(F.count_distinct("text_key").alias("together")))

    frequent = stored(holders.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_CONTEXTS).select("value"))
    values = stored(holders.join(sent_if_small(frequent, BROADCAST_ROWS), "value", "left_semi"))
    sentences = keep_ids(found, stored(values.select("text_key").distinct()), "text_key").select(
        "text_key", F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"))
    words = sentences.select("text_key", F.xxhash64("sentence").alias("context"), F.explode(
        F.array_distinct(F.split("sentence", r"[^\p{L}\p{N}]+"))).alias("term")).where("term <> ''")
    anywhere = (words.join(values, "text_key").groupBy("value", "term").agg(
        F.count_distinct("text_key").alias("together"), F.count_distinct("context").alias("contexts"))
        .where(F.col("contexts") >= MIN_CONTEXTS).drop("contexts"))

    together = stored(beside.unionByName(anywhere))
    candidates = stored(together.select("term").distinct())
    counted = (texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("term"))
               .join(sent_if_small(candidates, BROADCAST_ROWS), "term").groupBy("term").agg(F.count("*").alias("n")))
    own = F.log2(F.lit(float(max(texts.count(), 1))) / F.col("of_value"))
    missing = -F.log2(F.least(F.col("together") / F.col("n"), F.lit(1.0)))
    return (together.join(counted, "term").join(holders.groupBy("value").agg(F.count("*").alias("of_value")), "value")
            .where((own > 0) & (missing <= (1 - DISCLOSED_SHARE) * own)).select("value", "term").distinct())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data per input row, in columns ``email``, ``ip``, ``card``, ``phone`` and ``term``.

    Each is an array of structs with start and end in code points, in order.
    ``doc_id`` and ``text_key`` (a hash of id and text) come first; rows equal
    in both get equal spans, also without an id. A null text is empty. Spans of different kinds may
    overlap, but no term lies inside another span. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("text_key", F.xxhash64("doc_id", "text"))
    found = keyed.withColumns({k.name: base_spans(F.col("text"), k) for k in KINDS})
    any_found = sum((F.size(k.name) for k in KINDS[1:]), F.size(KINDS[0].name)) > 0
    found = stored(found.withColumn("text", F.when(any_found, F.col("text"))))
    holding = found.where("text IS NOT NULL").dropDuplicates(["text_key"])
    holders = stored(_holders(holding))
    terms = stored(disclosing_terms(holding, holders, texts))
    marked = stored(holders.join(sent_if_small(terms, BROADCAST_ROWS), "value").groupBy("text_key").agg(
        F.array_join(F.sort_array(F.collect_set("term")), "|").alias("_terms")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("_terms"), F.lit(r")(?![\p{L}\p{N}])"))
    spans = F.transform(match_spans(F.col("text"), pattern), lambda s: F.struct(s["start"], s["end"]))
    with_terms = (found.join(sent_if_small(marked, BROADCAST_ROWS), "text_key", "left")
                  .withColumn(TERM, F.when(F.col("_terms").isNotNull(), spans)).drop("text", "_terms"))
    taken = F.concat(*[F.transform(k.name, lambda s: F.struct(s["start"], s["end"])) for k in KINDS])
    apart = F.filter(F.coalesce(TERM, F.array()), lambda t: ~F.exists("_taken", lambda s: (
        (s["start"] < t["end"]) & (t["start"] < s["end"]))))
    return with_terms.withColumn("_taken", taken).withColumn(TERM, apart).drop("_taken")


def spans_text(kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by kind and then start."""
    parts = [F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"])) for k in kinds]
    return F.array_join(F.concat(*parts), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets and remove disclosing terms.

    Overlapping spans are replaced as one, named after the first. All rows and
    columns stay; a null text stays null.
    """
    names = [k.name for k in KINDS] + [TERM]
    spans = find_personal_data(docs)
    ordered = F.sort_array(F.concat(*[F.transform(n, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(n).alias("kind"))) for n in names]))
    spans = stored(spans.select(F.col("text_key").alias("_key"), ordered.alias("_spans"))
                   .where(F.size("_spans") > 0).dropDuplicates(["_key"]))

    def write(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == TERM, F.lit("")).otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.concat(state["parts"], F.array(before, label)).alias("parts"))
        ).otherwise(F.struct(F.greatest(span["end"], state["at"]).alias("at"), state["parts"].alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("_spans", start, write, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring("text", state["at"] + 1, F.length("text"))))
    joined = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(
        sent_if_small(spans, BROADCAST_ROWS), "_key", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNotNull(), clean).otherwise(F.col("text"))).select(docs.columns)
