"""Personal data in texts: fixed patterns first, then patterns learned from where they matched.

E-mail addresses, IP addresses, payment cards and telephone numbers have a form of
their own.  What they match are the seeds of a bootstrap: the two words before a seed are
a lexical pattern, as are the last word and the shape of the seed, and other identifiers
that fit are its instances.  Patterns and instances score each other over the graph
between them; trusted instances are seeds of the next round, until a round finds no more,
and are reported as kind ``other``.  Everything runs as SQL functions.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.llm.tables import stored

_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Each pattern finds what its plain form finds leftmost, but is matched in linear time: an
# attempt starts only where a run of its first characters starts or the last match ended.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "other")

# Tokens with a digit or an @, which may be identifiers, and how many digits make one.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
IDENTIFIER = r"@|(?:[0-9][^0-9]*){6}"
ROUNDS = 3  # at least
KNOWN_VALUES = 3  # different seeds that a pattern needs
TRUST = 0.8
BEFORE = 80  # characters in which the words before an identifier are looked for


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits have a valid check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def matches(text: Column, pattern: str, value: Callable[[Column, Column, Column, Column], Column], kind: str) -> Column:
    """An array of ``value(match, start, end, text before)`` for each match, without nulls.

    The text before is cut to its last ``BEFORE`` characters, earlier matches among them.
    ``start`` and ``end`` are code points: what lies between matches gives their places.
    """
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.expr(f"cast(array() as array<{kind}>)").alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["before"])
        end = begin + F.length(x["match"])
        before = F.substring(F.concat(state["tail"], x["before"]), -BEFORE, BEFORE)
        tail = F.substring(F.concat(before, x["match"]), -BEFORE, BEFORE)
        return F.struct(end.alias("at"), tail.alias("tail"), F.array_append(state["found"], value(x["match"], begin, end, before)).alias("found"))

    steps = F.filter(found, lambda x: x["match"].isNotNull())
    return F.array_compact(F.aggregate(steps, start, step, lambda s: s["found"]))


SPAN = "struct<start:int,rank:int,end:int>"


def spans(text: Column, rank: int, pattern: str, hint: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """Spans of one kind; a text without ``hint`` is not searched."""

    def value(match: Column, start: Column, end: Column, _: Column) -> Column:
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return span if valid is None else F.when(valid(match), span)

    empty = F.expr(f"cast(array() as array<{SPAN}>)")
    return F.when(text.rlike(hint), matches(text, pattern, value, SPAN)).otherwise(empty)


def fixed_spans(text: Column) -> Column:
    """Spans of the four fixed kinds, by start and then kind."""
    address = rf"^{_PART}(?:\.{_PART}){{3}}$"
    return F.array_sort(F.concat(
        spans(text, 0, EMAIL, "@"),
        spans(text, 1, IP, r"[0-9]\.[0-9]", lambda m: m.rlike(address)),
        spans(text, 2, CARD, r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", lambda m: F.length(digits(m)).between(12, 19) & passes_luhn(digits(m))),
        spans(text, 3, PHONE, r"\+[0-9]", lambda m: F.length(digits(m)).between(9, 15)),
    ))


def patterns(before: Column, value: Column) -> Column:
    """What an identifier is known by: the two words before it, and the last word with the value's shape.

    Other identifiers among the words count as #, and marks such as an opening bracket
    may stand before the value.  Shape says nothing of numbers that look like a card or an
    IP address: whether they are valid does.
    """
    words = F.regexp_replace(F.lower(before), r"\S*[0-9@]\S*(?=\s)", "#")
    last = r"\s+[^\p{L}0-9+@\s]*$"
    two, one = F.regexp_extract(words, r"(\S+\s+\S+)" + last, 1), F.regexp_extract(words, r"(\S+)" + last, 1)
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}", "a"), "[0-9]", "9")
    checked = value.rlike(r"^[0-9](?:[ -]?[0-9]){11,}$|^[0-9]+(?:\.[0-9]+){3}$")
    return F.array_compact(F.array(
        F.when(two != "", F.concat(F.lit("w "), F.regexp_replace(two, r"\s+", " "))), F.when((one != "") & ~checked, F.concat_ws(" ", F.lit("s"), one, shape))))


def identifiers(docs: DataFrame) -> DataFrame:
    """(row_key, start, end, value, patterns, known): fixed spans and other tokens that look like identifiers."""
    kind = "struct<start:int,end:int,value:string,patterns:array<string>>"

    def value(match: Column, start: Column, end: Column, before: Column) -> Column:
        core = F.regexp_extract(match, r"^[^\p{L}0-9+@]*(.*?)[^\p{L}0-9]*$", 1)
        skipped = F.length(F.regexp_extract(match, r"^[^\p{L}0-9+@]*", 0))
        span = F.struct((start + skipped).alias("start"), (start + skipped + F.length(core)).alias("end"), core.alias("value"), patterns(before, core).alias("patterns"))
        return F.when(core.rlike(IDENTIFIER), span)

    tokens = docs.where(F.col("text").rlike("[0-9@]")).select("row_key", "fixed", F.explode(matches(F.col("text"), TOKEN, value, kind)).alias("t"))
    others = tokens.where(~F.exists("fixed", lambda s: (s["start"] < F.col("t.end")) & (s["end"] > F.col("t.start")))).select("row_key", "t.*", F.lit(False).alias("known"))
    start, end = F.col("s.start"), F.col("s.end")
    before = F.substring(F.col("text"), F.greatest(start - BEFORE + 1, F.lit(1)), F.least(start, F.lit(BEFORE)))
    seed = F.substring(F.col("text"), start + 1, end - start)
    seeds = docs.where(F.size("fixed") > 0).select("row_key", "text", F.explode("fixed").alias("s")).select(
        "row_key", start.alias("start"), end.alias("end"), seed.alias("value"), patterns(before, seed).alias("patterns"), F.lit(True).alias("known"))
    return others.unionByName(seeds).where("size(patterns) > 0")


def learned_spans(docs: DataFrame) -> DataFrame:
    """(row_key, learned): spans of identifiers that trusted patterns point to."""
    tokens = stored(identifiers(docs), "identifiers")
    edges = stored(tokens.select(F.explode("patterns").alias("pattern"), "value", "known").groupBy("pattern", "value").agg(F.max("known").alias("known")), "pattern-instances")
    scores, reached = edges.withColumn("score", F.col("known").cast("double")), -1
    for n in itertools.count(1):
        # A pattern is worth the mean of its instances, with one bad instance assumed; an
        # unknown instance is right unless all its patterns of one sort are wrong.  Scores
        # never fall, so that the rounds come to an end.
        trusts = scores.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count_if(F.col("score") >= TRUST).alias("seeds")).where(F.col("seeds") >= KNOWN_VALUES)
        sorts = edges.join(trusts, "pattern").groupBy("value", F.substring("pattern", 1, 1).alias("sort")).agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("belief"))
        values = sorts.groupBy("value").agg(F.max("belief").alias("belief"))
        score = F.when(F.col("known") | (F.col("belief") >= TRUST), 1.0).otherwise(F.coalesce("belief", F.lit(0.0)))
        scores = stored(edges.join(values, "value", "left").select("pattern", "value", "known", score.alias("score")), "scores")
        before, reached = reached, scores.where(F.col("score") >= TRUST).count()
        if n >= ROUNDS and reached == before:
            break
    trusted = stored(scores.where(~F.col("known") & (F.col("score") >= TRUST)).select("value").distinct(), "trusted-instances")
    span = F.struct("start", F.lit(KINDS.index("other")).alias("rank"), "end")
    return tokens.where(~F.col("known")).join(trusted, "value").groupBy("row_key").agg(F.collect_set(span).alias("learned"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``fixed`` and ``learned`` to ``docs`` (doc_id, text, ...): arrays of (start, rank, end).

    Places are code points, the end exclusive; ``rank`` is a place in ``KINDS``.  A null
    or empty text has empty arrays.  Each row is searched by itself, also where a doc_id
    repeats.
    """
    text = F.coalesce("text", F.lit(""))
    searched = docs.withColumn("fixed", fixed_spans(text)).withColumn("row_key", F.xxhash64("doc_id", "text"))
    learned = stored(learned_spans(searched.select("row_key", "text", "fixed")), "learned-spans")
    found = searched.join(learned, "row_key", "left").drop("row_key")
    return found.withColumn("learned", F.coalesce(F.array_sort("learned"), F.expr(f"cast(array() as array<{SPAN}>)")))


def written(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, as in <email>; ``n_chars`` is counted anew.

    Of overlapping spans the first names the kind, and all are covered.
    """
    kinds = ", ".join(f"'<{k}>'" for k in KINDS)
    text = F.expr(f"""aggregate(array_sort(concat(fixed, learned)), struct(0 as at, '' as text),
        (s, c) -> if(c.start >= s.at,
                     struct(c.end as at, concat(s.text, substring(text, s.at + 1, c.start - s.at), get(array({kinds}), c.rank)) as text),
                     struct(greatest(s.at, c.end) as at, s.text as text)),
        s -> concat(s.text, substring(text, s.at + 1)))""")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = personal_data(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others")))
    clean = (F.size("fixed") == 0) & (F.size("learned") == 0)
    out = found.withColumn("text", F.when(clean | F.col("text").isNull(), F.col("text")).otherwise(text))
    columns = {c: F.col(f"others.{c}") for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*[columns[c].alias(c) for c in docs.columns])
