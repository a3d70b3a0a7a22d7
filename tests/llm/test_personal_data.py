"""Personal data against the plain patterns; all addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from vitalstream.llm import personal_data as pd
from vitalstream.llm import queries


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), i, m.end()) for i, (rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m[0]))


def texts():
    rng = random.Random(9)
    parts = ["a.b+c@mail.example.com", "x@y", "@", "_", "%", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.1.01.9", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (617) 555-0100", "+49 30 1234567", "12", "3.", " ", " ", "-", "é", "🙂", ".", "d@e.fr_g@h.it", "0" * 13, "\n", "+"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]


def test_fixed_kinds_equal_the_plain_patterns(spark):
    rows = texts() + ["9" * 20000, "a" * 20000 + "@", "1 " * 9000, "a.b@c.de " * 600]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.s] for r in df.select("doc_id", pd.fixed_spans(F.col("text")).alias("s")).collect()}
    for i, text in enumerate(rows):
        assert got[i] == plain(text), text[:200]


def test_contexts_reveal_other_identifiers(spark):
    seeds = [f"please call {'my' if i % 2 else 'the'} office at +1 617 555 01{i:02}, thanks" for i in range(20)]
    rows = [*seeds, "please call my office at 617-555-0177, thanks", "the invoice number 617-555-0178 is paid", None, "", "mail a.b@example.com"]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_chars int, start string")
    found = {r.doc_id: r for r in pd.personal_data(docs).select("doc_id", pd.written(F.concat("fixed", "learned")).alias("s")).collect()}
    assert found[20].s == "other:25:37" and found[21].s == found[22].s == found[23].s == ""
    clean = {r.doc_id: r for r in pd.masked(docs).collect()}
    assert clean[20].text == "please call my office at <other>, thanks" and clean[20].n_chars == len(clean[20].text)
    assert clean[24].text == "mail <email>" and clean[22].text is None and clean[21].text == rows[21]


def learned(spark, rows):
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    return {r.doc_id: r.s for r in pd.personal_data(docs).select("doc_id", pd.written(F.col("learned")).alias("s")).collect()}


def test_learned_identifiers_reveal_more(spark):
    """Made-up numbers: those after known words teach a form, and this the words of the next ones."""
    rows = [f"you can call me at +1 617 555 01{i:02} today" for i in range(30)]
    rows += [f"you can call me at 617-555-02{i:02} today" for i in range(5)]
    rows += [f"ring the desk 617-555-02{i % 5:02} today" for i in range(5)] + ["mind the desk 617-555-0299 today", "the invoice 617-555-0300 is paid"]
    found = learned(spark, rows)
    assert found[40] == "other:14:26" and found[41] == ""


def test_identifiers_that_stand_close_together(spark):
    rows = [f"user{i}@example.com, phone +1 617 555 01{i:02}" for i in range(20)] + ["jane@example.com, phone 617-555-0177", "jim@example.com, phone (617-555-0178)"]
    found = learned(spark, rows)
    assert found[20] == "other:24:36" and found[21] == "other:24:36"


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pd.personal_data(docs).count() == pd.masked(docs).count() == 0


def test_counts_by_kind(spark, tmp_path):
    """Made-up addresses and numbers, more of one kind than of another."""
    rows = ["a@b.com c@d.com 10.0.0.1", "4111 1111 1111 1111", "+1 617 555 0100 or +1 617 555 0101, e@f.org", None]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.personal_data_spans(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, found.collect())) == [(0, 2, 1, 0, 0), (1, 0, 0, 1, 0), (2, 1, 0, 0, 2), (3, 0, 0, 0, 0)]
