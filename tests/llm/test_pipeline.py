"""The corpus pipeline on a small folder of tables with nulls, empty texts, repeated rows and columns that stages use themselves."""

import random
import tempfile

import pytest

import corpus_pipeline
from vitalstream.llm.importance import selected
from vitalstream.llm.personal_data import masked
from vitalstream.llm.repeated_passages import without_repeats

EXTRA = ["cut", "fixed", "learned", "row_key", "score", "others", "start", "known"]


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(300)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    passage = text(80)
    rows = [(i, text(rng.randrange(5, 90))) for i in range(150)]
    rows[3] = (3, text(60))
    rows += [(200, rows[3][1]), (201, rows[3][1] + " more"), (210, f"{text(30)} {passage} {text(20)}"), (211, f"{text(25)} {passage} {text(40)}")]
    # Addresses made up for the test.
    rows += [(220, "write to jane@example.org or call +1 617 555 0123 now"), (230, None), (231, ""), (232, "one"), (232, "one")]
    docs = spark.createDataFrame([(t, i, *range(len(EXTRA)), len(t or "")) for i, t in rows], f"text string, doc_id long, {', '.join(f'{c} int' for c in EXTRA)}, n_chars int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 150, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_stages_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    cut, clean, kept = without_repeats(docs), masked(docs), selected(docs, labels)
    assert cut.schema.names == clean.schema.names == kept.schema.names == docs.schema.names
    assert cut.count() == clean.count() == docs.count()
    before, after = by_id(docs), by_id(cut)
    changed = {i for i in before if before[i].text != after[i].text}
    assert 211 in changed and 210 not in changed and changed <= {200, 201, 211}
    assert by_id(clean)[220].text == "write to <email> or call <phone> now"
    for table in (after, by_id(clean), by_id(kept)):
        assert all([r[c] for c in EXTRA] == list(range(len(EXTRA))) and (r.text is None or r.n_chars == len(r.text)) for r in table.values())


def test_whole_pipeline(spark, folder, monkeypatch):
    sizes = []
    stages = [(name, lambda s, d, f, stage=stage: sizes.append(d.count()) or stage(s, d, f)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sizes[0] == 159 and sizes[1] >= 150 and sizes[2] == sizes[3] == sizes[4] == sizes[1] - 2
    assert {r.doc_id for r in packed} >= {210, 211, 220, 230, 231}
    rooms = {}
    for r in packed:
        rooms.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in rooms.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
