"""Recovered speakers on chats whose turns are made up for the test."""

import itertools
import random

import numpy as np
import pytest

from vitalstream.llm import transcripts


def chats(n):
    rng = random.Random(6)
    say = lambda k: " ".join(rng.choice(["so", "then", "maybe", "yes", "look"]) for _ in range(k))
    rows = []
    for conv in range(n):
        turn = 0
        if rng.random() < 0.3:
            rows.append((conv, turn, "system", "Be brief."))
            turn = 1
        for i in range(rng.randrange(2, 90)):
            role = "assistant" if i % 2 else "user"
            rows.append((conv, turn + i, role, say(6) + "?" if role == "user" else f"{say(40)}.\n{say(50)}."))
    return rows


@pytest.mark.parametrize("chunk, margin", [(512, 32), (16, 8)])
def test_hidden_roles_are_recovered(spark, monkeypatch, chunk, margin):
    monkeypatch.setattr(transcripts, "CHUNK", chunk)
    monkeypatch.setattr(transcripts, "MARGIN", margin)
    rows, rng = chats(60), random.Random(1)
    hidden = [(c, t, None if rng.random() < 0.4 else r.upper(), x) for c, t, r, x in rows]
    got = transcripts.format_chats(spark.createDataFrame(hidden, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == len(rows)
    roles = {(r.conv_id, r.turn): (r.role, r.text) for r in got}
    assert all(roles[c, t][1] == x for c, t, _, x in rows)
    assert sum(roles[c, t][0] == r for c, t, r, _ in rows) >= 0.99 * len(rows)


def test_markers_inside_a_text(spark):
    known = [(c + 10, t, r, x) for c, t, r, x in chats(20)]
    pasted = "User: so maybe?\nAssistant: yes yes yes\nlook then\n**Human:** <|x|>"
    rows = known + [(1, 0, None, pasted), (None, None, "user", None), (2, 0, "bot", ""), (2, 0, "bot", "")]
    chunked = spark.createDataFrame([(r, x, c, t, 1) for c, t, r, x in rows], "role string, text string, conv_id long, turn int, part int")
    got = transcripts.format_chats(chunked).where("conv_id < 10 or conv_id is null").orderBy("conv_id", "turn", "part").collect()
    assert [(r.conv_id, r.part, r.role, r.text) for r in got] == [
        (None, 0, "user", ""), (1, 0, "user", "so maybe?"), (1, 1, "assistant", "yes yes yes\nlook then"), (1, 2, "user", "<|x|>"), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    assert got[3].rendered == "<|user|>\n< |x|>\n<|end|>\n"
    assert transcripts.format_chats(chunked.limit(0)).count() == 0


def test_given_roles_keep_their_text(spark):
    """Lines that look like speaker markers are part of a text whose speaker is known."""
    texts = ["Which is right? \nA: the first option\nContext: see above", "Answer: B", "  User: hello ", None]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant", "Human", "system"], texts))]
    got = transcripts.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("turn").collect()
    assert [(r.turn, r.part, r.role, r.text) for r in got] == [(0, 0, "user", texts[0]), (1, 0, "assistant", texts[1]), (2, 0, "user", texts[2]), (3, 0, "system", "")]


def test_path_is_the_best_of_all():
    rng = np.random.default_rng(3)
    model = transcripts.SpeakerModel(rng.integers(0, 30, (5, 4)), rng.integers(0, 30, (4, 2, 10)))
    for _ in range(5):
        seen = [(int(rng.integers(0, 5)), int(i == 0 or rng.random() < 0.4), int(rng.integers(0, 10))) for i in range(4)]
        scores = [model.emit[(m * 2 + b) * transcripts.SHAPES + s] for m, b, s in seen]

        def total(path):
            return model.start[path[0]] + scores[0][path[0]] + sum(model.step[a, b] + row[b] for a, b, row in zip(path, path[1:], scores[1:]))

        best = max(itertools.product(range(8), repeat=4), key=total)
        assert total(tuple(model.path(seen))) == pytest.approx(total(best))
