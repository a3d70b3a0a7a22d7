"""Chat turns from transcripts: a hidden Markov model recovers who speaks.

A transcript is rows of text, some with the speaker's role, some without, and a text
may itself hold several turns with markers such as "User:".  The hidden state of each
line is its role and whether it starts a turn.  Speaker markers, row starts and the
length and punctuation of lines are what is observed; how roles follow one another and
how their lines look is counted over all rows that name a role.  The Viterbi path then
gives every line a role, and turns are rendered in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.llm.tables import groups

ROLES = ("system", "user", "assistant", "tool")
NAMES = {
    "system": 0, "instruction": 0, "instructions": 0, "context": 0,
    "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1, "prompter": 1,
    "assistant": 2, "ai": 2, "bot": 2, "model": 2, "gpt": 2, "agent": 2, "answer": 2, "a": 2,
    "tool": 3, "function": 3,
}
MARKER = re.compile(rf"\s*(?:\*\*|#+ *|\[|<\|?)?({'|'.join(NAMES)})(?:\*\*|\]|\|?>)?\s*:(?:\*\*)?\s*", re.IGNORECASE)

R = len(ROLES)
NO_MARKER = R
SHAPES = 10  # five lengths, with and without a question mark
# How often a turn lacks its marker, how often a marker is wrong or part of the text, and how
# often the role given for a row is wrong.
MISSING, WRONG, FALSE_ROLE = 0.1, 0.001, 1e-12
# Turns are decoded in chunks, with some turns before and after for context.  Within them a
# marker or two settles the path, so that it is the one over the whole transcript.
CHUNK, MARGIN = 512, 32
KEY = ["conv_key", "chunk"]


def role_number(name: str | None) -> int:
    return NAMES.get((name or "").strip().lower(), NO_MARKER)


def observed(role: str | None, text: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The lines of a row without their markers, and for each its marker, whether it starts the row, and its shape.

    A row that names its role is one turn: what looks like a marker in it is part of the text.
    """
    given = role_number(role)
    lines, seen = [], []
    for i, line in enumerate((text or "").split("\n")):
        found = MARKER.match(line) if given == NO_MARKER else None
        marker = NAMES[found[1].lower()] if found else NO_MARKER
        if found:
            line = line[found.end():]
        if i == 0 and given != NO_MARKER:
            marker = R + 1 + given
        size = len(line)
        shape = (size > 0) + (size > 40) + (size > 120) + (size > 300) + 5 * line.rstrip().endswith("?")
        lines.append(line)
        seen.append((marker, int(i == 0), shape))
    return lines, seen


def in_chunks(turns: DataFrame) -> DataFrame:
    """Each row once for its own chunk and again as context of the next or the one before."""
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(-1))
    chunk, place = F.floor(turn / CHUNK), F.pmod(turn, F.lit(CHUNK))
    around = F.array_compact(F.array(chunk, F.when(place < MARGIN, chunk - 1), F.when(place >= CHUNK - MARGIN, chunk + 1)))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("bigint"), F.lit(-(1 << 63))).alias("conv_key"), F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text", chunk.alias("own"), F.explode(around).alias("chunk"))
    return rows.repartition(*KEY).sortWithinPartitions(*KEY, "turn", "role", "text")


def counted(chunks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each role follows each (last row: starts a transcript), and [role, inside, shape] counts of lines."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follow, shapes = np.zeros((R + 1, R), np.int64), np.zeros((R, 2, SHAPES), np.int64)
        for group in groups(batches, KEY):
            last, chunk = R, group["chunk"][0].as_py()
            for own, name, text in zip(*(group[c].to_pylist() for c in ("own", "role", "text"))):
                role = role_number(name)
                if role != NO_MARKER and own == chunk:
                    if last != NO_MARKER or own <= 0:
                        follow[last, role] += 1
                    for _, begins, shape in observed(name, text)[1]:
                        shapes[role, 1 - begins, shape] += 1
                last = role
        counts = np.concatenate([follow.ravel(), shapes.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["cell", "n"])

    total = np.zeros((R + 1) * R + R * 2 * SHAPES)
    for cell, n in chunks.mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        total[cell] = n
    return total[:(R + 1) * R].reshape(R + 1, R), total[(R + 1) * R:].reshape(R, 2, SHAPES)


class SpeakerModel:
    """Log probabilities of the states (role, or R + role inside a turn)."""

    def __init__(self, follow: np.ndarray, shapes: np.ndarray):
        follow = np.log((follow + 0.5) / (follow + 0.5).sum(axis=1, keepdims=True))
        shares = (shapes + 0.5) / (shapes + 0.5).sum(axis=2, keepdims=True)
        per_line = (shapes[:, 1].sum(axis=1) + 1) / (shapes.sum(axis=(1, 2)) + 2)  # chance that a turn goes on
        self.start = np.concatenate([follow[R], np.full(R, -np.inf)])
        step = np.full((2 * R, 2 * R), -np.inf)
        for r in range(R):
            for state in (r, R + r):
                step[state, :R] = np.log(1 - per_line[r]) + follow[r]
                step[state, R + r] = np.log(per_line[r])
        self.step = step
        marker = np.full((2 * R, 2 * R + 1), np.log(WRONG))
        marker[np.arange(R), np.arange(R)] = np.log(1 - MISSING)
        marker[:R, NO_MARKER] = np.log(MISSING)
        marker[R:, NO_MARKER] = np.log(1 - R * WRONG)
        marker[:, R + 1:] = np.log(FALSE_ROLE)
        marker[np.arange(R), np.arange(R) + R + 1] = np.log(1 - MISSING)
        begins = np.log(np.array([[0.5, 0.5]] * R + [[1 - WRONG, WRONG]] * R))
        shape = np.log(np.concatenate([shares[:, 0], shares[:, 1]]))
        self.emit = (marker[:, :, None, None] + begins[:, None, :, None] + shape[:, None, None, :]).reshape(2 * R, -1).T

    def path(self, seen: list[tuple[int, int, int]]) -> np.ndarray:
        """The most likely states of a sequence of lines (Viterbi)."""
        marker, begins, shape = np.array(seen).T
        scores = self.emit[(marker * 2 + begins) * SHAPES + shape]
        back = np.zeros(scores.shape, np.int64)
        now = self.start + scores[0]
        for i in range(1, len(scores)):
            reach = now[:, None] + self.step
            back[i] = reach.argmax(axis=0)
            now = reach.max(axis=0) + scores[i]
        states = np.empty(len(scores), np.int64)
        states[-1] = now.argmax()
        for i in range(len(scores) - 1, 0, -1):
            states[i - 1] = back[i, states[i]]
        return states


def rendered(role: str, text: str) -> str:
    """One turn in canonical form; a control mark within the text is broken up."""
    return f"<|{role}|>\n{text.replace('<|', '< |')}\n<|end|>\n"


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, part, role, text, rendered): the canonical turns of ``turns`` (conv_id, turn, role, text).

    ``turn`` is the row that a turn comes from and ``part`` its place there, from 0; the
    ``rendered`` texts of a conversation in that order make up its transcript.  A row with
    a known role keeps it and its text; one without is cut at its speaker markers and gets
    the roles that fit best.  A null text is an empty turn; rows
    without turn come first; repeated rows are turns of their own.  Rows without conv_id
    make up one conversation.
    """
    chunks = in_chunks(turns)
    model = SpeakerModel(*counted(chunks))
    names = ["conv_id", "turn", "part", "role", "text", "rendered"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, KEY):
            chunk = group["chunk"][0].as_py()
            rows = [group[c].to_pylist() for c in ("conv_id", "turn", "own", "role", "text")]
            parsed = [observed(role, text) for role, text in zip(*rows[3:])]
            states = model.path([s for _, seen in parsed for s in seen])
            out, at = [], 0
            for conv_id, turn, own, name, given, (lines, _) in zip(*rows, parsed):
                own_states = states[at:at + len(lines)]
                at += len(lines)
                if own != chunk:
                    continue
                if role_number(name) != NO_MARKER:
                    role, text = ROLES[role_number(name)], given or ""
                    out.append((conv_id, turn, 0, role, text, rendered(role, text)))
                    continue
                cuts = [0, *(i for i in range(1, len(lines)) if own_states[i] < R), len(lines)]
                for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
                    role, text = ROLES[own_states[low] % R], "\n".join(lines[low:high]).strip()
                    out.append((conv_id, turn, part, role, text, rendered(role, text)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return chunks.mapInArrow(run, "conv_id bigint, turn bigint, part int, role string, text string, rendered string")
