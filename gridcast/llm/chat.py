"""Recover who says what in plain chat transcripts, and write them in one canonical form.

A hidden Markov model reads a transcript line by line. Its states are the roles, each opening a
turn or going on with one. It sees the speaker marker of a line and what the line looks like. Both
how states follow each other and what they look like are counted in labelled transcripts. The most
likely path (Viterbi) gives the turns, also where markers are missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import text_chunks

ROLES = ["system", "user", "assistant"]
#: Words that name a speaker, by role.
SPEAKERS = {"system": ["system", "context"], "user": ["user", "human", "question", "prompter", "q"],
            "assistant": ["assistant", "ai", "bot", "answer", "model", "a"]}
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
MARKER = re.compile(rf"\s*(?:[#*>\[<|]+\s*)?({'|'.join(sorted(_ROLE_OF, key=len, reverse=True))})\s*(?:[\]>|*]+\s*:?|:[\s*]*)\s*", re.I | re.A)
#: What could pass for a mark of the canonical form, with the backslashes that tell it from one.
MARK_LIKE = re.compile(r"<(\\*)\|")
TURNS = "array<struct<role:string,text:string>>"
#: Looks of a line: marker of no role or one of three, after a blank line, question, length.
LOOKS = 4 * 2 * 2 * 3


@dataclass
class RoleModel:
    """Log probabilities; state 2 * role opens a turn, 2 * role + 1 goes on with it."""

    start: np.ndarray
    follow: np.ndarray
    look: np.ndarray


def line_looks(lines: list[str]) -> list[int]:
    """Number of the looks of each line, 0 to LOOKS - 1."""
    out, blank = [], True
    for line in lines:
        marker = MARKER.match(line)
        role = 1 + ROLES.index(_ROLE_OF[marker[1].lower()]) if marker else 0
        size = 0 if not line.strip() else 1 if len(line) < 80 else 2
        out.append(((role * 2 + blank) * 2 + line.rstrip().endswith("?")) * 3 + size)
        blank = not size
    return out


def train_roles(labelled: DataFrame, turns: str = "turns") -> RoleModel:
    """Counts in transcripts given as turns (role and text as it stands there, marker included).
    Turns of unknown or null roles are passed over, null texts are empty lines."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(((1 + 6 + LOOKS), 6), np.int64)
        for batch in batches:
            for transcript in batch.column("turns").to_pylist():
                known = [t for t in transcript or [] if t and t["role"] in ROLES]
                texts = [(t["text"] or "").split("\n") for t in known]
                states = [2 * ROLES.index(t["role"]) + (k > 0) for t, lines in zip(known, texts) for k in range(len(lines))]
                for before, state, look in zip([-1, *states], states, line_looks([x for lines in texts for x in lines])):
                    seen[1 + before, state] += 1
                    seen[7 + look, state] += 1
        row, state = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(state), pa.array(seen[row, state])], ["row", "state", "n"])

    seen = np.full((1 + 6 + LOOKS, 6), 0.1)
    slim = labelled.select(F.col(turns).cast(TURNS).alias("turns"))
    for r in slim.mapInArrow(scan, "row long, state long, n long").groupBy("row", "state").agg(F.sum("n").alias("n")).collect():
        seen[r.row, r.state] += r.n
    role, goes_on = np.arange(6) // 2, np.arange(6) % 2 == 1
    # Only a turn of the same role can go on.
    follow = np.where(goes_on & (role[:, None] != role), 0, seen[1:7])
    start = np.where(goes_on, 0, seen[0])
    with np.errstate(divide="ignore"):
        return RoleModel(np.log(start / start.sum()), np.log(follow / follow.sum(axis=1, keepdims=True)), np.log(seen[7:] / seen[7:].sum(axis=0)))


def most_likely_states(looks: list[int], model: RoleModel) -> list[int]:
    """The likeliest path of states; of equal ones that with lower states towards the end."""
    score, back = model.start + model.look[looks[0]], []
    for look in looks[1:]:
        reached = score[:, None] + model.follow
        back.append(reached.argmax(axis=0))
        score = reached.max(axis=0) + model.look[look]
    path = [int(score.argmax())]
    for best in reversed(back):
        path.append(int(best[path[-1]]))
    return path[::-1]


def parse_transcript(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of each turn, without markers and white space around; blank turns go."""
    if not (text or "").strip():
        return []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, most_likely_states(line_looks(lines), model)):
        if state % 2 == 0:
            marker = MARKER.match(line)
            turns.append((ROLES[state // 2], [line[marker.end():] if marker else line]))
        else:
            turns[-1][1].append(line)
    joined = [(role, "\n".join(lines).strip()) for role, lines in turns]
    return [t for t in joined if t[1]]


def render_chat(turns: list[tuple[str, str]]) -> str:
    """The canonical form of (role, text) turns. A text's own ``<|`` gets a backslash inside, so
    that no text can end its turn or open another."""
    return "".join(f"<|{role}|>\n{MARK_LIKE.sub(r'<\1\\|', text)}\n<|end|>\n" for role, text in turns)


def read_chat(chat: str) -> list[tuple[str, str]]:
    """The turns that ``render_chat`` wrote as ``chat``."""
    found = re.findall(r"<\|(\w+)\|>\n(.*?)\n<\|end\|>\n", chat, re.S)
    return [(role, re.sub(r"<(\\*)\\\|", r"<\1|", text)) for role, text in found]


def parse_transcripts(transcripts: DataFrame, model: RoleModel, id_col: str, text_col: str) -> DataFrame:
    """(id, turns, chat) of every row: the turns found and their canonical rendering, in which
    each turn stands between ``<|role|>`` and ``<|end|>`` (see ``render_chat``). Null and blank texts have no turns."""
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in text_chunks(batches, "text"):
            turns = [parse_transcript(t, shared.value) for t in batch.column("text").to_pylist()]
            chats = [render_chat(found) for found in turns]
            rows = [[{"role": role, "text": text} for role, text in found] for found in turns]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, kind), pa.array(chats, pa.string())], ["id", "turns", "chat"])

    slim = transcripts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(scan, f"id {slim.schema['id'].dataType.simpleString()}, turns {TURNS}, chat string")
