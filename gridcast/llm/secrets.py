"""Find and mask secrets in texts: known patterns, and strings that only look random.

Patterns catch assignments, access keys and hexadecimal strings. Two Markov models of characters,
one of random strings and one of ordinary identifiers, judge every other long token by the ratio
of their likelihoods, or what the patterns leave of it. Both are learnt from a labelled sample: what the patterns catch in some of
the documents stands for random strings, the other tokens there for identifiers.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import text_chunks
from gridcast.session import prepare
from gridcast.sources.tables import table_path

#: Pattern of each kind, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}
KINDS = [*PATTERNS, "random"]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: Characters of a token, or of what patterns leave of one, from which on the models judge it.
LEAST_TOKEN = 16
TOKEN = re.compile(f"[A-Za-z0-9+/_.=-]{{{LEAST_TOKEN},}}")
IDENTIFIER = re.compile("[A-Za-z0-9+/_.=-]{6,}")
#: Documents that the models are learnt from, about.
TRAIN_DOCS = 20_000
#: Share of the labelled sample in the model of random strings; known secrets have few forms.
TRAINED = 0.1
#: A token counts as random if that is so many times as likely as the models' being misled:
#: about one token in 100,000 is a secret. Names of programs stay below a fiftieth of that.
ODDS = 1e5
SPANS = "array<struct<kind:string,from:int,to:int>>"
MASK = "[secret]"

#: Kind of each character: lower-case, capital, digit, separator; and its place among the letters.
_KIND = np.array([0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in ALPHABET])
_LETTER = np.array([ord(c.lower()) - 97 if c.isalpha() else -1 for c in ALPHABET])
#: How often each kind follows each other one in names of programs, and begins them; it counts as
#: much as KIND_WEIGHT characters of the labelled sample.
KIND_STEPS = np.array([[0.80, 0.07, 0.02, 0.11], [0.40, 0.50, 0.02, 0.08], [0.10, 0.10, 0.50, 0.30], [0.55, 0.35, 0.08, 0.02], [0.60, 0.38, 0.01, 0.01]])
KIND_WEIGHT = 1e6

_PLACE = np.full(256, len(ALPHABET), np.int64)
_PLACE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, (pattern, group, least) in PATTERNS.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _within(spans: list[tuple[str, int, int]]) -> Callable[[int, int], list[tuple[int, int]]]:
    """Finds what ``spans`` cover between two places, as start and end of parts in order."""
    starts, ends = [], []
    for _, lo, hi in sorted(spans, key=lambda s: s[1]):
        if ends and lo <= ends[-1]:
            ends[-1] = max(ends[-1], hi)
        else:
            starts.append(lo)
            ends.append(hi)

    def between(lo: int, hi: int) -> list[tuple[int, int]]:
        touched = slice(bisect_right(ends, lo), bisect_left(starts, hi))
        return list(zip(starts[touched], ends[touched]))

    return between


def _uncaught(text: str, spans: list[tuple[str, int, int]]) -> list[str]:
    """Identifiers that no span touches."""
    covered = _within(spans)
    return [m[0] for m in IDENTIFIER.finditer(text) if not covered(m.start(), m.end())]


def _uncovered(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the parts of tokens that lie outside all spans and are long enough."""
    covered, parts = _within(spans), []
    for m in TOKEN.finditer(text):
        at = m.start()
        for lo, hi in covered(m.start(), m.end()):
            parts.append((at, lo))
            at = hi
        parts.append((at, m.end()))
    return [(lo, hi) for lo, hi in parts if hi - lo >= LEAST_TOKEN]


def _steps(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring characters of all tokens, each after a start, and where tokens begin."""
    places = _PLACE[np.frombuffer(("\n" + "\n".join(tokens)).encode("ascii"), np.uint8)]
    begin = np.cumsum([0, *(len(t) + 1 for t in tokens[:-1])])
    steps = places[:-1] * (len(ALPHABET) + 1) + places[1:]
    steps[begin[1:] - 1] = -1
    return steps, begin


def random_ratio(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """For each pair of characters the log of how much likelier it is in random strings than in
    identifiers, by about TRAIN_DOCS of ``docs``, drawn by a hash of their id."""
    share = int(min(1.0, TRAIN_DOCS / max(1, docs.count())) * (1 << 30))
    drawn = docs.where(F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1 << 30)) < share)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            sets: tuple[set, set] = set(), set()
            for text in filter(None, batch.column("text").to_pylist()):
                spans = pattern_spans(text)
                sets[0].update(_uncaught(text, spans))
                sets[1].update(re.split("[^A-Za-z0-9+/_.=-]", text[lo:hi])[-1] for _, lo, hi in spans)
            for label, tokens in enumerate(sets):
                step, n = np.unique(_steps(sorted(tokens))[0], return_counts=True) if tokens else ([], [])
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(step), pa.int32()), pa.array(step, pa.int64()), pa.array(n, pa.int64())], ["label", "step", "n"])

    counts = drawn.select(F.col(text_col).alias("text")).mapInArrow(scan, "label int, step long, n long")
    size = len(ALPHABET) + 1
    seen = np.zeros((2, size * size))
    for r in counts.where("step >= 0").groupBy("label", "step").agg(F.sum("n").alias("n")).collect():
        seen[r.label, r.step] = r.n
    plain, odd = seen.reshape(2, size, size)[:, :, :-1]
    # Random strings may use any letters, so most of their model is an even spread.
    strange = TRAINED * odd / np.maximum(odd.sum(axis=1, keepdims=True), 1) + (1 - TRAINED) / len(ALPHABET)
    return np.append(np.log(strange / identifier_model(plain)), np.zeros((size, 1)), axis=1).ravel()


def identifier_model(seen: np.ndarray) -> np.ndarray:
    """Probability of each character after each other one (or at the start) in ordinary names, from
    how often they were ``seen``.

    Names are made of words, parted by separators, digits or a capital. So the kind of the next
    character depends on the kind of the last one, and a letter on the one before it in the same
    word, whatever their case. Texts with few names still tell their letters.
    """
    # What only a few tokens show may stem from random strings that the patterns miss.
    seen = np.where(seen < 4, 0, seen)
    member = np.eye(4)[_KIND]
    last = np.append(member, [[0, 0, 0, 0]], axis=0)
    kinds = last.T @ seen @ member + KIND_STEPS[:4] * KIND_WEIGHT
    begins = seen[-1] @ member + KIND_STEPS[4] * KIND_WEIGHT
    kinds = np.vstack([kinds, begins])
    kinds = kinds / kinds.sum(axis=1, keepdims=True)

    # Letters by the one before them in their word; row 26 is for those that begin one.
    before = np.append(_LETTER, -1)
    kind = np.append(_KIND, 4)
    goes_on = (before >= 0)[:, None] & (_LETTER >= 0) & ~((kind == 0)[:, None] & (_KIND == 1))
    context = np.where(goes_on, before[:, None], 26)
    letters = np.zeros((27, 26))
    pairs = np.broadcast_to(_LETTER >= 0, seen.shape)
    np.add.at(letters, (context[pairs], np.broadcast_to(_LETTER, seen.shape)[pairs]), seen[pairs])
    alone = (letters.sum(axis=0) + 1) / (letters.sum() + 26)
    letters = 0.6 * (letters + 5 * alone) / (letters.sum(axis=1, keepdims=True) + 5) + 0.2 * alone + 0.2 / 26

    within = np.where(_LETTER >= 0, letters[context, _LETTER], np.where(_KIND == 2, 1 / 10, 1 / (_KIND == 3).sum()))
    return kinds[kind][:, _KIND] * within


def secret_spans(text: str, ratio: np.ndarray) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start and then in the order of KINDS."""
    spans = pattern_spans(text)
    if parts := _uncovered(text, spans):
        steps, begin = _steps([text[lo:hi] for lo, hi in parts])
        scores = np.add.reduceat(np.where(steps < 0, 0, ratio[steps]), begin)
        spans += [("random", lo, hi) for (lo, hi), s in zip(parts, scores.tolist()) if s > math.log(ODDS)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with MASK in place of each span; overlapping ones get one."""
    out, at = [], 0
    for _, lo, hi in spans:
        if lo >= at:
            out += [text[at:lo], MASK]
        at = max(at, hi)
    return "".join(out) + text[at:] if spans else text


def scan_secrets(docs: DataFrame, ratio: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text_col`` masked and ``_secrets``, their spans in the text
    as it was. A null text has none and stays null; a row's other columns do not matter."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)
    marked = docs.withColumn("_secrets", F.lit(None).cast(SPANS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            spans = [secret_spans(t or "", shared.value) for t in texts]
            new = {text_col: [t and masked(t, s) for t, s in zip(texts, spans)],
                   "_secrets": [[dict(zip(("kind", "from", "to"), x)) for x in s] for s in spans]}
            columns = [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return marked.mapInArrow(scan, marked.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and the places of all."""
    prepare(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = scan_secrets(docs, random_ratio(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["from"], s["to"])), ",")
    count = lambda kind: F.size(F.filter("_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("_secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("_secrets").alias("spans"))
