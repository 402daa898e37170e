"""Scores against a direct count of words and a recursive byte model."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridcast.llm import scoring


class ByteModel:
    """Walks from the longest known context down, ruling out what longer ones have seen."""

    def __init__(self, texts):
        self.seen = defaultdict(Counter)
        for t in texts:
            padded = bytes(scoring.ORDER) + t
            for i in range(scoring.ORDER, len(padded)):
                for k in range(scoring.ORDER + 1):
                    self.seen[padded[i - k:i]][padded[i]] += 1

    def score(self, text):
        padded, total = bytes(scoring.ORDER) + text, 0.0
        for i in range(scoring.ORDER, len(padded)):
            p, ruled_out = 1.0, set()
            for k in reversed(range(scoring.ORDER + 1)):
                left = {b: n for b, n in self.seen.get(padded[i - k:i], {}).items() if b not in ruled_out}
                if not left:
                    continue
                whole = sum(left.values()) + len(left)
                if padded[i] in left:
                    p *= left[padded[i]] / whole
                    break
                p *= len(left) / whole
                ruled_out |= set(left)
            else:
                p /= 256 - len(ruled_out)
            total += math.log10(p)
        return total


def test_query_equals_direct_count(spark, tmp_path, monkeypatch):
    pick = random.Random(4)
    text = lambda n: " ".join(pick.choice(["the", "The", "an", "é", "that,", f"x{pick.randrange(40)}"]) for _ in range(n))
    docs = [(k, text(pick.randrange(30))) for k in range(80)] + [(90, None), (91, ""), (92, "ß\x7f"), (93, text(5000))]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d, _ in docs}
    tokens = {d: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for d, t in docs}
    counts = Counter(w for d in tokens if not held[d] for w in tokens[d])
    n, model = sum(counts.values()), ByteModel([lower(t).encode() for d, t in docs if not held[d]])
    for words, sequences in ((scoring.FREQUENT_WORDS, scoring.BLOCK_SEQUENCES), (5, 400)):
        monkeypatch.setattr(scoring, "FREQUENT_WORDS", words)
        monkeypatch.setattr(scoring, "BLOCK_SEQUENCES", sequences)
        rows = scoring.document_scores(spark, str(tmp_path)).collect()
        assert len(rows) == len(docs)
        for r in rows:
            own = tokens[r.doc_id]
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), n)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own), rel=1e-9)
            assert r.score == pytest.approx(model.score(lower(dict(docs)[r.doc_id]).encode()), rel=1e-5, abs=1e-5)


def test_probabilities_add_up_to_one():
    data = np.frombuffer(b"abracadabra banana", np.uint8)
    grams, n = np.unique(scoring._grams(data, np.array([0, 11, len(data)])), return_counts=True)
    pairs, at = np.unique(grams & np.uint64(0xFFFF), return_inverse=True)
    trie = scoring.context_trie(pairs, np.bincount(at, n), grams, n)
    # Known contexts, some whose end alone is known, and an unknown one.
    for context in [*(grams >> np.uint64(8)).tolist(), *(int.from_bytes(c) for c in (b"xxabr", b"xxxan", b"xxxxa", b"xxxxx"))]:
        costs = scoring.byte_costs(np.arange(256, dtype=np.uint64) | np.uint64(context << 8), trie)
        assert (10.0 ** costs).sum() == pytest.approx(1, abs=1e-5)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    from pyspark.sql import functions as F
    row = scoring.score_documents(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0)
    assert row.score == pytest.approx(-2 * math.log10(256), rel=1e-5)
    assert scoring.score_documents(docs.limit(0), F.lit(False)).count() == 0
