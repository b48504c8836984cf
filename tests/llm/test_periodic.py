"""Periodic runs against comparing all words at every distance."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from salesengine.llm.periodic import periodic_runs, squared_differences, text_runs
from tests.llm.builders import ODD, documents, words


def brute_force(seq: list) -> list[tuple[int, int, int]]:
    n, out = len(seq), []
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and seq[j] == seq[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(12, 2 * q) and not any(
                    seq[i:i + length - r] == seq[i + r:i + length] for r in range(1, q)):
                out.append((i, length, q))
            i = j + 1
    return sorted((a, n_, q) for a, n_, q in out)


def repetitive(pick: random.Random) -> list[int]:
    n = pick.randint(0, pick.choice([20, 60, 150]))
    seq = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(n)]
    for _ in range(pick.randint(0, 4) if n > 3 else 0):
        a = pick.randrange(n)
        p = pick.randint(1, max(1, (n - a) // 2))
        for i in range(a, pick.randint(a, n)):
            seq[i] = seq[a + (i - a) % p]
    return seq


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_brute_force(seed):
    pick = random.Random(seed)
    for _ in range(200):
        seq = repetitive(pick)
        got = periodic_runs(np.array(seq, dtype=np.int64))
        assert [*zip(*(part.tolist() for part in got))] == brute_force(seq)


def test_convolution_is_exact():
    pick = np.random.default_rng(1)
    blocks, windows = (pick.integers(0, 1 << 20, size=(5, n), dtype=np.uint64) for n in (8, 27))
    want = [[int(((b.astype(object) - w[i:i + 8].astype(object)) ** 2).sum()) % (15 * 2**27 + 1) for i in range(20)]
            for b, w in zip(blocks, windows)]
    assert squared_differences(blocks, windows).tolist() == want


def test_runs_of_texts(spark):
    pick = random.Random(9)
    rows = [*ODD, (20, "la " * 5000), (21, "a\tb\n a b " * 3), (22, ("x " * 40 + "y ") * 30)]
    rows += [(30 + i, " ".join(map(str, repetitive(pick)))) for i in range(40)]
    got = text_runs(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for row in got:
        seq = (texts[row.doc_id] or "").split()
        runs = brute_force(seq) if row.doc_id not in (7, 20, 22) else [tuple(r) for r in row.runs]
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(seq)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest()
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(seq) if i not in gone)
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in got}
    assert found[7] == [] and found[20] == [(0, 5000, 1)] and found[21] == [(0, 12, 2)]
    assert found[22] == sorted([(0, 30 * 41, 41), *((41 * i, 40, 1) for i in range(30))])


def test_repeated_words_of_a_long_text():
    text = np.array([*range(3000), *range(1000, 3000), *range(5000, 6000)], dtype=np.int64)
    assert [part.tolist() for part in periodic_runs(text)] == [[1000], [4000], [2000]]


def test_no_rows(spark):
    assert text_runs(documents(spark, [])).count() == 0
    assert text_runs(documents(spark, [(1, words(1, 5))])).columns[-4:] == ["n_words", "runs", "runs_sha256", "collapsed"]
