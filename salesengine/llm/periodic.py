"""Finds runs of words that repeat with a period inside a text.

A run is a longest stretch in which words one period apart are identical; the period is
the smallest that fits, and the run holds it twice or more. Runs with periods of a similar
size are searched at one scale. The text is cut into blocks of half that size, so that
every run holds a block that occurs again one period later. Where a block occurs in the
window behind it is found for all distances at once: the sum of squared differences
between the block and the words at each distance is a convolution, which a number
theoretic transform computes exactly modulo a prime, and the distances at which it is zero
are the block's occurrences. Each is compared word by word and then extended to the
stretch that keeps the distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.llm.batches import limit_batches

#: A run has at least so many words.
MIN_WORDS = 12
# 15 * 2^27 + 1 is prime and has roots of unity for transforms of up to 2^27 words; 31 generates them.
_PRIME, _GENERATOR = 15 * (1 << 27) + 1, 31
_P = np.uint64(_PRIME)
# Numbers that are transformed at a time, and words that are searched together.
_CHUNK = 1 << 19
_WORDS = 1 << 17


class Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _none() -> Runs:
    return Runs(*np.zeros((3, 0), dtype=np.int64))


@lru_cache(maxsize=None)
def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
    base = pow(root, -1, _PRIME) if inverse else root
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), _PRIME)) % _P])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(left + right) % _P, (left + _P - right) * _roots(half, False) % _P], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transform, in bit-reversed order, is given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % _P
        rows = np.stack([(left + right) % _P, (left + _P - right) % _P], axis=2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, -1, _PRIME)) % _P


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences of each block and its window at every place, modulo the prime."""
    size, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    length = 1 << (windows.shape[1] - 1).bit_length()
    padded = np.zeros((2, len(blocks), length), dtype=np.uint64)
    padded[0, :, :size] = blocks[:, ::-1]
    padded[1, :, :windows.shape[1]] = windows
    spectra = transform(padded.reshape(-1, length)).reshape(padded.shape)
    products = transform_back(spectra[0] * spectra[1] % _P)[:, size - 1:size - 1 + places]
    sums = np.zeros((len(blocks), windows.shape[1] + 1), dtype=np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=sums[:, 1:])
    squares = (blocks * blocks % _P).sum(axis=1)[:, None] + sums[:, size:] - sums[:, :-size]
    return (squares + np.uint64(2) * (_P - products)) % _P


def _reach(x: np.ndarray) -> np.ndarray:
    """Distance from each word to its next occurrence; the length of the text if there is none."""
    order = np.argsort(x, kind="stable")
    following = np.full(len(x), len(x), dtype=np.int64)
    same = x[order[1:]] == x[order[:-1]]
    following[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return following


def _at(x: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    return x[start[:, None] + np.arange(size)]


def _inside_runs(runs: list[Runs], longest: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, first word and end of the run with a period of ``longest`` at most that holds it."""
    first, end = np.full(size, -1), np.full(size, -1)
    for found in runs:
        short = found.period <= longest
        for a, n in zip(found.start[short].tolist(), found.length[short].tolist()):
            # Of two such runs that overlap, only one can hold a whole block from here on.
            longer = end[a:a + n] < a + n
            first[a:a + n][longer] = a
            end[a:a + n][longer] = a + n
    return first, end


def _occurrences(x: np.ndarray, block: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words and the distances, from ``nearest`` to 4 * size - 2, at which they occur again."""
    places, distances = [], []
    step = max(1, _CHUNK // (4 * size))
    for part in (block[i:i + step] for i in range(0, len(block), step)):
        zero = squared_differences(_at(x, part, size), _at(x, part + nearest, 5 * size - 2 - nearest)) == 0
        row, place = np.nonzero(zero)
        places.append(part[row])
        distances.append(place + nearest)
    place, distance = np.concatenate(places), np.concatenate(distances)
    return place, distance


def periodic_runs(words: np.ndarray) -> Runs:
    """All runs of a sequence of word numbers, ordered by start and then by period.

    Numbers are not negative. A number that occurs once ends every run, so texts can be
    searched together with such a number between them.
    """
    n = len(words)
    found: list[Runs] = []
    if n >= MIN_WORDS:
        # Windows may reach beyond the end, where nothing matches: each number there is new.
        tail = 10 * max(2, n // 4) + 16
        x = np.concatenate([words, np.arange(tail) + words.max() + 1]).astype(np.uint64)
        reach = _reach(words)
        size = 1
        while (size := 2 * size) == 2 or 2 * size - 1 <= n // 2:
            # Pairs of blocks of the scale before; a block cannot recur unless all its words do.
            whole = len(reach) // 2 * 2
            reach = reach[:whole].reshape(-1, 2).max(axis=1)
            block = np.flatnonzero(reach <= 4 * size - 2) * size
            if len(block):
                found.append(_runs_at(x, n, block, size, found))
    if not found:
        return _none()
    start, length, period = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _runs_at(x: np.ndarray, n: int, block: np.ndarray, size: int, known: list[Runs]) -> Runs:
    """Runs with periods from 2 * size - 1 (or 1 at the first scale) to 4 * size - 2."""
    nearest = 1 if size == 2 else 2 * size - 1
    short = size >= 16 and len(known) > 0
    if short:
        first, end = _inside_runs(known, size // 2, len(x))
        # Within a run of a short period, all occurrences only repeat that run.
        block = block[end[block] < block + 5 * size - 2]
        if not len(block):
            return _none()
    place, distance = _occurrences(x, block, size, nearest)
    if short:
        # A block with a short period of its own occurs at many distances. Only those matter
        # that take its run to the start or end of another run.
        own = end[place] >= place + size
        other = place + distance
        wanted = ~own | (end[other] - end[place] == distance) | (first[other] - first[place] == distance)
        place, distance = place[wanted], distance[wanted]
    # The sums are exact only modulo the prime.
    same = np.ones(len(place), dtype=bool)
    for i in range(size):
        same &= x[place + i] == x[place + distance + i]
    place, distance = place[same], distance[same]
    order = np.lexsort((place, distance))
    place, distance = place[order], distance[order]
    if not len(place):
        return _none()
    # Neighbouring blocks at one distance lie in one stretch, which ends within a block of the last.
    joined = (distance[1:] == distance[:-1]) & (place[1:] == place[:-1] + size)
    low, high = place[np.append(True, ~joined)], place[np.append(~joined, True)] + size
    period = distance[np.append(True, ~joined)]
    low, high = low.copy(), high.copy()
    for side, step in ((low, -1), (high, 1)):
        open_ = np.arange(len(side))
        while len(open_):
            at = side[open_] + min(step, 0)
            open_, at = open_[at >= 0], at[at >= 0]
            open_ = open_[x[at] == x[at + period[open_]]]
            side[open_] += step
    start, length = low, high - low + period
    kept = (length >= MIN_WORDS) & (length >= 2 * period)
    start, length, period = np.unique(np.stack([start, length, period])[:, kept], axis=1)
    smallest = np.array([_is_smallest(x[a:a + q], q) for a, q in zip(start.tolist(), period.tolist())], dtype=bool)
    return Runs(start[smallest], length[smallest], period[smallest])


def _is_smallest(word: np.ndarray, period: int) -> bool:
    """Whether one period of a run is no repetition of a shorter one."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shorter = period // factor
            if np.array_equal(word[shorter:], word[:-shorter]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def collapsed(words: list[bytes], runs: Runs) -> list[bytes]:
    """The words without those that lie in a run behind its first period."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs.start + runs.period, 1)
    np.add.at(edges, runs.start + runs.length, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def _texts(texts: pa.Array) -> Iterator[tuple[list[bytes], Runs]]:
    """Words and runs of each text; short texts are searched together."""
    group: list[list[bytes]] = []
    held = 0

    def search() -> Iterator[tuple[list[bytes], Runs]]:
        numbers: dict[bytes, int] = {}
        ids: list[int] = []
        for words in group:
            ids += [numbers.setdefault(word, len(numbers)) for word in words]
            # No word has this number.
            ids.append(-1)
        x = np.array(ids, dtype=np.int64)
        ends = np.flatnonzero(x < 0)
        x[ends] = len(numbers) + np.arange(len(ends))
        found = periodic_runs(x)
        cuts = np.searchsorted(found.start, np.append(0, ends + 1)).tolist()
        offset = 0
        for words, a, b in zip(group, cuts, cuts[1:]):
            yield words, Runs(found.start[a:b] - offset, found.length[a:b], found.period[a:b])
            offset += len(words) + 1

    for text in texts:
        words = (text.as_py() or b"").split()
        if group and held + len(words) > _WORDS:
            yield from search()
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield from search()


def text_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs``, ``runs_sha256`` and ``collapsed`` for each whole text.

    ``runs`` lists (start, length, period) in words, counted from 0 and ordered by start and
    period; a run has 12 words and two periods at least. ``runs_sha256`` is the digest of
    one line ``start,length,period`` for each. ``collapsed`` is the text without the words
    that only repeat a period before them, joined by single spaces.

    Words stand between ASCII white space and are compared exactly. Null and empty texts
    have no words. Rows are independent of each other, so repeated ones and null ids are
    returned as they are. Columns that have the names of results are replaced.
    """
    limit_batches()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, "
                 "runs_sha256: string, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        counts, ends, parts, digests, rest = [], [0], [], [], []
        for words, runs in _texts(texts):
            counts.append(len(words))
            ends.append(ends[-1] + len(runs.start))
            parts.append(runs)
            lines = "".join(f"{a},{n},{q}\n" for a, n, q in zip(*(part.tolist() for part in runs)))
            digests.append(hashlib.sha256(lines.encode()).hexdigest())
            rest.append(b" ".join(collapsed(words, runs) if len(runs.start) else words))
        columns = [pa.array(np.concatenate(part)) for part in zip(*parts)] if parts else [pa.array([], pa.int64())] * 3
        values = pa.StructArray.from_arrays(columns, fields=[*run])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
             pa.array(digests, pa.string()), pa.array(rest, pa.binary()).cast(pa.string())],
            ["n_words", "runs", "runs_sha256", "collapsed"])

    results = ["n_words", "runs", "runs_sha256", "collapsed"]
    return docs.withColumn("__found", search(F.col(text_col).cast("binary"))).select(
        *[c for c in docs.columns if c not in results], "__found.*")
