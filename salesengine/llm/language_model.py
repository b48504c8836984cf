"""Scores texts with a context-tree weighting model over bytes, beside a word unigram model.

Each byte is eight binary decisions. For every decision and every context of the
preceding 0 to ``DEPTH`` bytes, training counts give a Krichevsky-Trofimov estimate.
Context-tree weighting mixes the estimates of all depths by how well each depth would
have predicted the training texts, which replaces smoothing and back-off. A text's
score is the log10 of its probability, its end included; the code length in bits per
byte follows from it.

Counts cover every training document and both models grow with the corpus. Tables of
the most frequent entries, of a fixed size, go to every task; what a document holds
beyond them is looked up by joins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.batches import limit_batches
from salesengine.llm.quality import fold
from salesengine.session import materialize
from salesengine.sources.tables import read_table

# Bytes of context. A byte with its context fits a BIGINT; the byte is the lowest one.
DEPTH = 5
# Stands for the end of a text among its words, which hold no white space.
END = b" "
_CHUNK_BYTES = 1 << 21
# A context of two bytes with more entries than this is weighted in parts, whatever its share.
_CONTEXT_ENTRIES = 1 << 20


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values, to about 1e-12."""
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) \
        + 1 / (1260 * y**5) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with its context, a zero byte ending each; and where each text starts."""
    pad = bytes(DEPTH)
    data = np.frombuffer(pad + pad.join(texts) + pad, dtype=np.uint8).astype(np.int64)
    keys = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= data[DEPTH - back:len(data) - back] << (8 * back)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    own = np.ones(len(keys), dtype=bool)
    for gap in range(1, DEPTH):
        own[starts + sizes + gap] = False
    return keys[own], np.cumsum(sizes + 1) - sizes - 1


def chunked(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Groups of texts of about _CHUNK_BYTES each; a longer text is a group of its own."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > _CHUNK_BYTES:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts in the training rows of ``docs`` (``text`` in bytes, ``training``).

    Returns ``word`` or ``key`` (the other is null) and ``n``. Bytes with contexts that only
    occur in other rows are returned with count 0, so the model can be asked for them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)

        def flush() -> pa.RecordBatch:
            n = len(words)
            batch = pa.RecordBatch.from_arrays([
                pa.array([*words, *[None] * len(keys)], pa.binary()),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(keys, pa.int64())]),
                pa.array(np.concatenate([np.fromiter(words.values(), np.int64, n), counts]))],
                names=["word", "key", "n"])
            words.clear()
            return batch

        for batch in batches:
            for training in (True, False):
                rows = batch.filter(batch.column("training") if training
                                    else pc.invert(batch.column("training")))
                for group in chunked(t.as_py() for t in rows.column("text")):
                    found = np.sort(contexts(group)[0])
                    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
                    n = np.diff(np.append(first, len(found))) * int(training)
                    keys, counts = summed(np.concatenate([keys, found[first]]), np.concatenate([counts, n]))
                    if training:
                        for text in group:
                            words.update(text.lower().split())
                        words[END] += len(group)
                    if len(words) + len(keys) > 1_000_000:
                        yield flush()
                        keys, counts = keys[:0], counts[:0]
        if words or len(keys):
            yield flush()

    return (docs.select("text", "training").mapInArrow(count, "word binary, key bigint, n bigint")
                .groupBy("word", "key").agg(F.sum("n").alias("n")))


class Subtree:
    """The context tree below one context of ``top`` bytes, for all eight decisions of a byte."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, top: int):
        byte = keys & 255
        place = np.arange(8)[:, None]
        self.bit = (byte >> (7 - place)) & 1
        node = (1 << place) | (byte >> (8 - place))  # which of the 255 decisions it is
        weights = np.broadcast_to(counts, node.shape).ravel().astype(np.float64)
        self.levels = []
        below = None
        for depth in range(DEPTH, top - 1, -1):
            context = (keys >> 8) & ((1 << (8 * depth)) - 1)
            ids, member = np.unique((context << 8 | node).ravel(), return_inverse=True)
            ones = np.bincount(member, weights * self.bit.ravel(), len(ids))
            zeros = np.bincount(member, weights, len(ids)) - ones
            own = log_estimate(zeros, ones)
            if below is None:
                mixed, leaf = own, np.ones_like(own)
            else:
                # Each node below belongs to the node of its first member.
                under, values = below
                parent = np.empty(len(values), dtype=np.int64)
                parent[under] = member
                children = np.bincount(parent, values, len(ids))
                mixed = np.logaddexp(own, children) - np.log(2)
                leaf = np.exp(own - np.log(2) - mixed)
            self.levels.append((member, zeros, ones, leaf))
            below = member, mixed
        self.ids, self.mixed = ids, mixed

    def predictions(self) -> np.ndarray:
        """Probability of each byte's own bits, by the contexts of this tree."""
        chance = None
        for member, zeros, ones, leaf in self.levels:
            own = np.where(self.bit.ravel() == 1, ones[member], zeros[member]) + 0.5
            own /= zeros[member] + ones[member] + 1
            chance = own if chance is None else leaf[member] * own + (1 - leaf[member]) * chance
        return chance.reshape(self.bit.shape)


class Layer:
    """Nodes of contexts of one length, by context and decision, weighted against the sums of those below."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        own = log_estimate(zeros, ones)
        self.zeros, self.ones = zeros, ones
        self.mixed = np.logaddexp(own, below) - np.log(2)
        self.leaf = np.exp(own - np.log(2) - self.mixed)

    def blend(self, chance: np.ndarray, context: np.ndarray | int, node: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """``chance`` of each bit by longer contexts, mixed with that by these."""
        zeros, ones, leaf = (a[context, node] for a in (self.zeros, self.ones, self.leaf))
        return leaf * (np.where(bit == 1, ones, zeros) + 0.5) / (zeros + ones + 1) + (1 - leaf) * chance


def byte_model(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """The log10 probability of every byte in its context: ``key``, ``n`` and ``log_p``.

    The tree is cut below contexts of two bytes, whose subtrees are weighted in parallel. A
    context with over ``share`` of all entries, or over a million, is cut below three bytes.
    Only the nodes above the cuts pass through the driver: 65,280, and 255 for each such context.
    """
    context = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    sizes = np.array(counts.groupBy(context).count().collect(), dtype=np.int64).reshape(-1, 2)
    large = np.sort(sizes[sizes[:, 1] > min(share * sizes[:, 1].sum(), _CONTEXT_ENTRIES), 0])
    # Three bytes are told from two by a bit above them.
    part = F.when(context.isin(large.tolist()), F.shiftright("key", 8).bitwiseAND(0xFFFFFF) + (1 << 24))
    grouped = counts.groupBy(F.coalesce(part, context).alias("context"))

    def subtree(table: pa.Table) -> tuple[Subtree, int | None]:
        """The tree below a group's context, and the place in ``large`` of its two bytes."""
        keys = table["key"].to_numpy()
        place = np.flatnonzero(large == (keys[0] >> 8 & 0xFFFF))
        return Subtree(keys, table["n"].to_numpy(), 2 + len(place)), place[0] if len(place) else None

    def summary(table: pa.Table) -> pa.Table:
        tree, place = subtree(table)
        _, zeros, ones, _ = tree.levels[-1]
        # The node above: of the last byte, or, after those 256, of a large context.
        above = tree.ids >> 8 & 255 if place is None else 256 + place
        return pa.table({"node": above << 8 | tree.ids & 255, "zeros": zeros, "ones": ones, "mixed": tree.mixed})

    nodes = (grouped.applyInArrow(summary, "node bigint, zeros double, ones double, mixed double")
                    .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("mixed")).collect())
    sums = np.zeros((3, 256 + len(large), 256))
    for node, *values in nodes:
        sums[:, node >> 8, node & 255] = values
    pairs = Layer(*sums[:, 256:])
    np.add.at(sums, (slice(None), large & 255), np.stack([pairs.zeros, pairs.ones, pairs.mixed]))
    last = Layer(*sums[:, :256])
    root = Layer(*(a.sum(axis=0, keepdims=True) for a in (last.zeros, last.ones, last.mixed)))

    def probabilities(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        tree, place = subtree(table)
        bits = np.arange(8)[:, None]
        node = (1 << bits) | ((keys & 255) >> (8 - bits))
        chance = tree.predictions()
        if place is not None:
            chance = pairs.blend(chance, place, node, tree.bit)
        chance = last.blend(chance, keys >> 8 & 255, node, tree.bit)
        chance = root.blend(chance, 0, node, tree.bit)
        return pa.table({"key": keys, "n": table["n"], "log_p": np.log10(chance).sum(axis=0)})

    return grouped.applyInArrow(probabilities, "key bigint, n bigint, log_p double")


class FrequentKeys:
    """A hash table of a fixed number of keys, looked up for whole arrays at once."""

    TRIES = 4

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(8, int(4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, -1, dtype=np.int64), np.zeros(1 << bits)
        for attempt in range(self.TRIES):
            slot = self._slots(keys, attempt)
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
        # Keys that found no slot are looked up like infrequent ones.

    def _slots(self, keys: np.ndarray, attempt: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * attempt + 1)) % (1 << 64))
        return ((keys.view(np.uint64) * factor) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key, 0 where it is not in the table, and where that is."""
        slot = self._slots(keys, 0)
        out, missing = self.values[slot], np.flatnonzero(self.keys[slot] != keys)
        out[missing] = 0
        for attempt in range(1, self.TRIES):
            slot = self._slots(keys[missing], attempt)
            found = self.keys[slot] == keys[missing]
            out[missing[found]] = self.values[slot[found]]
            missing = missing[~found]
        return out, missing


def text_scores(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text",
                frequent_keys: int = 1 << 20, frequent_words: int = 1 << 18, context_share: float = 0.01) -> DataFrame:
    """Both models' log10 probability of every text, learned from the rows where ``training`` holds.

    Returns the id, ``training``, ``n_bytes``, ``n_tokens`` (words and one end), ``n_known``
    (those that occur in training), ``train_tokens``, ``base_score`` (word unigrams with 0.1
    added to each count) and ``score`` (context-tree weighting).

    The contexts of two bytes that hold over ``context_share`` of the tree are weighted in parts.
    Null counts as empty; an empty text is only an end. Repeated rows are scored each.
    Rows where ``training`` is null are not learned from. Without training rows every bit has probability one half.
    """
    limit_batches()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.expr(training), F.lit(False)).alias("training"),
                       F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    counts = materialize(corpus_counts(rows), "corpus-counts")
    words = counts.where("word IS NOT NULL").select("word", "n")
    model = materialize(byte_model(counts.where("key IS NOT NULL").select("key", "n"), context_share),
                        "byte-model")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unit = total + 0.1 * (distinct + 1)

    top_words = words.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
    top_keys = model.orderBy(F.desc("n"), "key").limit(frequent_keys).select("key", "log_p").toArrow()
    tables = docs.sparkSession.sparkContext.broadcast((
        top_words["word"].combine_chunks(), np.log10((top_words["n"].to_numpy() + 0.1) / unit),
        top_keys["key"].to_numpy(), top_keys["log_p"].to_numpy()))

    rest = "array<struct<{}: {}, times: bigint>>"
    found = (f"n_tokens bigint, n_known bigint, base double, score double, "
             f"words {rest.format('word', 'binary')}, keys {rest.format('key', 'bigint')}")

    @F.arrow_udf(f"struct<{found}>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known_words, word_values, keys, values = tables.value
        chance = dict(zip(known_words.to_pylist(), word_values.tolist())).get
        table = FrequentKeys(keys, values)
        for texts in batches:
            yield scores(texts, chance, table)

    def scores(texts: pa.Array, chance: Callable[[bytes], float | None], table: FrequentKeys) -> pa.Array:
        out = []
        for group in chunked(t.as_py() for t in texts):
            all_keys, starts = contexts(group)
            log_p, missing = table.find(all_keys)
            sums = np.add.reduceat(log_p, starts)
            owner = np.searchsorted(starts, missing, side="right") - 1
            cuts = np.searchsorted(owner, np.arange(len(group) + 1))
            for i, text in enumerate(group):
                tokens = text.lower().split()
                tokens.append(END)
                each = [*map(chance, tokens)]
                other = Counter(w for w, v in zip(tokens, each) if v is None) if None in each else {}
                unseen = all_keys[missing[cuts[i]:cuts[i + 1]]]
                k, n = np.unique(unseen, return_counts=True) if len(unseen) else (unseen, unseen)
                out.append({"n_tokens": len(tokens), "n_known": len(tokens) - sum(other.values()),
                            "base": sum(v for v in each if v is not None), "score": float(sums[i]),
                            "words": [{"word": w, "times": c} for w, c in other.items()],
                            "keys": [{"key": a, "times": b} for a, b in zip(k.tolist(), n.tolist())]})
        times = ("times", pa.int64())
        return pa.array(out, pa.struct([
            ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
            ("words", pa.list_(pa.struct([("word", pa.binary()), times]))),
            ("keys", pa.list_(pa.struct([("key", pa.int64()), times])))]))

    scored = materialize(rows.select(F.monotonically_increasing_id().alias("row"), "id", "training",
                                     F.octet_length("text").alias("n_bytes"), look_up("text").alias("r"))
                             .select("row", "id", "training", "n_bytes", "r.*"), "scored")
    rare_words = (scored.select("row", F.explode("words").alias("w")).select("row", "w.*")
                        .join(words, "word", "left")
                        .select("row", F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("n_known"),
                                (F.log10((F.coalesce("n", F.lit(0)) + 0.1) / unit) * F.col("times")).alias("base"),
                                F.lit(0.0).alias("score")))
    rare_keys = (scored.select("row", F.explode("keys").alias("k")).select("row", "k.*")
                       .join(model, "key")
                       .select("row", F.lit(0).alias("n_known"), F.lit(0.0).alias("base"),
                               (F.col("log_p") * F.col("times")).alias("score")))
    rare = (rare_words.unionByName(rare_keys).groupBy("row")
                      .agg(*[F.sum(c).alias(f"more_{c}") for c in ("n_known", "base", "score")]))

    def whole(name: str):
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0))

    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "training", F.col("n_bytes").cast("long").alias("n_bytes"), "n_tokens",
        whole("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        whole("base").alias("base_score"), whole("score").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' scores of every document; the tenth of ids in fold 0 is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    number = fold(F.col("doc_id"), 10)
    found = text_scores(docs.select("doc_id", "text", (number != 0).alias("learn")), "learn")
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score", "n_bytes")
