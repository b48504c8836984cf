"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

Merging is defined on whole words, but no decision depends on symbols farther
ahead than the longest token: any token that covers a later position starts
within that distance of it. The encoder therefore keeps one such window of
possible endings. Once all of them agree on how the word begins, those tokens
are stable and are emitted, so memory stays constant for words of any length.

A sequence of tokens is the encoding of its text exactly if every neighbouring
pair is the encoding of its own joined text. That test replaces a second look at
what has been emitted.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.batches import limit_batches
from salesengine.sources.tables import read_table

# Stands for a pair that has no merge; it sorts after every merge.
_NONE = (float("inf"), -1)

# White space as the tokenizer files' patterns understand it: Unicode's property.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# What Python alone takes for white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary files."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class RecentWords(dict):
    """Ids of recent words, which take up to about ``limit`` bytes."""

    def __init__(self, limit: int):
        self.limit, self.held = limit, 0

    def keep(self, word: str, ids: list[int]) -> None:
        if self.held > self.limit:
            self.forget()
        self.held += 200 + len(word) + 40 * len(ids)
        self[word] = ids

    def forget(self) -> None:
        self.clear()
        self.held = 0


class MergeEncoder:
    """Encodes words with an ordered merge list and an end-of-word mark."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], end: str,
                 cached_bytes: int = 4 << 20):
        self.vocab, self.end = vocab, end
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b])
                       for rank, (a, b) in enumerate(merges)}
        alphabet = byte_alphabet()
        self.inner = [vocab[c] for c in alphabet]
        self.final = [vocab[c + end] for c in alphabet]
        length = {i: len(t.removesuffix(end)) for t, i in vocab.items()}
        self.parts = {merged: pair for pair, (_, merged) in self.merges.items()}
        #: The sufficient lookahead in symbols: the longest token that a merge makes.
        self.lookahead = max((length[m] for m in self.parts), default=1)
        self.by_symbols = {self._symbols(m): m for m in self.parts}
        self.by_symbols |= {(i,): i for i in (*self.inner, *self.final)}
        self.agrees = lru_cache(1 << 14)(self._agrees)
        self.words = RecentWords(cached_bytes)

    def _symbols(self, token: int) -> tuple[int, ...]:
        stack, out = [token], []
        while stack:
            pair = self.parts.get(t := stack.pop())
            if pair:
                stack += (pair[1], pair[0])
            else:
                out.append(t)
        return tuple(out)

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merges to a short sequence, in place: lowest rank first, leftmost first."""
        get = self.merges.get
        found = [get(pair, _NONE) for pair in zip(tokens, tokens[1:])]
        while found:
            best = min(found)
            if best is _NONE:
                break
            i = found.index(best)
            tokens[i:i + 2] = best[1:]
            del found[i]
            if i:
                found[i - 1] = get((tokens[i - 1], tokens[i]), _NONE)
            if i < len(found):
                found[i] = get((tokens[i], tokens[i + 1]), _NONE)
        return tokens

    def _agrees(self, left: int, right: int) -> bool:
        return self.merge([*self._symbols(left), *self._symbols(right)]) == [left, right]

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word of any length, each emitted once no later symbol can change it."""
        reach = self.lookahead
        window: list[int] = []           # symbols not yet covered by emitted tokens
        ending: list[int | None] = []    # the last token of the encoding up to each of them
        before = None                    # the last token emitted
        for symbol in symbols:
            window.append(symbol)
            n = len(window)
            token = None
            for size in range(min(n, reach), 0, -1):
                candidate = self.by_symbols.get(tuple(window[n - size:]))
                if candidate is None:
                    continue
                previous = ending[n - size - 1] if size < n else before
                if previous is None and size < n:
                    continue
                if previous is None or self.agrees(previous, candidate):
                    token = candidate
                    break
            ending.append(token)
            if n >= 4 * reach:
                paths = [self._path(window, ending, end) for end in range(n - reach, n + 1)
                         if ending[end - 1] is not None]
                stable = 0
                while all(len(p) > stable and p[stable] == paths[0][stable] for p in paths):
                    stable += 1
                for token in paths[0][:stable]:
                    yield token
                    before = token
                done = sum(len(self._symbols(t)) for t in paths[0][:stable])
                del window[:done], ending[:done]
        yield from self._path(window, ending, len(window))

    def _path(self, window: list[int], ending: list[int | None], end: int) -> list[int]:
        out = []
        while end:
            out.append(ending[end - 1])
            end -= len(self._symbols(out[-1]))
        return out[::-1]

    def word(self, text: str) -> list[int]:
        """Token ids of one word."""
        ids = self.words.get(text)
        if ids is None:
            data = text.encode()
            symbols = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
            # A word that fits the window ends before anything could be emitted early.
            ids = self.merge(symbols) if len(data) <= 4 * self.lookahead else [*self.stream(symbols)]
            if len(data) <= 64:
                self.words.keep(text, ids)
        return ids


class Tokenizer:
    """A tokenizer file with word-end merges: text to ids and back."""

    def __init__(self, path: str, cached_bytes: int = 16 << 20):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.encoder = MergeEncoder({t: i for t, i in model["vocab"].items() if t not in special},
                                    [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
        self.special = special
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.pieces = regex.compile(split.replace(r"\s", _SPACE))
        self.words = RecentWords(cached_bytes)
        self.names = {**{i: t for t, i in model["vocab"].items()}, **{i: t for t, i in special.items()}}
        self.digits = [*map(str, range(max(self.names) + 1))]
        self.values = {c: b for b, c in enumerate(byte_alphabet())}

    def forget(self) -> None:
        """Free the memory that recent words take."""
        self.words.forget()
        self.encoder.words.forget()
        self.encoder.agrees.cache_clear()

    def _word(self, word: str) -> list[int]:
        """Ids of text without white space; recent words are remembered, up to a fixed size."""
        ids = [i for piece in self.pieces.findall(word) for i in self.encoder.word(piece)]
        if len(word) <= 64:
            self.words.keep(word, ids)
        return ids

    def _plain(self, text: str, ids: list[int]) -> None:
        # Lower-casing goes letter by letter, so a final sigma is an ordinary one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        known = self.words.get
        # No piece crosses white space.
        for word in text.split() if not any(c in text for c in _SEPARATORS) else [text]:
            ids += known(word) or self._word(word)

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text; special tokens written in it count as such."""
        ids: list[int] = []
        if self.marks is None or "<|" not in text and not self.marks.search(text):
            self._plain(text, ids)
            return ids
        for i, part in enumerate(self.marks.split(text)):
            if i % 2:
                ids.append(self.special[part])
            else:
                self._plain(part, ids)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens as the vocabulary writes them, joined by spaces: the file names no decoder."""
        return " ".join(map(self.names.__getitem__, ids))

    def read(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text piece by piece: bytes of a character may be spread over tokens.

        The state is the decoder's few pending bytes. Word ends become spaces and
        bytes that form no character become U+FFFD.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        end = self.encoder.end
        for i in ids:
            name = self.names[i]
            if name in self.special:
                yield state.decode(b"", True) + name
                state.reset()
                continue
            data = bytes(self.values[c] for c in name.removesuffix(end))
            yield state.decode(data + b" " * name.endswith(end))
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, read once per Python process."""
    return Tokenizer(path)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Each document's id with ``ids``, the token ids of its whole text.

    ``vocabulary`` is a file that every executor can open. Null and empty texts
    have no ids. Repeated rows are encoded each.
    """
    limit_batches()

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary)
        for texts in batches:
            ids, ends = array("i"), array("i", [0])
            for text in texts:
                ids.extend(tokenizer.encode(text.as_py() or ""))
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
        # Python processes outlive their tasks.
        tokenizer.forget()

    return docs.select(id_col, ids_of(F.col(text_col)).alias("ids"))


def round_trips(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Encode and decode each text, keeping only sizes and digests of both results.

    Returns the id with ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    spaces) and ``decoded_sha256`` (of the decoded text in UTF-8). Null counts as
    empty; an empty text has no tokens and decodes to an empty text.
    """
    limit_batches()

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary)
        digits = tokenizer.digits.__getitem__
        for texts in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in texts:
                ids = tokenizer.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(digits, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                                              pa.array(text_sha, pa.string())],
                                             ["n_tokens", "ids_sha256", "decoded_sha256"])
        tokenizer.forget()

    return (docs.select(F.col(id_col), digests(F.col(text_col)).alias("result"))
                .select(id_col, "result.*"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return round_trips(read_table(spark, data_dir, "documents"), tokenizer_file())
