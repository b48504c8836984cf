"""Fingerprints of documents by the terms that tell most about them (I-Match).

Very common terms say little about a document and very rare ones are often slips, so only
terms within a band of inverse document frequency count. The distinct ones, sorted, are
hashed together: documents with the same set share the hash. As one changed term changes
it, the hash is taken over several random subsets of the lexicon instead, and documents
with much in common agree on some of them. How large a subset is follows from the document:
it is halved as long as it still holds one of its terms, so long and short texts alike are
told by a few terms of each subset.

All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.session import materialize

#: Terms in a share of documents within this band count. The lower bound also bounds the lexicon:
#: at most (mean number of distinct terms in a document) / 0.001 terms reach it, however many documents there are.
BAND = (0.001, 0.02)
SUBSETS = 32
# Blocks of scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, Kana and Han.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTERS = r"\p{L}\p{M}\p{N}"
_HEX_DIGITS = 4
_MASK = (1 << 4 * _HEX_DIGITS) - 1
_NO_TERM = "0" * _HEX_DIGITS


def term_hashes(text: Column) -> Column:
    """Hashes of 31 bits of the distinct terms of a text, in lower case; null counts as empty.

    A term is a run of letters and digits, or one letter of a script without spaces.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    # The second way gives the same terms for other texts, but takes twice as long.
    terms = F.when(text.rlike(f"[{_UNSPACED}]"), F.regexp_extract_all(
        text, F.lit(f"[{_UNSPACED}]|[{_LETTERS}&&[^{_UNSPACED}]]+"), F.lit(0))).otherwise(F.split(text, f"[^{_LETTERS}]+"))
    return F.transform(F.array_distinct(F.array_remove(terms, "")), lambda term: F.xxhash64(term).bitwiseAND((1 << 31) - 1).cast("int"))


def lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """The terms, as ``term`` hashes, that a share of documents within ``band`` holds.

    The table is stored, so that Spark knows its size when it joins.
    """
    terms = docs.select(F.explode(term_hashes(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    low, high = (share * docs.count() for share in band)
    return materialize(terms.where(F.col("n").between(low, high)).select("term"), "lexicon")


def set_hashes(terms: Column, subsets: int) -> Column:
    """One hash for each random subset of the lexicon, of the sorted ``terms`` in it; hex digits in a row.

    A term's hash says to which subset it belongs and how early it stands there. The subset
    is halved until a further half would hold none of the terms. Zeros stand for a subset
    without any of them.
    """
    place = 31 - (subsets - 1).bit_length()

    def told(own: Column) -> Column:
        # Two places have the same number of leading zeros if they share their highest bit.
        first = own[0]
        half = F.filter(own, lambda t: t.bitwiseAND(first).bitwiseAND((1 << place) - 1) >= t.bitwiseXOR(first))
        return F.when(F.size(own) > 0, F.xxhash64(half).bitwiseAND(_MASK).bitwiseOR(1)).otherwise(0)

    def subset(k: Column) -> Column:
        # The array of one element gives a name to what is used more than once.
        own = F.array(F.filter(terms, lambda t: F.shiftright(t, place) == k))
        return F.lpad(F.hex(F.transform(own, told)[0]), _HEX_DIGITS, "0")

    return F.lower(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(subsets - 1)), subset), ""))


def fingerprints(docs: DataFrame, lexicon: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                 subsets: int = SUBSETS) -> DataFrame:
    """``key_col`` and ``fingerprint``, a string of four hexadecimal digits for each subset.

    ``likeness`` compares two fingerprints. Texts with the same terms share theirs. A text
    without a term of the lexicon is told by one of its other terms; without any term, the
    fingerprint has only zeros.

    Null counts as empty. Rows that repeat a key, null included, count as one document.
    ``subsets`` is a power of two.
    """
    terms = docs.select(F.col(key_col).alias("key"), F.explode_outer(term_hashes(F.col(text_col))).alias("term"))
    joined = terms.join(lexicon.select("term", F.lit(True).alias("known")), "term", "left")
    sets = joined.groupBy("key").agg(F.collect_list(F.when(F.col("known"), F.col("term"))).alias("terms"),
                                     F.min(F.when(F.col("known").isNull(), F.col("term"))).alias("other"))
    told = F.when((F.size("terms") > 0) | F.col("other").isNull(), F.array_distinct(F.sort_array("terms"))).otherwise(F.array("other"))
    return sets.select(F.col("key").alias(key_col), told.alias("terms")).select(
        key_col, set_hashes(F.col("terms"), subsets).alias("fingerprint"))


def likeness(a: Column, b: Column, subsets: int = SUBSETS) -> Column:
    """How far two fingerprints agree, from 0 to 1; null if one is null.

    It is the share of equal hashes among the subsets that hold a term of either document.
    """
    def digits(value: Column, k: Column) -> Column:
        return F.substring(value, k * _HEX_DIGITS + 1, F.lit(_HEX_DIGITS))

    places = F.sequence(F.lit(0), F.lit(subsets - 1))
    either = F.filter(places, lambda k: (digits(a, k) != _NO_TERM) | (digits(b, k) != _NO_TERM))
    both = F.filter(places, lambda k: (digits(a, k) == digits(b, k)) & (digits(a, k) != _NO_TERM))
    return F.when(a == b, 1.0).when(a != b, F.size(both) / F.size(either))
