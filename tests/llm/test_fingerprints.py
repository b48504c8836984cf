"""I-Match fingerprints of equal, edited and unrelated texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesengine.llm.imatch import fingerprints, lexicon, likeness, term_hashes
from tests.llm.builders import ODD, documents, words


def test_equal_texts_share_their_fingerprint_and_edits_keep_some_of_it(spark):
    texts = {i: words(i, 120) for i in range(40)}
    edited = " ".join(texts[3].split()[:100] + words(99, 20).split())
    rows = [*texts.items(), (100, texts[3]), (101, edited), (102, texts[3].upper().replace(" ", ", "))]
    docs = documents(spark, rows)
    prints = fingerprints(docs, lexicon(docs, band=(0.0, 0.5)))
    assert prints.count() == len(rows)
    pairs = (prints.alias("a").join(prints.alias("b"), F.col("b.doc_id") > F.col("a.doc_id"))
                   .select(F.col("a.doc_id").alias("one"), F.col("b.doc_id").alias("two"),
                           likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("near")))
    near = {(r.one, r.two): r.near for r in pairs.collect()}
    assert near[3, 100] == near[3, 102] == near[100, 102] == 1.0
    assert 0.3 < near[3, 101] < 1.0
    assert max(v for (a, b), v in near.items() if b < 100) < 0.3


def test_terms(spark):
    rows = documents(spark, [(1, "Ab-ab, c3 ÄB"), (2, "äb ab c3"), (3, "漢字 ab"), (4, "字漢ab"), (5, None), (6, " .,- ")])
    got = {r.doc_id: sorted(r.terms) for r in rows.select("doc_id", term_hashes(F.col("text")).alias("terms")).collect()}
    assert got[1] == got[2] and len(got[1]) == 3
    assert got[3] == got[4] and len(got[3]) == 3
    assert got[5] == got[6] == []


def test_odd_rows_and_texts_outside_the_lexicon(spark):
    docs = documents(spark, ODD)
    none = lexicon(docs, band=(2.0, 3.0))
    assert none.count() == 0
    for known in (none, lexicon(docs, band=(0.0, 1.0))):
        got = {r.doc_id: r.fingerprint for r in fingerprints(docs, known).collect()}
        assert set(got) == {i for i, _ in ODD} and {len(p) for p in got.values()} == {128}
        assert got[1] == got[2] == got[3] == "0" * 128
        assert got[4] == got[5] == got[6] != got[12]
        assert got[8] == got[9]
    assert fingerprints(documents(spark, []), none).count() == 0
