"""Shards, archives, token ids and the whole pipeline."""

from __future__ import annotations

import gzip
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as LibraryTokenizer

import corpus_pipeline
from salesengine.llm.bpe import encoded, load_tokenizer, round_trips, tokenizer_file
from salesengine.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards
from salesengine.llm.warc import _inflated, captures, parse_records, read_records, write_warc
from salesengine.session import run_dir
from tests.conftest import data_dir
from tests.llm.builders import ODD, documents, words


def test_shards_are_exact_and_gapless(spark):
    rows = documents(spark, [*[(i, "t") for i in range(1000)], *ODD])
    got = shuffle_into_shards(rows, 7, "doc_id", rows_per_block=50).select("doc_id", "shard", "slot").collect()
    again = shuffle_into_shards(rows.repartition(5), 7, "doc_id", rows_per_block=50).select("doc_id", "shard", "slot")
    sizes = Counter(r.shard for r in got)
    assert len(got) == 1000 + len(ODD) and len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all({r.slot for r in got if r.shard == s} == set(range(n)) for s, n in sizes.items())
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got))
    assert shuffle_into_shards(documents(spark, []), 4, "doc_id").count() == 0


def test_rows_that_share_a_key_keep_their_places(spark):
    rows = spark.range(4000).selectExpr("id DIV 800 AS doc_id", "id AS other")
    runs = [{(r.other, r.shard, r.slot) for r in shuffle_into_shards(part, 5, "doc_id", rows_per_block=100).collect()}
            for part in (rows, rows.repartition(7), rows.orderBy(F.desc("other")))]
    assert runs[0] == runs[1] == runs[2] and len({(s, n) for _, s, n in runs[0]}) == 4000


def test_hypergeometric_draws():
    rng = np.random.default_rng(1)
    draws = [hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(draws) - 6) < 0.05 and abs(np.var(draws) - 20 * .3 * .7 * 80 / 99) < 0.1
    large = hypergeometric(rng, 10**11, 10**12, 10**8)
    assert abs(large - 10**8 / 11) < 10**5
    assert hypergeometric(rng, 5, 0, 3) == 3 and hypergeometric(rng, 0, 5, 3) == 0
    matrix = communication_matrix([5, 0, 100, 17], 3, 1)
    assert [sum(r) for r in matrix] == [5, 0, 100, 17] and sorted(map(sum, zip(*matrix))) == [40, 41, 41]


def test_archives_round_trip(spark):
    html = {1: None, 2: "", 3: "<p>WARC/1.1\r\n\r\nContent-Length: 5</p>", 4: "<b>größe</b>\n\n", 5: "<b>größe</b>\n\n",
            6: "x" * 100_000, 7: "<b>größe</b>\n\n"}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a.b/{i} \r\n", h) for i, h in html.items()]
                                  + [(7, "again", html[7]), (None, "lost", "lost")], "page_id long, url string, html string")
    folder = run_dir(spark, "warc-test")
    write_warc(pages, folder, captures_per_file=2)
    got = {r.page_id: r for r in captures(read_records(spark, folder)).collect()}
    assert set(got) == set(html)
    first = {1: None, 2: 1, 3: None, 4: None, 5: 4, 6: None, 7: 4}
    for i, r in got.items():
        assert r.response.refers_to == first[i]
        assert r.response.payload == ("" if first[i] else html[i] or "")
        assert r.response.payload_bytes == len((html[i] or "").encode())
        assert r.request.payload.startswith("GET ") and r.metadata.payload == f"page-id: {i}\r\n"
    write_warc(pages.limit(0), run_dir(spark, "warc-test"))


def test_archives_of_other_writers(spark, tmp_path):
    # Made-up records: two captures whose parts name each other in either direction, without optional headers.
    def record(kind: str, name: str, tied: str | None, block: str) -> str:
        link = "".join(f"WARC-Concurrent-To: <urn:uuid:{t}>\r\n" for t in tied or "")
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\n{link}"
                f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n")

    (tmp_path / "other.warc").write_text("".join([
        record("warcinfo", "i", None, "software: x"),
        record("response", "a", None, "HTTP/1.1 200 OK\r\nServer:x\r\n\r\nfirst"), record("request", "b", "a", "GET /a"),
        record("request", "c", None, "GET /c"), record("response", "d", "c", "HTTP/1.1 200 OK\r\n\r\nsecond one"),
    ]), newline="")
    got = {r.capture_id: r for r in captures(read_records(spark, str(tmp_path))).collect()}
    assert {k: (r.response.payload, r.response.payload_bytes, r.request.payload, r.page_id) for k, r in got.items()} == {
        "urn:uuid:a": ("first", 5, "GET /a", None), "urn:uuid:c": ("second one", 10, "GET /c", None)}
    assert all(len(r.response.payload_digest) == 32 for r in got.values())


    # A chain of three, and a record that names two others.
    (tmp_path / "chained.warc").write_text("".join([
        record("request", "e", None, "GET /e"), record("response", "f", "e", "HTTP/1.1 200 OK\r\n\r\nthird"),
        record("metadata", "g", "f", "note: e"), record("metadata", "j", "hk", "note: h"),
        record("request", "h", None, "GET /h"), record("response", "k", None, "HTTP/1.1 200 OK\r\n\r\nfourth")]), newline="")
    got = [(r.response.payload, r.request.payload, r.metadata and r.metadata.payload)
           for r in captures(read_records(spark, str(tmp_path))).collect()]
    assert sorted(got, key=str) == [("first", "GET /a", None), ("fourth", "GET /h", "note: h"),
                                    ("second one", "GET /c", None), ("third", "GET /e", "note: e")]


def test_large_archives_inflate_in_pieces():
    data = random.Random(2).randbytes(5 << 20) + bytes(9 << 20)
    packed = gzip.compress(data[:7 << 20]) + gzip.compress(data[7 << 20:]) + gzip.compress(b"")
    pieces = [*_inflated(packed)]
    assert b"".join(pieces) == data and max(map(len, pieces)) <= 1 << 20


def test_records_across_pieces_and_cut_archives():
    data = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n" * 3
    assert [b for _, b in parse_records(data[i:i + 7] for i in range(0, len(data), 7))] == [b"a\r\n\r\nb"] * 3
    with pytest.raises(ValueError):
        [*parse_records(iter([data[:-9]]))]


def test_token_ids_equal_the_library(spark):
    path = tokenizer_file()
    library, own = LibraryTokenizer.from_file(path), load_tokenizer(path)
    pick = random.Random(4)
    texts = [t or "" for _, t in ODD] + ["ha" * 4000, "in" * 500 + "g", "Σίσυφος ΣΑΣ it's we'll", "a\x1cb\x85c",
                                         "x<|endoftext|>y <|startoftext|>", "½ ١٢ Ⅷ é"]
    texts += ["".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(1, 900))) for _ in range(80)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == want
        assert own.decode(want) == library.decode(want, skip_special_tokens=False)
    assert "".join(own.read(own.encode("größe 漢字 <|endoftext|>ok"))) == "größe 漢字 <|endoftext|>ok "
    assert "".join(own.read(own.encode("漢")[:1])) == "�"
    got = {r.doc_id: r.ids for r in encoded(documents(spark, ODD), path).collect()}
    assert got[1] == [] and got[4] == library.encode("One two", add_special_tokens=False).ids
    assert round_trips(documents(spark, ODD), path).count() == len(ODD)


def test_pipeline_stages(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.columns == docs.columns and 0 < after.count() <= kept.count()
        kept = after
    assert corpus_pipeline.run(spark, folder).count() == kept.count()


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stages_take_odd_and_no_rows(spark, number):
    columns = ["doc_id", "text", "lang", "source", "n_chars", "n", "key", "score"]
    stage = corpus_pipeline.STAGES[number][1]
    folder = data_dir("sf0.001")
    assert stage(spark, documents(spark, []).select(columns), folder).count() == 0
    rows = documents(spark, [*ODD, (50, words(9, 50))]).select(columns)
    ids = {r.doc_id for r in stage(spark, rows, folder).collect()}
    assert 50 in ids
