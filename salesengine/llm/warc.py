"""Web pages to WARC archives and back to one nested row per capture.

A capture is three records: the request, the response and metadata, tied together
by ``WARC-Concurrent-To``. A page whose payload was captured before is written as
a revisit of that capture, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.components import connected_components
from salesengine.session import materialize, run_dir
from salesengine.sources.tables import read_table

END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, concurrent_to array<string>, page_id bigint, record_type string, target_uri string, payload_bytes bigint, "
          "payload_digest string, refers_to bigint, payload string, fields map<string, string>")


def sha1_base32(text: Column) -> Column:
    """The SHA-1 of a text as 32 upper-case base-32 characters, as WARC digests are written."""
    hexadecimal = F.sha1(text.cast("binary"))
    letters = []
    for start in range(1, 41, 5):
        value = F.conv(F.substring(hexadecimal, start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1))
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def _record(kind: str | Column, name: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing blank lines; fields with a null value are left out."""
    lines = [F.concat(F.lit(f"{key}: "), value) for key, value in fields]
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
                    F.concat(F.lit("WARC-Record-ID: <"), name, F.lit(">")),
                    F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(
                        F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                    *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
        F.lit(END), block)


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
               captures_per_file: int = 10_000) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzip-compressed WARC files.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is written in full and the others as its revisits. Null html is an
    empty payload and a null url an empty one. Rows without an id are not written.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"),
        payload.alias("payload"), sha1_base32(payload).alias("digest"),
        (F.octet_length(payload) >= min_revisit_bytes).alias("shared"))
    # Stored, so that Spark knows how few they are and sends them to the pages, rather than
    # bringing all pages with one payload together.
    firsts = materialize(pages.where("shared").groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "payloads")
    pages = pages.join(firsts, "digest", "left")
    revisit = F.col("shared") & (F.col("first") < F.col("page_id"))

    def name(page: Column, part: str) -> Column:
        return F.concat(F.lit("urn:page:"), page.cast("string"), F.lit(f":{part}"))

    capture = name(F.col("page_id"), "response")
    uri, tied = ("WARC-Target-URI", F.col("url")), ("WARC-Concurrent-To", F.concat(F.lit("<"), capture, F.lit(">")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), capture,
        [uri, ("Content-Type", F.lit("application/http; msgtype=response")),
         ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
         ("WARC-Profile", F.when(revisit, _PROFILE)),
         ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), name(F.col("first"), "response"), F.lit(">"))))],
        F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))))
    request = _record("request", name(F.col("page_id"), "request"),
                      [uri, ("Content-Type", F.lit("application/http; msgtype=request")), tied],
                      F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1" + END)))
    metadata = _record("metadata", name(F.col("page_id"), "metadata"),
                       [uri, ("Content-Type", F.lit("application/warc-fields")), tied],
                       F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")))
    # Each row is written with two line ends after it, which is how a record closes.
    (pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
          .write.option("lineSep", END).option("compression", "gzip")
          .option("maxRecordsPerFile", 3 * captures_per_file).text(folder))


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of each record of a WARC stream.

    Values of a repeated field are joined by commas. Holds one record at a time. A stream that ends inside a record raises ValueError.
    """
    buffer, start = bytearray(), 0

    def fill(wanted: int) -> bool:
        nonlocal start
        while len(buffer) - start < wanted:
            chunk = next(chunks, None)
            if chunk is None:
                return False
            if start:
                del buffer[:start]
                start = 0
            buffer.extend(chunk)
        return True

    while fill(1):
        while (end := buffer.find(b"\r\n\r\n", start)) < 0:
            if not fill(len(buffer) - start + 1):
                raise ValueError("the archive ends inside a record header")
        lines = buffer[start:end].decode("utf-8", "replace").split("\r\n")
        fields: dict[str, str] = {}
        for name, _, value in (line.partition(":") for line in lines[1:]):
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        start = end + 4
        size = int(fields["content-length"])
        if not fill(size + 4):
            raise ValueError("the archive ends inside a record")
        yield fields, bytes(buffer[start:start + size])
        start += size + 4


def _inflated(data: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, or of a plain file, in pieces."""
    if data[:2] != b"\x1f\x8b":
        yield data
        return
    # What is left of the input is copied at each call, so it gets little at a time.
    inputs = (data[i:i + step] for i in range(0, len(data), step))
    member, rest = zlib.decompressobj(wbits=31), b""
    while rest or (rest := next(inputs, b"")):
        if member.eof:
            member = zlib.decompressobj(wbits=31)
        if piece := member.decompress(rest, step):
            yield piece
        rest = member.unused_data if member.eof else member.unconsumed_tail


def _page(name: str | None) -> int | None:
    """The page id in a record id that ``write_warc`` made; None for any other."""
    found = re.fullmatch(r"urn:page:(-?\d+):\w+", name or "")
    return int(found[1]) if found else None


def _http(block: bytes) -> tuple[dict[bytes, bytes], bytes]:
    """Header fields, in lower case, and payload of a response; other protocols have no header."""
    if not block.startswith(b"HTTP/"):
        return {}, block
    head, _, payload = block.partition(b"\r\n\r\n")
    parts = (line.lower().partition(b":") for line in head.split(b"\r\n")[1:])
    return {key.strip(): value.strip() for key, _, value in parts}, payload


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder; see ``RECORD`` for the columns.

    ``record_id`` and ``concurrent_to`` (a list) hold identifiers without brackets.
    ``page_id`` and ``refers_to`` are page ids, and null in archives that ``write_warc``
    did not write. A response without a length or digest in its headers gets those of its
    payload. A payload that does not match its SHA-1 raises ValueError, unless it is
    stored in a transfer encoding, which digests may leave out.
    """
    names = [field.split()[0] for field in RECORD.replace("map<string, string>", "map").split(", ")]
    types = [pa.string(), pa.list_(pa.string()), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(),
             pa.map_(pa.string(), pa.string())]
    schema = pa.schema(list(zip(names, types)))

    def row(fields: dict[str, str], block: bytes) -> tuple:
        kind = fields["warc-type"]
        own, refers = (fields[name].strip("<>") if name in fields else None
                       for name in ("warc-record-id", "warc-refers-to"))
        tied = [name.strip(" <>") for name in fields.get("warc-concurrent-to", "").split(",") if name]
        start = (own, tied, _page(tied[0] if tied else own), kind, fields.get("warc-target-uri"))
        if kind not in ("response", "revisit"):
            return (*start, None, None, None, block.decode("utf-8", "replace"), [*fields.items()])
        http, payload = _http(block)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        size = int(http[b"content-length"]) if http.get(b"content-length", b"").isdigit() else None
        if kind == "response":
            computed = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            sha1 = digest is not None and re.fullmatch("[A-Z2-7]{32}", digest)
            if sha1 and digest != computed and b"transfer-encoding" not in http:
                raise ValueError(f"damaged payload in {own}")
            digest, size = digest or computed, len(payload) if size is None else size
        return (*start, size, digest, _page(refers), payload.decode("utf-8", "replace"), [*fields.items()])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for content in batch.column(0):
                for fields, block in parse_records(_inflated(content.as_py())):
                    rows.append(row(fields, block))
                    held += len(block)
                    if held > 1 << 24 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def _capture_ids(records: DataFrame) -> DataFrame | None:
    """``record_id`` and ``capture_id`` of records that are tied in chains or several ways; None if none are."""
    ties = materialize(records.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b")).distinct(), "ties")
    several = ties.groupBy("a").count().where("count > 1").select("a")
    chained = ties.join(ties.select(F.col("a").alias("b")), "b", "left_semi").select("a")
    if several.unionByName(chained).isEmpty():
        return None
    return connected_components(ties).select(F.col("node").alias("record_id"), F.col("component").alias("capture_id"))


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, ``page_id`` and its ``response``, ``request`` and ``metadata`` records.

    The records of a capture name each other in ``WARC-Concurrent-To``: all one of them, in
    a chain, or in any other way that ties them together. ``capture_id`` is the identifier of
    one of them. The response part also holds revisits. A part that the archives lack is
    null, and of records written twice one is taken. Records of other types, such as
    ``warcinfo``, belong to no capture.

    Columns that are not needed can be left out of ``records``, so that payloads don't move.
    The identifiers are read first, so store the records if reading them is slow.
    """
    kinds = ("response", "revisit", "request", "metadata")

    def part(*kinds: str) -> Column:
        columns = [F.map_entries(c).alias(c) if c == "fields" else F.col(c) for c in own if c != "page_id"]
        return F.max(F.when(F.col("record_type").isin(*kinds), F.struct(*columns)))

    own, records = records.columns, records.where(F.col("record_type").isin(*kinds))
    tied = _capture_ids(records)
    if tied is None:
        records = records.withColumn("capture_id", F.coalesce(F.try_element_at("concurrent_to", F.lit(1)), "record_id"))
    else:
        records = records.join(tied, "record_id", "left").withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    return records.groupBy("capture_id").agg(
        F.max("page_id").alias("page_id"), part("response", "revisit").alias("response"),
        part("request").alias("request"), part("metadata").alias("metadata"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's response."""
    folder = run_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    found = captures(materialize(read_records(spark, folder).drop("payload", "fields"), "records"))
    return found.select("page_id", "response.payload_bytes", "response.payload_digest",
                        "response.record_type", "response.refers_to")
