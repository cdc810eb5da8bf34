"""Writing web pages to WARC archives and reading them back.

Payloads travel as rows of a record's id, a chunk number and at most
``CHUNK_BYTES`` bytes, so no step after the page table holds a large payload
whole. In the archives, the first chunk is the record itself and later ones are
continuation records, as the format provides for oversized records. Digests of
chunked payloads are carried from chunk to chunk.

Spark's text files hold the archives: each record is a row, and the line that
opens every record separates them. Payloads are also cut inside the format's
name, so that line separates nothing else. This works in every store that Spark
reaches, and a lost task leaves no half-written archive.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noiselab.llm.groups import group_totals, salt

VERSION = "WARC/1.1"
OPENING = f"{VERSION}\r\n"
CHUNK_BYTES = 1 << 20
SHORTEST_REVISITED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ["record_id", "record_type", "refers_to", "target_uri", "payload_bytes", "payload_digest"]


def _with_originals(pages: DataFrame) -> DataFrame:
    """The pages with their payload's ``digest`` and, if another record holds the same payload, that record's id as ``original``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"),
        salt("page_id")).where(F.col("bytes") >= SHORTEST_REVISITED)
    repeats = group_totals(
        digests, ["digest"], {"group_size": F.count(F.lit(1)), "original": F.min("page_id")},
        {"group_size": F.sum("group_size"), "original": F.min("original")},
    ).where("page_id != original").select("page_id", "digest", "original").distinct()
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    return rows.join(repeats, ["page_id", "digest"], "left")


def _chunks(payload: Column) -> Column:
    """The payload in parts of at most ``CHUNK_BYTES`` that don't contain the opening line; an empty one has one part."""
    def sized(part: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.octet_length(part) - 1, F.lit(0)), F.lit(CHUNK_BYTES))
        return F.transform(starts, lambda at: F.substring(part, at + 1, F.lit(CHUNK_BYTES)))

    text = payload.cast("string")
    parts = F.split(text, r"(?<=WARC/1\.)(?=1)", -1)
    return F.when(F.contains(text, F.lit(VERSION)), F.flatten(F.transform(parts, lambda p: sized(p.cast("binary"))))).otherwise(
        sized(payload))


def _uri(url: Column) -> Column:
    """The URL on one line, without an opening line at its end."""
    line = F.regexp_replace(F.regexp_replace(url, r"[\x00-\x1F\x7F]", ""), " ", "%20")
    return F.regexp_replace(line, r"WARC/1\.1$", "WARC/1%2E1")


def write_pages(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new folder.

    Records are responses, or revisits of the record with the smallest id among
    those with the same payload of ``SHORTEST_REVISITED`` bytes or more. Null
    payloads are empty, and a null URL is left out. Rows that repeat an id are
    records with the same id, and a null id is written as an empty one. Other
    columns are ignored.
    """
    def urn(page_id: Column, *chunk: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.concat_ws(":", F.coalesce(page_id.cast("string"), F.lit("")), *chunk), F.lit(">"))

    def headers(*lines: tuple[str, Column]) -> Column:
        return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in lines])

    revisit, first = F.col("original").isNotNull(), F.col("chunk") == 0
    rows = _with_originals(pages).withColumn("bytes", F.octet_length("payload")).withColumn(
        "chunks", F.when(revisit, F.array(F.lit(b""))).otherwise(_chunks(F.col("payload"))))
    rows = rows.select("page_id", "url", "digest", "original", "bytes", F.size("chunks").alias("n"),
                       F.posexplode("chunks").alias("chunk", "part"))
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\n"), headers(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes").cast("string"))), F.lit("\r\n\r\n"))).otherwise("")
    split, number = F.col("n") > 1, (F.col("chunk") + 1).cast("string")
    record = headers(
        ("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(first, urn(F.col("page_id"))).otherwise(urn(F.col("page_id"), number))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", _uri(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, urn(F.col("original")))),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Segment-Number", F.when(split, number)),
        ("WARC-Segment-Origin-ID", F.when(~first, urn(F.col("page_id")))),
        ("WARC-Segment-Total-Length", F.when(split & (F.col("chunk") + 1 == F.col("n")), F.col("bytes").cast("string"))),
        ("Content-Type", F.when(first, "application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.octet_length("part")).cast("string")))
    lines = F.concat(F.lit(OPENING).cast("binary"), record.cast("binary"), F.lit(b"\r\n\r\n"), http.cast("binary"), F.col("part"), F.lit(b"\r\n"))
    rows.select(lines.cast("string").alias("value")).write.option("lineSep", "\r\n").option("compression", compression).text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The records in a folder of archives, a row for each chunk; fails if a record is cut short.

    ``chunk`` counts a record's chunks from 0 and is null for records in one
    piece. ``payload_bytes`` and ``payload_digest`` are what the record says of
    its whole payload; ``payload`` is the chunk's own part of it.
    """
    def fields(lines: Column) -> Column:
        return F.str_to_map(lines, F.lit("\r\n"), F.lit(": "))

    def urn(name: str) -> Column:
        found = F.regexp_extract(F.col("fields")[name], "<urn:page:(.*)>", 1)
        return F.when(found != "", found)

    records = spark.read.option("lineSep", OPENING).text(path).where("value != ''").withColumn(
        "head", F.substring_index("value", "\r\n\r\n", 1)).withColumn("fields", fields(F.col("head")))
    length = F.col("fields")["Content-Length"].cast("int")
    block = F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, length)
    first = F.col("fields")["WARC-Type"] != "continuation"
    rows = records.withColumn("block", block).withColumn("block", F.when(F.octet_length("block") == length, F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("record cut short: "), "head")).cast("binary"))).withColumn(
        "http", F.when(first, F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)))
    return rows.select(
        F.when(first, urn("WARC-Record-ID")).otherwise(urn("WARC-Segment-Origin-ID")).alias("record_id"),
        (F.col("fields")["WARC-Segment-Number"].cast("long") - 1).alias("chunk"), F.col("fields")["WARC-Type"].alias("record_type"),
        urn("WARC-Refers-To").alias("refers_to"), F.col("fields")["WARC-Target-URI"].alias("target_uri"),
        fields(F.substring_index("http", "\r\n\r\n", 1))["Content-Length"].cast("long").alias("payload_bytes"),
        F.substring_index(F.col("fields")["WARC-Payload-Digest"], ":", -1).alias("payload_digest"),
        F.when(first, F.expr("substring(block, octet_length(http) + 5)")).otherwise(F.col("block")).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of a folder of archives, with the size and the digest of its whole payload.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``payload_bytes`` and ``payload_digest`` (SHA-256 in lower-case hex). Both
    are checked against what the archives hold, chunk by chunk; revisits hold no
    payload. Fails if a payload differs from its recorded digest or lacks a chunk.
    """
    chunks = read_chunks(spark, path)
    held = (F.col("record_type") == "revisit") | (
        (F.octet_length("payload") == F.col("payload_bytes")) & (F.sha2("payload", 256) == F.col("payload_digest")))
    whole = chunks.where("chunk IS NULL").withColumn("payload_digest", F.when(held, F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("payload differs from its digest: "), "record_id")).cast("string"))).select(*RECORD)
    same = ["record_id", "payload_digest", "target_uri"]
    joined = chunks.where("chunk IS NOT NULL").repartition(*same).sortWithinPartitions(*same, "chunk").mapInArrow(
        _digested, ", ".join(f"{name} {'long' if name == 'payload_bytes' else 'string'}" for name in RECORD))
    return whole.unionByName(joined)


def _digested(batches):
    """One row per record from its chunks in order; a record stored twice has each chunk twice and gives two rows."""
    types = [pa.int64() if c == "payload_bytes" else pa.string() for c in RECORD]
    record, size, digest, copies, following = None, 0, hashlib.sha256(), 0, 0

    def finished() -> list[dict]:
        if record and (record["payload_bytes"] != size or record["payload_digest"] != digest.hexdigest()):
            raise ValueError(f"the payload of record {record['record_id']} differs from its digest or lacks a chunk")
        return [record] * copies

    def result(records: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in records], t) for c, t in zip(RECORD, types)], names=RECORD)

    for batch in batches:
        done = []
        for i in range(batch.num_rows):
            chunk = batch.column("chunk")[i].as_py()
            if chunk == 0:
                row = {c: batch.column(c)[i].as_py() for c in RECORD}
                if row != record or following != 1:
                    done += finished()
                    record, size, digest, copies, following = row, 0, hashlib.sha256(), 0, 0
                copies += 1
            if chunk == following:
                payload = batch.column("payload")[i].as_buffer()
                digest.update(payload)
                size, following = size + payload.size, following + 1
        yield result(done)
    yield result(finished())
