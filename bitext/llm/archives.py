"""Web archives (WARC 1.1): writing pages to them and reading records back.

A page whose payload another page has too is written once. The page with the
smallest id gets the ``response`` record, the others a ``revisit`` that refers to
it. Payloads below a size of your choice are always written in full.

Archives have no index, and a payload may hold whole archives of its own, so a
task that starts in the middle of a file can't tell a record from a payload that
looks like one. Each task therefore reports every place that may begin a record
with the place where the next one would begin. Chains are followed inside each
block of a file first. What leads from block to block is followed from the start
of the file by pointer jumping, in a number of steps that is the logarithm of the
number of blocks. Only places on that chain are records; text between them goes
back to the payload that it was taken from.

Null html is an empty payload. Null urls are left out, and white space in urls is
written as %20. Repeated rows of the smallest id are responses each. A record
that breaks off with its file is left out, as is all that follows damage. Records
are bounded by what Spark holds in one value, 2 GB. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import slices
from bitext.operators.joins import attach
from bitext.sources.shipping import ship_by_value
from bitext.sources.workspace import fresh_dir

NEW_LINE, END = "\r\n", "\r\n\r\n"
#: What every record begins with.
NAME = "WARC/1."
#: The most bytes of a header that may lie in the next block.
HEADER = 1 << 20
PAGE = "urn:page:"

RECORD = "type string, id string, url string, refers_to string, digest string, payload_bytes long, payload binary"


# ---------------------------------------------------------------- writing


def base32_sha1(payload: str) -> Column:
    """The SHA-1 of a column in upper-case base 32: eight characters for ten
    hexadecimal digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def first_copies(pages: DataFrame, least: int) -> DataFrame:
    """``pages`` (page_id, digest, size and others) with ``first``, the smallest
    id among pages of equal digest where there are several."""
    copies = pages.where(F.col("size") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Read back from a file, the copies' size is known, and payloads are shuffled only if there are many.
    copies = tables.stored(copies.where("n > 1").select("digest", "first"), "copies")
    return attach(pages, copies, "digest", F.col("page_id"))


def record_text(date: Column) -> Column:
    """The record of a page, without the empty lines that end it."""
    again = F.col("first") < F.coalesce("page_id", F.lit(2**63 - 1))
    again = F.coalesce(again, F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{NEW_LINE}Content-Type: text/html; charset=utf-8{NEW_LINE}Content-Length: "), "size", F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    return F.concat_ws(
        NEW_LINE,
        F.lit(NAME + "1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")),
        F.when(again, F.concat(F.lit(f"WARC-Refers-To: <{PAGE}"), "first", F.lit(">"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        F.lit(""),
        block,
    )


def write_archives(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives, one file for each task."""
    text = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    sized = text.withColumns({"size": F.octet_length("payload"), "digest": base32_sha1("payload")})
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX")
    first_copies(sized, least).select(record_text(date)).write.option("lineSep", END).text(path)


# ---------------------------------------------------------------- reading


def record_length(text: Column) -> Column:
    """How long a record would be that begins with ``text``, or null if none does."""
    head = F.substring_index(text.cast("string"), END, 1)
    length = F.regexp_extract(head, rf"(?is)\A{re.escape(NAME)}\d\r\n(?:.*\r\n)?content-length:[ \t]*(\d{{1,18}})[ \t]*(?:\r\n|\z)", 1)
    return F.when(begins_record(text) & (length != ""), F.octet_length(head) + 2 * len(END) + F.nullif(length, F.lit("")).cast("long"))


def begins_record(text: Column) -> Column:
    return F.startswith(text, F.lit(NAME.encode()))


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place that may begin a record, and what a block has before its first:
    file, block, at (from the block's first line), and the text up to the next
    place."""
    ship_by_value("bitext")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, at, held = (0, 0), 0, b""
        for rows in slices(batches, "line"):
            found = []
            block = np.stack([rows.column(c).to_numpy() for c in ("file", "block")])
            edges = [0, *np.flatnonzero((block[:, 1:] != block[:, :-1]).any(axis=0)) + 1, len(rows)]
            for i, j in zip(edges, edges[1:]):
                if where != tuple(block[:, i].tolist()):
                    found += [(*where, at, held)] if held else []
                    where, at, held = tuple(block[:, i].tolist()), 0, b""
                lines = rows.column("line").slice(i, j - i)
                text = b"\n".join(lines.to_pylist()) + b"\n"
                ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1)
                marks = [0, *(ends - pc.binary_length(lines).to_numpy() - 1)[pc.starts_with(lines, NAME).to_numpy(zero_copy_only=False)], len(text)]
                held += text[: marks[1]]
                for start, end in zip(marks[1:], marks[2:]):
                    found += [(*where, at, held)] if held else []
                    at, held = at + len(held), text[start:end]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["file", "block", "at", "text"])
        if held:
            yield pa.RecordBatch.from_pylist([{"file": where[0], "block": where[1], "at": at, "text": held}])

    lines = spark.read.option("lineSep", "\n").text(path)
    given = lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))
    return given.mapInArrow(run, "file long, block long, at long, text binary")


def chained(found: DataFrame) -> DataFrame:
    """Where each place starts in its file, where the next record would, and
    whether the place's own text holds the record: file, block, at, start, after, whole."""
    order = Window.partitionBy("file").orderBy("block")
    size = F.octet_length("text")
    blocks = found.groupBy("file", "block").agg(F.sum(size).alias("size")).select(
        "file", "block", F.lead("block").over(order).alias("next"), (F.sum("size").over(order) - F.col("size")).alias("base")
    )
    # A header that its block cuts off goes on in the next one.
    cut = begins_record(F.col("text")) & ~F.contains("text", F.lit(END.encode()))
    rest = found.where("at = 0").select("file", F.col("block").alias("next"), F.substring("text", 1, HEADER).alias("rest"))
    mended = found.where(cut).join(blocks, ["file", "block"]).join(rest, ["file", "next"]).select(
        "file", "block", "at", record_length(F.concat("text", "rest")).alias("mended")
    )
    told = found.select("file", "block", "at", size.alias("size"), record_length(F.col("text")).alias("length"))
    start, length = F.col("base") + F.col("at"), F.coalesce("mended", "length", F.lit(0))
    rows = told.join(blocks.select("file", "block", "base"), ["file", "block"]).join(mended, ["file", "block", "at"], "left")
    return rows.select("file", "block", "at", start.alias("start"), (start + length).alias("after"), ((length > 0) & (length <= F.col("size"))).alias("whole"))


def last_in_block(start: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each place, the last one of its chain; ``start`` is sorted."""
    to = np.minimum(np.searchsorted(start, after), len(start) - 1)
    to = np.where(start[to] == after, to, np.arange(len(start)))
    while (to[to] != to).any():
        to = to[to]
    return to


def chain_hops(places: DataFrame) -> DataFrame:
    """file, start and after: where the chain from each place leaves the block."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("start")
        start, after = rows["start"].to_numpy(), rows["after"].to_numpy()
        return pa.table({"file": rows["file"], "start": start, "after": after[last_in_block(start, after)]})

    ship_by_value("bitext")
    return places.select("file", "block", "start", "after").groupBy("file", "block").applyInArrow(run, "file long, start long, after long")


def reached(hops: DataFrame) -> DataFrame:
    """The places where the chain from each file's start enters a block: file, start."""
    begin = hops.where("start = 0").select("file", "start")
    entries = hops.join(hops.select("file", F.col("after").alias("start")).union(begin).distinct(), ["file", "start"], "left_semi")
    hops, found = tables.stored(entries, "hops"), tables.stored(begin, "entries")
    while True:
        further = found.join(hops, ["file", "start"]).select("file", F.col("after").alias("start")).join(hops, ["file", "start"], "left_semi")
        new = tables.stored(further.join(found, ["file", "start"], "left_anti"), "entries")
        if new.isEmpty():
            return found
        found = found.union(new)
        far = hops.select("file", F.col("start").alias("after"), F.col("after").alias("far"))
        hops = tables.stored(hops.join(far, ["file", "after"], "left").select("file", "start", F.coalesce("far", "after").alias("after")), "hops")


def scattered(places: DataFrame, hops: DataFrame, entries: DataFrame) -> DataFrame:
    """The places that are no record in one piece: file, block, at, and the end
    of the record that they are part of, null for none."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("start")
        start, after = rows["start"].to_numpy(), rows["after"].to_numpy()
        here = entry = rows["entry"][0].as_py()
        end = np.where(start < (-1 if entry is None else entry), entry or 0, -1)
        record = np.zeros(len(start), bool)
        while here is not None:
            i = int(np.searchsorted(start, here))
            if i == len(start) or start[i] != here or after[i] <= here:
                break
            here = int(after[i])
            end[i : np.searchsorted(start, here)] = here
            record[i] = True
        kept = pa.table({"file": rows["file"], "block": rows["block"], "at": rows["at"], "end": pa.array(end, mask=end < 0)})
        return kept.filter(pa.array(~(record & rows["whole"].to_numpy())))

    ship_by_value("bitext")
    own = places.join(entries.withColumn("entry", F.col("start")), ["file", "start"], "left").groupBy("file", "block").agg(F.min("entry").alias("entry"))
    later = Window.partitionBy("file").orderBy("block").rowsBetween(0, Window.unboundedFollowing)
    end = hops.join(entries, ["file", "start"]).groupBy("file").agg(F.max("after").alias("end"))
    own = own.join(end, "file", "left").select("file", "block", F.coalesce(F.first("entry", ignorenulls=True).over(later), "end").alias("entry"))
    return places.join(own, ["file", "block"]).groupBy("file", "block").applyInArrow(run, "file long, block long, at long, end long")


def parsed(texts: DataFrame) -> DataFrame:
    """The records that the ``text`` of each row begins with."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = []
            for text in rows.column("text").to_pylist():
                head, _, block = text.partition(b"\r\n\r\n")
                fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
                size = int(fields["content-length"])
                if size > len(block):
                    continue
                http, _, payload = block[:size].partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block[:size])
                told = re.search(rb"\r\ncontent-length:[ \t]*(\d+)", http, re.I)
                names = (fields.get(k) for k in ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to", "warc-payload-digest"))
                found.append((*names, int(told[1]) if told else len(payload), payload))
            columns = list(zip(*found)) or [()] * 7
            kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in RECORD.split(", ")])

    ship_by_value("bitext")
    return texts.select("text").mapInArrow(run, RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: type, id, url, refers_to,
    digest, payload_bytes and payload. Revisits have no payload of their own, but
    the size and the digest of the one they stand for."""
    found = tables.stored(candidates(spark, path), "places", compression="zstd")
    places = tables.stored(chained(found), "chain")
    hops = tables.stored(chain_hops(places), "hops")
    parts = tables.stored(scattered(places, hops, reached(hops)), "parts")
    whole = found.join(parts, ["file", "block", "at"], "left_anti")
    pieces = found.join(parts.where("end is not null"), ["file", "block", "at"]).groupBy("file", "end")
    joined = F.aggregate("pieces", F.lit(b""), lambda done, p: F.concat(done, p["text"]))
    texts = pieces.agg(F.sort_array(F.collect_list(F.struct("block", "at", "text"))).alias("pieces")).select(joined)
    return parsed(whole.select("text").union(texts))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``pages`` table to archives and report what they hold."""
    path = fresh_dir(spark, "llm", "archives")
    write_archives(tables.read(spark, sf_dir, "pages"), path)
    records = read_archives(spark, path)
    number = {name: F.regexp_extract(name, f"{PAGE}(-?[0-9]+)", 1) for name in ("id", "refers_to")}
    return records.select(
        F.expr("try_cast(regexp_extract(id, '-?[0-9]+', 0) as long)").alias("page_id"),
        "payload_bytes",
        F.when(F.col("type") == "revisit", F.regexp_replace("digest", "^sha1:", "")).otherwise(base32_sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", number["refers_to"].cast("long")).alias("refers_to"),
    )
