"""Web archives: writing pages as WARC records and reading them back.

Spark's text writer and reader do the input and output, so archives may lie in
any store that Spark reaches.  The reader cuts files at every version line.
Such a line may also stand inside a payload; therefore each cut only proposes
a record and, from its header, where the next one starts.  Following these
links from the start of the file, by pointer jumping, leaves the true records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
BASE32_DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a binary column as upper-case base32: ten hexadecimal digits make eight of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + i, 10), 16, 32), 8, "0") for i in range(0, 40, 10)]
    return F.translate(F.concat(*parts), *BASE32_DIGITS)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_revisit: int = 0) -> None:
    """Write one record for each row of ``pages`` to gzip files below ``folder``, which must not exist yet.

    Of the pages with one payload of at least ``least_revisit`` bytes, that with
    the largest id is stored as a response and the others as revisits, which
    refer to it and hold no payload.  A null payload counts as empty; a null
    address is left out.  Other columns are ignored."""
    rows = pages.select(F.col(page_id).alias("page_id"), F.regexp_replace(F.col(url), r"\s+", "%20").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload").cast("binary")))
    stored = (rows.filter(F.octet_length("payload") >= least_revisit).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(BREAK), F.when(revisit, "").otherwise(F.col("payload")))
    now = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = F.concat_ws(
        "\r\n", F.concat(F.lit(VERSION), F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {now}"), F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "stored", F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("body")))
    (rows.join(stored, "digest", "left").withColumn("body", body)
     .select(F.concat(fields, F.lit(BREAK), "body").alias("value"))
     .write.option("lineSep", BREAK).option("compression", "gzip").text(folder))


def reachable(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which of the rising ``starts`` a chain of successors reaches from the first, by pointer jumping."""
    end = len(starts)
    place = np.minimum(np.searchsorted(starts, successors), end - 1)
    jump = np.append(np.where(starts[place] == successors, place, end), end)
    found = np.zeros(end + 1, bool)
    found[0] = True
    while True:
        ahead = jump[found]
        if found[ahead].all() and (jump == end).all():
            return found[:-1]
        found[ahead] = True
        jump = jump[jump]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``file, offset, header, block`` of every record in the gzip archives below ``folder``.

    ``offset`` counts uncompressed bytes; ``header`` is text without its last
    line break and ``block`` is binary.  A task holds one record at a time,
    whatever a file's size."""
    cuts = (spark.read.option("lineSep", VERSION).text(folder)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("part")))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, position = None, 0
        for batch in batches:
            offsets = []
            for name, size in zip(batch.column("file").to_pylist(), pc.binary_length(batch.column("part")).to_pylist(),
                                  strict=True):
                if name != file:
                    file, position = name, -len(VERSION)
                offsets.append(position)
                position += size + len(VERSION)
            yield batch.append_column("offset", pa.array(offsets, pa.int64()))

    head = F.substring_index(F.col("part").cast("string"), BREAK, 1)
    length = F.regexp_extract("header", r"(?im)^Content-Length:\s*(\d+)", 1)
    parts = (cuts.mapInArrow(locate, "file string, part binary, offset long").filter("offset >= 0")
             .withColumn("header", head)
             .withColumn("size", F.octet_length("header") + len(BREAK) + length.try_cast("long")))

    def owners(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("offset")
        starts = rows.column("offset").to_numpy()
        after = starts + pc.fill_null(rows.column("size"), 0).to_numpy() + len(VERSION) + len(BREAK)
        true = starts[reachable(starts, after)]
        owner = true[np.searchsorted(true, starts, "right") - 1]
        alone = np.bincount(np.searchsorted(true, owner), minlength=len(true))[np.searchsorted(true, owner)] == 1
        return pa.table({"file": rows.column("file"), "offset": starts, "owner": owner, "alone": alone})

    chains = parts.select("file", "offset", "size").groupBy("file").applyInArrow(
        owners, "file string, offset long, owner long, alone boolean")
    placed = parts.drop("header", "size").join(chains, ["file", "offset"])
    pieces = F.sort_array(F.collect_list(F.struct("offset", "part")))
    joined = (placed.filter(~F.col("alone")).groupBy("file", "owner").agg(pieces.alias("parts"))
              .select("file", F.col("owner").alias("offset"), F.aggregate(
                  F.slice("parts", 2, F.size("parts")), F.col("parts")[0]["part"],
                  lambda a, x: F.concat(a, F.lit(VERSION).cast("binary"), x["part"])).alias("part")))
    whole = placed.filter("alone").select("file", "offset", "part").union(joined)
    return whole.withColumn("header", head).select(
        "file", "offset", "header",
        F.expr(f"substring(part, octet_length(header) + {len(BREAK)} + 1, try_cast(regexp_extract(header, "
               r"'(?im)^Content-Length:\\s*(\\d+)', 1) as int))").alias("block"))


def header_field(name: str) -> Column:
    """Value of a field in a record's header; null where it is missing."""
    found = F.regexp_extract("header", rf"(?im)^{name}:\s*(.*?)\s*$", 1)
    return F.when(found != "", found)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, record_type, refers_to, url, payload_digest, payload_bytes, payload`` of every record.

    Size and digest of a response are taken from the payload that was read, those
    of a revisit, whose payload is null, from its fields."""
    page = r"<urn:page:(-?\d+)>"
    text = F.substring_index(F.col("block").cast("string"), BREAK, 1)
    payload = F.expr(f"substring(block, octet_length(http) + {len(BREAK)} + 1)")
    told = F.regexp_extract("http", r"(?im)^Content-Length:\s*(\d+)", 1)
    return (read_records(spark, folder).withColumn("http", text)
            .withColumn("record_type", header_field("WARC-Type"))
            .withColumn("payload", F.when(F.col("record_type") != "revisit", payload))
            .select(F.regexp_extract(header_field("WARC-Record-ID"), page, 1).try_cast("long").alias("page_id"),
                    "record_type",
                    F.regexp_extract(header_field("WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to"),
                    header_field("WARC-Target-URI").alias("url"),
                    F.coalesce(sha1_base32(F.col("payload")),
                               F.regexp_replace(header_field("WARC-Payload-Digest"), "^sha1:", ""))
                    .alias("payload_digest"),
                    F.coalesce(F.octet_length("payload"), told.try_cast("long")).cast("long").alias("payload_bytes"),
                    "payload"))
