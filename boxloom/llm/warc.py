"""Web pages as WARC archives, and captures put together from their records.

Archives are written by Spark's text writer: a record's block ends with the two
line breaks that the format puts between records, which is the writer's line
separator.  Each capture has a request, a response (or, for a payload stored
before, a revisit) and a metadata record; the request and the metadata name the
response in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.llm.common import join_counted, written
from boxloom.session import ship_package
from boxloom.tables import fresh_output_dir

END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 1000
BYTES_PER_FILE = 16 << 20

RECORD = "record_id string, type string, concurrent_to string, refers_to string, uri string, date string, digest string, content_type string, block binary, payload_bytes long, payload_digest string"


def _record(kind: Column, number: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record without its closing line breaks; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), number), *lines, length), F.lit(END), block)


def _urn(name: str) -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.col(name), F.lit(">"))


def write_archives(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html", date: str | None = None) -> str:
    """Write a gzipped WARC archive of ``pages`` to the shared folder and return its path.

    Of pages with equal payloads of at least 1,000 bytes the one with the largest
    key is a response; the others are revisits that refer to it and hold no
    payload.  A null payload is empty, a null address is left out, and line
    breaks in addresses are dropped.
    """
    spark = pages.sparkSession
    stamp = F.lit(date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    body = F.coalesce(F.col(html), F.lit(""))
    given = pages.select(F.col(key).cast("string").alias("page"), F.col(key).alias("key"), F.regexp_replace(url, r"[\r\n]", "").alias("url"), body.alias("html"), F.sha1(body).alias("digest"), F.octet_length(body).alias("bytes"), *[F.uuid().alias(c) for c in ("capture", "asked", "noted")])
    given = written(given, "warc")

    large = given.where(F.col("bytes") >= LEAST_REVISIT_BYTES)
    first = large.groupBy("digest").agg(F.max(F.struct("key", "capture")).alias("first"), F.count("*").alias("copies")).where(F.col("copies") > 1)
    again = join_counted(large.select("digest", "capture"), first, ["digest"], "copies", given.count()).where(F.col("capture") != F.col("first.capture"))
    again = written(again.select("capture", F.col("first.capture").alias("earlier")), "warc")

    rows = given.join(again, "capture", "left")
    revisit = F.col("earlier").isNotNull()
    response, common = _urn("capture"), {"WARC-Target-URI": F.col("url"), "WARC-Date": stamp}
    path = F.coalesce(F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*(/[^#]*)", 1), F.lit("")), F.lit("/"))
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    ask = F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    about = F.concat(F.lit("page: "), F.coalesce("page", F.lit("")))
    records = F.array(
        _record(F.lit("request"), _urn("asked"), common | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/http;msgtype=request")}, ask),
        _record(
            F.when(revisit, "revisit").otherwise("response"),
            response,
            common
            | {
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                "WARC-Refers-To": F.when(revisit, _urn("earlier")),
                "Content-Type": F.lit("application/http;msgtype=response"),
            },
            F.concat(answer, F.when(revisit, "").otherwise(F.col("html"))),
        ),
        _record(F.lit("metadata"), _urn("noted"), common | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/warc-fields")}, about),
    )
    size = given.agg(F.sum("bytes")).first()[0] or 0
    out = fresh_output_dir(spark, "warc")
    files = max(1, -(-size // BYTES_PER_FILE))
    rows.repartition(files).select(F.explode(records).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(out)
    return out


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (names in lower case) and block of each record of one archive file, gzipped or not."""
    data = memoryview(gzip.decompress(data) if bytes(data[:2]) == b"\x1f\x8b" else data)
    whole, at = data.obj, 0
    while (end := whole.find(END.encode(), at)) >= 0:
        lines = whole[at:end].decode("utf-8", "replace").strip("\r\n").split("\r\n")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start = end + len(END)
        stop = start + int(headers.get("content-length", 0))
        yield headers, data[start:stop]
        at = stop + len(END)


def _payload(headers: dict[str, str], block: memoryview) -> memoryview:
    """The block without the HTTP headers before it."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    # Headers are short: look for their end in the first part of the block before searching all of it.
    end = next((at for part in (block[:4096], block) if (at := bytes(part).find(END.encode())) >= 0), None)
    return block if end is None else block[end + len(END) :]


def read_records(spark: SparkSession, path: str, *, blocks: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``; without ``blocks`` only metadata keep theirs.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the block as it
    was read, without HTTP headers; ``digest`` is what the record claims.
    Files are read whole, so archives should be of moderate size, as written here.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(path)
    names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date", "warc-payload-digest", "content-type")
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_records(content):
                    keep = blocks or headers.get("warc-type") == "metadata"
                    payload = _payload(headers, block)
                    rows.append((*(headers.get(n) for n in names), bytes(block) if keep else None, len(payload), hashlib.sha1(payload).hexdigest()))
                yield pd.DataFrame(rows, columns=columns)

    return files.select("content").mapInPandas(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata records nested beside it.

    Records are joined through ``concurrent_to``; a capture whose request or
    metadata is missing has null there, and one with several has a row for each
    combination.  Requests and metadata without a capture are left out.
    """
    whole = F.struct(*[F.col(c) for c in records.columns])
    main = records.where(F.col("type").isin("response", "revisit")).select(F.col("record_id").alias("id"), whole.alias("capture"))
    beside = {kind: records.where(F.col("type") == kind).select(F.col("concurrent_to").alias("id"), whole.alias(kind)) for kind in ("request", "metadata")}
    return main.join(beside["request"], "id", "left").join(beside["metadata"], "id", "left").select("capture", "request", "metadata")


def field(block: Column, name: str) -> Column:
    """Value of a ``name: value`` line in the block of a metadata record; null if it has none."""
    return F.nullif(F.regexp_extract(block.cast("string"), rf"(?m)^{name}: (.*?)\r?$", 1), F.lit(""))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of each capture below ``path``.

    All is taken from the records as they were read: length and digest are
    those of the stored payload, and a revisit has those of the response that
    its ``WARC-Refers-To`` names, nulls if that one is missing.  ``refers_to``
    is the page of that response.
    """
    found = captures(written(read_records(spark, path, blocks=False), "warc"))
    facts = [F.col(f"capture.{c}").alias(c) for c in ("record_id", "type", "refers_to", "payload_bytes", "payload_digest")]
    found = written(found.select(field(F.col("metadata.block"), "page").alias("page"), *facts), "warc")

    revisits = found.where("type = 'revisit'").select("page", "type", F.coalesce("refers_to", F.lit("")).alias("earlier"))
    named = revisits.groupBy("earlier").agg(F.count("*").alias("times"))
    stored = found.select(F.col("record_id").alias("earlier"), "payload_bytes", "payload_digest", F.col("page").alias("refers_to"))
    resolved = join_counted(revisits, named.join(stored, "earlier", "left"), ["earlier"], "times", found.count())
    columns = ["page", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"]
    responses = found.where("type = 'response'").withColumn("refers_to", F.lit(None).cast("string"))
    return responses.select(columns).unionByName(resolved.select(columns))
