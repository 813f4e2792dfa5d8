"""Web pages as WARC archives in which equal payloads are stored once.

Payload digests are shuffled without the pages. Each page that repeats an
earlier payload becomes a *revisit* record: fresh headers that name the
original response, and no payload. Archives are written and read by Spark's
text source, so they can lie in any store that Spark knows, and a lost task is
simply written again.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, written
from ledgerlake.session import run_dir

#: Smaller payloads are stored again: a revisit record would save nothing.
MIN_BYTES = 100
GAP = "\r\n\r\n"


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``pages`` with ``payload_digest`` and ``refers_to``: the smallest id with the same payload, null for that page itself."""
    digest = F.sha2(F.coalesce(html_col, F.lit("")).cast("binary"), 256)
    pages = pages.drop("payload_digest", "refers_to").withColumn("payload_digest", digest)
    originals = written(pages.where((F.octet_length(html_col) >= MIN_BYTES) & F.col(id_col).isNotNull()).groupBy("payload_digest")
                        .agg(F.min(id_col).alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    return pages.join(originals, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("refers_to").eqNullSafe(F.col(id_col)), F.col("refers_to")))


def _boundary(archive_id: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive_id}>\r\n"


def write_archives(pages: DataFrame, path: str, archive_id: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each page to new files under ``path``.

    ``archive_id``, a new UUID, stands in every record; readers find records by
    it whatever the payloads hold. Null payloads are empty. Control characters
    and blanks in addresses are percent-encoded; a page without one goes by its id.
    """
    html = F.coalesce(html_col, F.lit(""))
    name = lambda c: F.concat(F.lit("urn:x-page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit(GAP))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, html)).otherwise(http)
    revisit = F.concat(F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <"), name("refers_to"), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace(F.coalesce(F.col(url_col), name(id_col)), r"[\x00-\x1F\x7F]", "%0A"), " ", "%20")
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(_boundary(archive_id) + "WARC-Type: "), F.when(F.col("refers_to").isNull(), F.lit("response")).otherwise(revisit),
        F.lit("\r\nWARC-Record-ID: <"), name(id_col), F.lit(f">\r\nWARC-Date: {now}\r\nWARC-Payload-Digest: sha256:"), F.col("payload_digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
        F.lit("\r\nWARC-Target-URI: "), url, F.lit(GAP), block)
    resolve_revisits(pages, id_col, html_col).select(record.alias("record")).write.option("lineSep", GAP).text(path)


def read_archives(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """Records of archives written under ``archive_id``; a revisit's payload is null, its size and digest are the original's."""
    rows = spark.read.option("lineSep", GAP + _boundary(archive_id)).text(path)
    head = F.substring_index("value", GAP, 1)
    field = lambda text, name: F.nullif(F.regexp_extract(text, rf"(?:^|\n){name}: <?([^\r>]*)", 1), F.lit(""))
    page = lambda name: F.expr("try_cast(substring_index({}, ':', -1) as bigint)".format(name))
    block = F.substr(F.col("value").cast("binary"), F.octet_length("head") + 5, field("head", "Content-Length").cast("int"))
    http = F.substring_index(block.cast("string"), GAP, 1)
    rows = (rows.withColumn("head", head).withColumn("block", block).withColumn("http", http)
            .withColumns({"record": field("head", "WARC-Record-ID"), "original": field("head", "WARC-Refers-To"), "record_type": field("head", "WARC-Type")}))
    payload = F.when(F.col("record_type") == "response", F.substr("block", F.octet_length("http") + 5))
    return rows.select(page("record").alias("page_id"), field("head", "WARC-Target-URI").alias("url"), "record_type", page("original").alias("refers_to"),
                       field("http", "Content-Length").cast("long").alias("payload_bytes"),
                       F.substring_index(field("head", "WARC-Payload-Digest"), ":", -1).alias("payload_digest"), payload.alias("payload"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages, reads the archives back and reports each record; sizes and digests of responses are those of what was read."""
    path, archive_id = run_dir(spark, "archives"), str(uuid.uuid4())
    write_archives(read(spark, root, "pages").select("page_id", "url", "html"), path, archive_id)
    found = F.col("payload").isNotNull()
    return read_archives(spark, path, archive_id).select(
        "page_id", F.when(found, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(found, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
