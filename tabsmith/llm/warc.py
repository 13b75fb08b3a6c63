"""Web pages to WARC archives, and back by verifying the chain of record boundaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.session import checkpoint_root, checkpoint_round

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Most payloads with copies that are sent to every task; with more, pages are joined by digest.
BROADCAST_PAYLOADS = 200_000
#: The same for pieces of records whose payloads hold version lines.
BROADCAST_PIECES = 200_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, per_file: int = 50_000) -> None:
    """Write one WARC record for each page under ``path``, a new folder.

    Takes (page_id, url, html). Of pages with one payload of at least ``least_bytes`` bytes, that
    with the largest page_id is a response and the others are revisits that refer to it and
    store no payload; rows repeated with that page_id are responses too. Smaller payloads are
    always responses. A null html is an empty payload; a null page_id leaves its field empty and a
    null url leaves out the header. Files hold at most ``per_file`` records.
    """
    body = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", body.alias("body")).withColumn("digest", F.sha1(F.col("body").cast("binary")))
    sized = hashed.withColumn("bytes", F.octet_length("body").cast("long"))
    first = sized.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    checkpoint_root(pages.sparkSession)
    first = first.filter("n > 1").drop("n").checkpoint()
    if first.count() <= BROADCAST_PAYLOADS:
        first = F.broadcast(first)
    marked = sized.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("page_id") != F.col("first"), F.lit(False)))
    block = F.concat(F.lit(HTTP), F.when(F.col("again"), F.lit("")).otherwise(F.col("body")))
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("bytes").cast("string")),
        F.when(F.col("again"), F.concat(F.lit(f"WARC-Profile: {IDENTICAL}\r\nWARC-Refers-To: "), name(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.lit(VERSION), F.concat_ws("\r\n", *fields), F.lit(END), block)
    writer = marked.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", per_file)
    writer.text(path)


def read_archives(spark: SparkSession, path: str, payload: Callable[[Column], dict[str, Column]] | None = None) -> DataFrame:
    """Read the records of all uncompressed WARC files under ``path``.

    Returns page_id, url, record_type, refers_to, payload_bytes and payload_digest (of the full payload,
    also for revisits), and the columns that ``payload`` makes of the stored payload text, by default the text
    itself as ``payload``. They are computed where the record is read, so what is not kept is not moved.

    Tasks split the files wherever the version line occurs, in a payload or not, and state for
    each such place where a record that began there would end. Pointer jumping from the start of
    each file, with steps that double, keeps the places that a chain of records reaches. A record
    whose payload holds version lines is put together from its pieces.
    """
    checkpoint_root(spark)
    made = payload or (lambda text: {"payload": text})
    pieces = _pieces(spark, path)
    places = _places(pieces)
    true = _reachable(places)
    spans = Window.partitionBy("file").orderBy("start")
    owned = places.join(true.withColumn("record", F.col("start")), ["file", "start"], "left").select(
        "file", "block", "row", "start", "next", F.last("record", ignorenulls=True).over(spans).alias("record"), F.lead("start").over(spans).alias("after")
    )
    alone = (F.col("record") == F.col("start")) & (F.col("after").isNull() | (F.col("after") == F.col("next")))
    owned = owned.withColumn("alone", alone).checkpoint()
    whole = pieces.select("file", "block", "row", *_record(F.col("value"), made)).join(
        owned.filter("alone").select("file", "block", "row"), ["file", "block", "row"]
    )
    broken = owned.filter("not alone")
    if broken.count() <= BROADCAST_PIECES:
        broken = F.broadcast(broken)
    parts = pieces.join(broken, ["file", "block", "row"]).groupBy("file", "record")
    texts = parts.agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = texts.select(F.array_join(F.col("parts.value"), VERSION).alias("value")).select(*_record(F.col("value"), made))
    return whole.drop("file", "block", "row").unionByName(joined)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, row, value): what stands between version lines, by the part of the file it was read from.

    Spark cuts files by the cores it has when a read is planned. This read is planned here, once, so that
    every use of the pieces finds the same blocks and rows, whatever executors come or go in between.
    """
    read = spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    planned = read._jdf.queryExecution().toRdd()
    return DataFrame(spark._jsparkSession.internalCreateDataFrame(planned, read._jdf.schema(), False), spark)


def _places(pieces: DataFrame) -> DataFrame:
    """Each piece's start in its file, and where a record that starts there ends (null if none can)."""
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d{1,15})(?:\r\n|$)", 1)
    size = F.octet_length("value").cast("long") + len(VERSION)
    read = pieces.select(
        "file", "block", "row", size.alias("size"), (F.octet_length(head) + len(VERSION) + 2 * len(END) + F.try_to_number(length, F.lit("9" * 15))).cast("long").alias("length")
    )
    inside = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read.groupBy("file", "block").agg(F.sum("size").alias("sum")).select(
        "file", "block", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base")
    )
    # The text before a file's first version line is an empty piece, so its first record starts at 0.
    start = F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0)) - len(VERSION)
    placed = read.join(blocks, ["file", "block"]).withColumn("start", start).filter("start >= 0")
    return placed.select("file", "block", "row", "start", (F.col("start") + F.col("length")).alias("next")).checkpoint()


def _reachable(places: DataFrame) -> DataFrame:
    """(file, start) of the places that the chain of records from the start of each file reaches."""
    most = places.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    jumps = places.select("file", "start", "next", (F.col("start") == 0).alias("reached"))
    for _ in range(int(most).bit_length()):
        landed = jumps.filter("reached and next is not null").select("file", F.col("next").alias("start"), F.lit(True).alias("hit"))
        ahead = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = checkpoint_round(
            jumps.join(landed.distinct(), ["file", "start"], "left")
            .join(ahead, ["file", "next"], "left")
            .select("file", "start", F.col("beyond").alias("next"), (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached"))
        )
    return jumps.filter("reached").select("file", "start")


def _record(value: Column, payload: Callable[[Column], dict[str, Column]]) -> list[Column]:
    """The columns of a record, from its text after the version line."""
    head = F.substring_index(value, END, 1)
    field = lambda name, pattern: F.nullif(F.regexp_extract(head, rf"(?:^|\r\n){name}: {pattern}", 1), F.lit(""))
    block = F.substring(value, F.length(head) + len(END) + 1, F.length(value) - F.length(head) - 2 * len(END))
    body = F.substring(block, F.instr(block, END) + F.lit(len(END)), F.length(block))
    return [
        field("WARC-Record-ID", r"<urn:page:(\d*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(\d*)>").cast("long").alias("refers_to"),
        field("X-Payload-Length", r"(\d+)").cast("long").alias("payload_bytes"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("payload_digest"),
        *(column.alias(name) for name, column in payload(body).items()),
    ]
