"""WARC archives: framing pages as records, writing and reading archive files, and auditing copies of them."""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import materialize

PAGES_PER_ARCHIVE = 1000
RECORD_END = "\r\n\r\n"
RECORD_ID = r"(?i)\r\nWARC-Record-ID:\s*<([^>\r\n]*)>"
RECORD_SCHEMA = "archive string, offset long, record binary"
#: Bytes of an archive that one lowest node of the hash tree covers, and children of every higher node.
LEAF_BYTES = 1 << 20
FAN_OUT = 16


def page_records(pages: DataFrame, date: str) -> DataFrame:
    """(archive, position, record): every page as the text of a WARC response record.

    Null urls and bodies are written as empty.  ``date`` is the crawl date in
    WARC form, such as 2024-01-31T00:00:00Z.
    """
    body = F.coalesce("html", F.lit(""))
    name = F.sha2(F.concat_ws("\n", F.col("page_id").cast("string"), "url"), 256)
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:sha256:"), name, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.lit(f"WARC-Date: {date}"),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    return pages.select(
        F.format_string("pages-%08d", F.floor(F.col("page_id") / PAGES_PER_ARCHIVE)).alias("archive"),
        F.col("page_id").alias("position"),
        F.concat(head, F.lit(RECORD_END), body).alias("record"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """One gzipped file per archive below ``path``, its records in the order of their position."""
    (
        records.repartition("archive")
        .sortWithinPartitions("archive", "position")
        .select("archive", "record")
        .write.partitionBy("archive")
        .text(path, compression="gzip", lineSep=RECORD_END)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(archive, offset, record) of every record below ``path``, gzipped or not.

    ``offset`` counts unpacked bytes.  A damaged length is survived by
    searching for the next record head; bytes in between count as part of the
    record before.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                archive = name.rpartition("archive=")[2].partition("/")[0] if "archive=" in name else name.rpartition("/")[2]
                spans = list(record_spans(data))
                yield pd.DataFrame(
                    {"archive": archive, "offset": [a for a, _ in spans], "record": [data[a:b] for a, b in spans]}
                )

    return files.mapInPandas(parse, RECORD_SCHEMA)


def record_spans(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of each record."""
    start, end = 0, RECORD_END.encode()
    while start < len(data):
        head = data.find(end, start)
        fields = data[start : head if head >= 0 else len(data)].split(b"\r\n")
        length = next((f.partition(b":")[2].strip() for f in fields if f.lower().startswith(b"content-length:")), b"")
        stop = head + len(end) + int(length) + len(end) if head >= 0 and length.isdigit() else len(data) + 1
        if stop != len(data) and data[stop : stop + 5] != b"WARC/":
            found = data.find(end + b"WARC/", start)
            stop = found + len(end) if found >= 0 else len(data)
        yield start, stop
        start = stop


def fixity_audit(first: DataFrame, second: DataFrame, moved: bool = False) -> DataFrame:
    """(archive, record_id, finding, first_offset, second_offset, first_sha256, second_sha256) of every record that differs between two copies.

    Both copies hold (archive, offset, record); other columns are ignored.
    Records are hashed once; ranges of offsets are hashed into a tree per
    archive and copy.  Roots are compared first, and only the children of
    nodes that differ are looked at further down.  Below the lowest such nodes
    records are matched by content and then by their WARC-Record-ID, so a
    record that lost bytes does not make those behind it differ.

    ``finding`` is 'changed', 'only in first' or 'only in second'; offset and
    hash are null for the copy without the record.  With ``moved``, equal
    records at another offset are listed too, as 'moved'.  A record whose id
    is damaged counts as one that only the first and one that only the second
    copy has; records without id go by their offset.  Null records and
    archive names are like empty ones, a null offset is like 0, and equal
    copies give no rows.
    """
    head = F.substring_index(F.col("record").cast("string"), RECORD_END, 1)
    hashed = [
        side.select(
            F.lit(n).alias("copy"),
            F.coalesce("archive", F.lit("")).alias("archive"),
            F.coalesce("offset", F.lit(0)).alias("at"),
            F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"),
            F.nullif(F.regexp_extract(head, RECORD_ID, 1), F.lit("")).alias("record_id"),
        )
        for n, side in enumerate((first, second))
    ]
    levels = [materialize(hashed[0].unionByName(hashed[1]))]
    top, width = levels[0].agg(F.max("at")).first()[0] or 0, LEAF_BYTES
    while True:
        levels.append(materialize(_parents(levels[-1], width)))
        top //= width
        if not top:
            break
        width = FAN_OUT
    differing = _differing(levels[-1])
    for level in reversed(levels[1:-1]):
        differing = _differing(_below(level, differing, FAN_OUT))
    return _matched(_below(levels[0], differing, LEAF_BYTES), moved)


def _below(level: DataFrame, differing: DataFrame, width: int) -> DataFrame:
    """The nodes of a level whose parents differ."""
    parents = differing.select("archive", F.col("at").alias("parent"))
    return level.withColumn("parent", _range(width)).join(parents, ["archive", "parent"], "left_semi")


def _matched(records: DataFrame, moved: bool) -> DataFrame:
    """Pairs of records of the two copies that are not the same, from (copy, archive, at, hash, record_id).

    No window is larger than one archive.
    """
    name = F.coalesce("record_id", F.col("at").cast("string"))

    def paired(rows: DataFrame, *keys: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy("copy", "archive", *keys).orderBy("at"))
        sides = [F.max(F.when(F.col("copy") == n, F.struct("at", "hash"))).alias(side) for n, side in enumerate(("first", "second"))]
        return rows.withColumn("nth", nth).groupBy("archive", *keys, "nth").agg(F.max("record_id").alias("id"), *sides)

    same = paired(records, "hash")
    alone = same.where("first is null or second is null").select(
        "archive",
        F.col("id").alias("record_id"),
        F.when(F.col("first").isNull(), 1).otherwise(0).alias("copy"),
        F.explode(F.array(F.coalesce("first", "second"))).alias("one"),
    )
    found = paired(alone.select("archive", "record_id", "copy", "one.*").withColumn("name", name), "name").withColumn(
        "finding",
        F.when(F.col("first").isNull(), "only in second").when(F.col("second").isNull(), "only in first").otherwise("changed"),
    )
    if moved:
        found = found.unionByName(
            same.where("first.at <> second.at").withColumn("finding", F.lit("moved")), allowMissingColumns=True
        )
    return found.select(
        "archive",
        F.col("id").alias("record_id"),
        "finding",
        F.col("first.at").alias("first_offset"),
        F.col("second.at").alias("second_offset"),
        F.col("first.hash").alias("first_sha256"),
        F.col("second.hash").alias("second_sha256"),
    )


def _range(width: int) -> Column:
    return F.floor(F.col("at") / width).cast("long")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """A node for each range of offsets, its hash taken over the offsets and hashes below it in order."""
    children = F.array_sort(F.collect_list(F.concat_ws(":", F.lpad(F.col("at").cast("string"), 20, "0"), "hash")))
    return (
        nodes.groupBy("copy", "archive", _range(width).alias("at"))
        .agg(F.sha2(F.array_join(children, "\n"), 256).alias("hash"))
    )


def _differing(nodes: DataFrame) -> DataFrame:
    """(archive, at) of the nodes whose hash differs between the copies, or that only one has."""
    sides = [F.max(F.when(F.col("copy") == n, F.col("hash"))) for n in (0, 1)]
    return nodes.groupBy("archive", "at").agg(sides[0].eqNullSafe(sides[1]).alias("equal")).where("not equal").select("archive", "at")
