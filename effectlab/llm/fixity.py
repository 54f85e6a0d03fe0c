"""Fixity audit of web archives with hash trees.

A copy of an archive is described by a tree. Its leaves hash the records with their
offsets in their file, and each node above hashes sixteen neighbouring ranges. Two
copies are equal if their roots are. Where they differ, the audit goes down only the
branches with different hashes, so it reads a few nodes for each damaged record.
A record's branch follows from its id: missing or added records change no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.session import materialize

FANOUT_BITS = 4
FILE_BITS = 12  # records of 4,096 neighbouring ids form an archive file
URL_BITS = 40  # size of the ids made from urls


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Web pages as response records in WARC format: ``record_id`` and ``record``
    (bytes). A null url or body is written as an empty one. Pages without an id get a
    negative one that follows from their url, so that damage to each is located."""
    by_url = -1 - F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(url_col), F.lit(""))), 64 - URL_BITS)
    key = F.coalesce(F.col(id_col).cast("long"), by_url)
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), key.cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return pages.select(key.alias("record_id"), F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))


def hash_tree(records: DataFrame) -> tuple[DataFrame, int]:
    """The nodes (``level``, ``slot``, ``start``, ``size``, ``digest``) of a copy and
    the number of its top level. Records with the same id share a leaf."""
    rows = records.select("record_id", F.sha2("record", 256).alias("digest"), F.octet_length("record").cast("long").alias("size"))
    leaves = rows.groupBy("record_id").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("digest")).alias("digests")
    )
    file = F.shiftright("record_id", FILE_BITS)
    before = Window.partitionBy(file).orderBy("record_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    digest = F.sha2(F.concat_ws(",", F.col("n").cast("string"), "digests"), 256)
    nodes = materialize(leaves.select(F.lit(0).alias("level"), F.col("record_id").alias("slot"), start.alias("start"), "size", digest.alias("digest")))
    most = nodes.agg(F.max(F.greatest("slot", F.bitwise_not("slot")))).first()[0] or 0
    top = -(-int(most).bit_length() // FANOUT_BITS)
    whole = below = nodes
    for level in range(1, top + 1):
        child = F.struct("slot", "size", "digest")
        ranges = below.groupBy(F.shiftright("slot", FANOUT_BITS).alias("slot")).agg(
            F.min_by("start", "slot").alias("start"), F.sum("size").alias("size"), F.array_sort(F.collect_list(child)).alias("children")
        )
        text = F.transform("children", lambda c: F.concat_ws(":", c["slot"].cast("string"), c["size"].cast("string"), c["digest"]))
        below = materialize(ranges.select(F.lit(level).alias("level"), "slot", "start", "size", F.sha2(F.array_join(text, ","), 256).alias("digest")))
        whole = whole.unionByName(below)
    return whole, top


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which a replica differs: ``record_id``, ``damage`` (altered,
    missing or added) and the byte range (``file``, ``start``, ``size``) to fetch or
    to remove, in the original's files or, for added records, the replica's.

    Both tables hold ``record_id`` and ``record``; other columns are ignored. Equal
    copies, empty ones too, give no rows.
    """
    (ours, top), (theirs, other) = hash_tree(original), hash_tree(replica)
    top = min(top, other)  # above it, one of the trees has no nodes

    def differing(level: int, parents: DataFrame | None) -> DataFrame:
        sides = []
        for name, tree in (("a", ours), ("b", theirs)):
            nodes = tree.filter(F.col("level") == level)
            if parents is not None:
                nodes = nodes.join(parents, F.shiftright("slot", FANOUT_BITS) == parents["parent"], "left_semi")
            sides.append(nodes.select("slot", *(F.col(c).alias(f"{name}_{c}") for c in ("start", "size", "digest"))))
        return sides[0].join(sides[1], "slot", "full").filter(~F.col("a_digest").eqNullSafe(F.col("b_digest")))

    parents = None
    for level in range(top, 0, -1):
        parents = materialize(differing(level, parents).select(F.col("slot").alias("parent")))
    damage = F.when(F.col("b_digest").isNull(), "missing").when(F.col("a_digest").isNull(), "added").otherwise("altered")
    return differing(0, parents).select(
        F.col("slot").alias("record_id"), damage.alias("damage"), F.shiftright("slot", FILE_BITS).alias("file"),
        F.coalesce("a_start", "b_start").alias("start"), F.coalesce("a_size", "b_size").alias("size"),
    )
