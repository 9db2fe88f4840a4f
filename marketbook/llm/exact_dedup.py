"""Exact duplicates against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest, so that
each new load meets it in a sort-merge join that reads the index without moving it.
Texts are equal when their bytes are; null counts as the empty text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.llm.text import keep_once
from marketbook.session import materialize, run_dir

_LEAST_BUCKETS = 64
_BUCKET_TEXTS = 4_000_000  # some 200 MB of digests and ids


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


def bucket_count(texts: int) -> int:
    """Buckets for an index of this many texts: a power of two, four million texts or fewer in each."""
    return max(_LEAST_BUCKETS, 1 << (-(-texts // _BUCKET_TEXTS) - 1).bit_length())


def _buckets_of(spark: SparkSession, table: str) -> int:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return int(details.where("col_name = 'Num Buckets'").first()["data_type"])


@contextmanager
def temporary_index(spark: SparkSession) -> Iterator[dict[str, str]]:
    """``table`` and ``path`` of an index for a single run; the table is dropped at the end."""
    table = f"text_digests_{uuid.uuid4().hex}"
    try:
        yield {"table": table, "path": run_dir(spark, "digest-index")}
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def add_to_index(
    groups: DataFrame, table: str, path: str | None = None, expected_texts: int | None = None
) -> DataFrame:
    """Append the digests that ``table`` lacks and return the index.

    ``groups`` has one row (``digest``, ``keep_id``) per digest.  The table is
    created empty when it does not exist, at ``path`` if given, so that the first load
    takes the same way as all later ones.  Adding the same rows again appends
    nothing, so an interrupted load can be repeated.

    A join with the index runs in one task per bucket.  Their number is fixed when the
    table is created, see ``bucket_count``: name the texts that the index will hold in
    the end as ``expected_texts``; by default it is sized for the first load.
    """
    spark = groups.sparkSession
    rows = groups.select("digest", "keep_id")
    exists = spark.catalog.tableExists(table)
    buckets = _buckets_of(spark, table) if exists else bucket_count(expected_texts or groups.count())
    bucketed = lambda df: (
        df.write.format("parquet").bucketBy(buckets, "digest").sortBy("digest").mode("append")
    )
    if not exists:
        writer = bucketed(spark.createDataFrame([], rows.schema))
        (writer.option("path", path) if path else writer).saveAsTable(table)
    new = rows.join(spark.table(table).hint("merge"), "digest", "left_anti")
    # A bucket's rows in one file.
    bucketed(new.repartition(F.pmod(F.hash("digest"), F.lit(buckets)))).saveAsTable(table)
    return spark.table(table)


def deduplicate(
    docs: DataFrame,
    table: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    path: str | None = None,
    expected_texts: int | None = None,
) -> DataFrame:
    """Say for every row which row of equal text stays, and remember new texts in ``table``.

    Returns ``id_col``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text),
    ``kept`` and ``text_sha256``.  Of equal texts new to the index the largest id
    stays; a text that an earlier load brought keeps that load's row.  Null ids
    never stay unless their whole group has none (then ``keep_id`` is null and
    ``kept`` is true).  An empty table gives no rows.  ``expected_texts`` sizes a new
    index, see ``add_to_index``.
    """
    run = run_dir(docs.sparkSession, "digests")
    digests = materialize(
        docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), f"{run}/rows"
    )
    groups = materialize(
        digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        f"{run}/groups",
    )
    index = add_to_index(groups, table, path, expected_texts)
    # Written once, so that Spark can split the join below on a text with very many copies.
    decided = materialize(
        groups.select("digest", "group_size").join(index.hint("merge"), "digest"), f"{run}/decided"
    )
    return digests.join(decided, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame,
    table: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    path: str | None = None,
    expected_texts: int | None = None,
) -> DataFrame:
    """Keep one row of every text that is new to ``table``, columns unchanged.

    It is the one ``deduplicate`` names; of rows that repeat id and text one stays.
    """
    name = lambda digest: F.struct(F.col(id_col).alias("id"), digest.alias("digest")).alias("name")
    rows = docs.select(F.struct("*").alias("row"), name(text_digest(F.col(text_col))))
    decided = deduplicate(docs, table, id_col, text_col, path, expected_texts)
    return keep_once(
        rows, decided.select(name(F.unhex("text_sha256")), "kept"), run_dir(docs.sparkSession, "distinct")
    )
