"""Column helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbook.session import materialize

SPACES = " \t\n\x0b\f\r"  # the ASCII white space that separates words
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order, as an array; empty for a null or blank text."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(bare) > 0, F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def word_count(text: Column) -> Column:
    """Number of words of a text; zero for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def name_rows(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """Every row as one column ``row``, with its ``text`` and a ``name`` of its own.

    The name is the id and a hash of the text and of the columns ``more``, so rows that
    share an id, or have none, are told apart.  Names order by id, nulls last.
    """
    identity = F.col(id_col)
    return docs.select(
        F.struct("*").alias("row"),
        F.col(text_col).alias("text"),
        F.struct(
            identity.isNull().alias("no_id"), identity.alias("id"), F.xxhash64(text_col, *more).alias("hash")
        ).alias("name"),
    )


_BITS = 1 << 15  # in one bitmap
_MOST_BITS = 1 << 30  # in all bitmaps together, 128 MB


def split_by_names(rows: DataFrame, names: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``name`` surely is none of ``names``, and the others.

    The names set one bit each by their hash, and a row that finds its bit unset has none of
    them.  So only the rows in question, with their texts, have to meet the names in a join.
    Bitmaps have 16 bits a name and at most 128 MB, which every task can hold; when more
    names fill them up, more rows are in question, and none is lost.
    """
    wanted = min(_MOST_BITS, max(_BITS, 16 * names.count()))
    maps = 1 << max(0, (wanted - 1).bit_length() - 15)
    # Independent of the hash that deals rows out to partitions.
    place = F.pmod(F.xxhash64(F.lit("bit"), "name"), F.lit(maps * _BITS))
    bitmaps = materialize(
        names.select(place.alias("place"))
        .groupBy(F.floor(F.col("place") / _BITS).cast("long").alias("map"))
        .agg(F.bitmap_construct_agg(F.col("place") % _BITS).alias("bits")),
        f"{path}/bitmaps",
    )
    bit = F.col("_place") % _BITS
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    asked = rows.withColumn("_place", place).withColumn("map", F.floor(F.col("_place") / _BITS).cast("long"))
    found = asked.join(F.broadcast(bitmaps), "map", "left").withColumn(
        "_set", F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0, F.lit(False))
    )
    return found.where("not _set").select(*rows.columns), found.where("_set").select(*rows.columns)


def drop_named(rows: DataFrame, names: DataFrame, path: str) -> DataFrame:
    """Every ``row`` whose ``name`` is none of ``names``, with its original columns."""
    others, asked = split_by_names(rows, names, path)
    return others.unionByName(asked.join(names, "name", "left_anti")).select("row.*")


def keep_once(rows: DataFrame, verdicts: DataFrame, path: str) -> DataFrame:
    """Every ``row`` whose ``name`` is kept, one for each name, with its original columns.

    ``verdicts`` has ``name`` and ``kept`` for every row.
    """
    names = materialize(
        verdicts.groupBy("name").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1"),
        f"{path}/names",
    )
    repeated = materialize(names.where("kept").select("name"), f"{path}/repeated")
    others, asked = split_by_names(rows, names, path)
    single = others.unionByName(asked.join(names.select("name"), "name", "left_anti"))
    if not repeated.isEmpty():
        single = single.unionByName(asked.join(repeated, "name", "left_semi").dropDuplicates(["name"]))
    return single.select("row.*")
