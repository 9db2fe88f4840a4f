"""Dropping rows by name with bitmaps in front of the join."""

import pytest
from pyspark.sql import functions as F

from marketbook.llm import text


@pytest.mark.parametrize("most", [1 << 15, 1 << 30])
def test_rows_are_split_and_none_is_lost(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(text, "_MOST_BITS", most)
    rows = spark.range(40_000).select(F.struct("id").alias("row"), F.struct(F.col("id"), (F.col("id") * 7).alias("x")).alias("name"))
    names = rows.where("row.id % 5 = 0").select("name")
    others, asked = text.split_by_names(rows, names, str(tmp_path))
    assert others.count() + asked.count() == 40_000
    assert others.where("row.id % 5 = 0").isEmpty()
    full = 1 - (1 - 1 / min(most, 1 << 17)) ** 8000  # share of bits that are set
    assert abs(asked.where("row.id % 5 != 0").count() / 32_000 - full) < 0.03
    kept = text.drop_named(rows, names, str(tmp_path / "again"))
    assert kept.count() == 32_000 and kept.where("id % 5 = 0").isEmpty()


def test_no_names_leave_all_rows(spark, tmp_path):
    rows = spark.range(9).select(F.struct("id").alias("row"), F.struct("id").alias("name"))
    assert text.drop_named(rows, rows.select("name").limit(0), str(tmp_path)).count() == 9
