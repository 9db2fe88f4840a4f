"""End-to-end jobs: the scheduled loads, the model build and the backup.

Each job takes its input DataFrames, the locations it writes and the run's
``as_of`` as arguments; nothing reads a clock or a global.  Every job raises on
failure instead of reporting success, and writes intermediate results to a
run folder under the shared checkpoint folder (never a machine-local folder).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbook.functions.columns import window_cutoff
from marketbook.functions.frames import align_to_schema, row_index, union_batches
from marketbook.operators.changes import CUTOFF_SQL, QUOTE_STAGE_SQL, load_audit
from marketbook.operators.dimension import stocks_owned, ticker_universe
from marketbook.operators.incremental import (
    REFRESH_DAYS,
    filter_after_mark,
    mend_quote_history,
    published_at,
    refresh_trailing_window,
)
from marketbook.operators.ledger import daily_positions, mend_trades
from marketbook.operators.returns import portfolio_returns
from marketbook.operators.staging import for_universe, info_rows, news_stage, quote_stage
from marketbook.schemas import ASSETS, NEWS, QUOTES, STOCK_INFO
from marketbook.session import materialize, run_dir
from marketbook.sinks import (
    append_by_name,
    completed_publication,
    discard,
    empty_frame,
    export_snapshot,
    mark_published,
    partitioned_by,
    publish_staged,
    read_or_empty,
    replace_snapshot,
    stage_publication,
    truncate_load,
)
from marketbook.sources.payloads import NO_FIELDS, decode_asset_catalog, decode_info_fields


class EmptyBatchError(RuntimeError):
    """Raised when a load would publish an empty batch; the target is left unchanged."""


@dataclass
class LoadResult:
    """What a load wrote: the published table and its side reports."""

    table: DataFrame
    rows_written: int | None
    failed: DataFrame | None = None
    audit: DataFrame | None = None


def _missing_keys(universe: DataFrame, rows: DataFrame) -> DataFrame:
    return universe.join(rows.select("ticker").distinct(), "ticker", "left_anti")


def load_assets(pages: DataFrame, target: str, fields: T.StructType = NO_FIELDS) -> LoadResult:
    """Weekly catalogue load: decode the landed pages and replace the asset snapshot.

    ``index`` is a dense 0-based row number; ``fields`` names further fields of an
    entry to store.  Fails, leaving ``target``
    untouched, when no page yields an asset.
    """
    spark = pages.sparkSession
    work = run_dir(spark, "load_assets")
    decoded = materialize(decode_asset_catalog(pages, fields).drop("page"), f"{work}/decoded")
    if decoded.isEmpty():
        raise EmptyBatchError("no catalogue page parsed; assets snapshot left unchanged")
    replace_snapshot(align_to_schema(row_index(decoded, "index"), T.StructType(ASSETS.fields + fields.fields)), target)
    return LoadResult(spark.read.parquet(target), None)


def load_stock_info(
    assets: DataFrame, landed: DataFrame, target: str, fields: T.StructType = NO_FIELDS
) -> LoadResult:
    """Monthly attribute load: decode info responses of the universe, replace the snapshot.

    ``fields`` names further fields of a result to store, such as industry or address.
    ``failed`` lists universe tickers that gave no rows.  Fails, leaving
    ``target`` untouched, when no ticker gives a row.
    """
    spark = assets.sparkSession
    work = run_dir(spark, "load_stock_info")
    decoded = materialize(info_rows(assets, landed, fields), f"{work}/decoded")
    if decoded.isEmpty():
        raise EmptyBatchError("no info response decoded; stock_info left unchanged")
    replace_snapshot(align_to_schema(row_index(decoded, "index"), T.StructType(STOCK_INFO.fields + fields.fields)), target)
    failed = _missing_keys(ticker_universe(assets), decoded)
    return LoadResult(spark.read.parquet(target), None, failed=failed)


def load_info_fields(assets: DataFrame, landed: DataFrame, target: str) -> LoadResult:
    """Monthly attribute load that keeps every field sent, one row per field.

    Replaces the field table at ``target``.  Fails, leaving it untouched, when no
    ticker of the universe gives a row.
    """
    spark = assets.sparkSession
    universe = ticker_universe(assets)
    decoded = materialize(
        decode_info_fields(for_universe(landed, universe)), f"{run_dir(spark, 'load_info_fields')}/decoded"
    )
    if decoded.isEmpty():
        raise EmptyBatchError("no info response decoded; the field table is left unchanged")
    replace_snapshot(decoded, target)
    return LoadResult(spark.read.parquet(target), None, failed=_missing_keys(universe, decoded))


def clean_ledger(transac: DataFrame, clean: str, quarantine: str) -> LoadResult:
    """Write the trades fit for the models to ``clean`` and the others to ``quarantine``.

    Both tables keep the ``fault`` column of :func:`mend_trades`.  The result holds all
    rows as written, and as ``audit`` the number of rows per fault.
    """
    spark = transac.sparkSession
    mended = materialize(mend_trades(transac), f"{run_dir(spark, 'clean_ledger')}/mended")
    replace_snapshot(mended.where("fault IS NULL"), clean)
    replace_snapshot(mended.where("fault IS NOT NULL"), quarantine)
    written = spark.read.parquet(clean).unionByName(spark.read.parquet(quarantine))
    return LoadResult(written, None, audit=written.groupBy("fault").agg(F.count(F.lit(1)).alias("rows")))


QUOTE_PARTITION = "month"


_BY_MONTH = T.StructType([*QUOTES.fields, T.StructField(QUOTE_PARTITION, T.DateType())])


def _month_of(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


_FILES_PER_MONTH = 8


def _month_layout(df: DataFrame) -> DataFrame:
    """Add the month partition column and bring each month's tickers together.

    A month is written as a few files, each with its share of the tickers in order,
    which tightens the files' min/max statistics for ticker filters.
    """
    share = F.pmod(F.xxhash64("ticker"), F.lit(_FILES_PER_MONTH))
    return (
        align_to_schema(df, QUOTES)
        .withColumn(QUOTE_PARTITION, _month_of("date"))
        .repartition(QUOTE_PARTITION, share)
        .sortWithinPartitions(QUOTE_PARTITION, "ticker", "date")
    )


def write_quote_history(df: DataFrame, target: str) -> None:
    """Write a quote history in the layout the refresh expects: partitioned by month."""
    _month_layout(df).write.mode("overwrite").partitionBy(QUOTE_PARTITION).parquet(target)


def read_quote_history(spark: SparkSession, target: str) -> DataFrame:
    """A quote history table in any layout, with the stored columns only."""
    return align_to_schema(read_or_empty(spark, target, QUOTES), QUOTES)


def _finish_quote_publication(spark: SparkSession, target: str, run_key: str) -> bool:
    """Complete the target from a copy that a stopped run staged but did not publish."""
    staged = completed_publication(spark, target, f"{run_key}|window")
    if staged is None:
        return False
    publish_staged(spark, staged, target, _BY_MONTH, QUOTE_PARTITION, dynamic=True)
    mark_published(spark, staged)
    return True


def publish_quote_refresh(
    stage: DataFrame,
    target: str,
    as_of: str | _dt.datetime,
    days: int,
    run_key: str,
    refresh=refresh_trailing_window,
) -> None:
    """Publish ``refresh(stored, stage, as_of, days)`` into the month-partitioned ``target``.

    When the target already has the month layout, only months from the cutoff's month
    on are recomputed and replaced (dynamic partition overwrite).  If one of them
    would be left with no rows, which a partial overwrite cannot express, or the
    target has another layout, the whole table is replaced.  New months are staged
    under ``run_key`` before the target is touched and deleted once they are published.
    """
    spark = stage.sparkSession
    _finish_quote_publication(spark, target, run_key)
    if partitioned_by(spark, target, QUOTE_PARTITION):
        stored = spark.read.parquet(target)
        first_month = F.trunc(F.to_date(window_cutoff(as_of, days)), "month")
        month = F.col(QUOTE_PARTITION)
        recent = stored.where(month >= first_month)
        staged = stage_publication(
            _month_layout(refresh(align_to_schema(recent, QUOTES), stage, as_of, days)),
            target,
            f"{run_key}|window",
            QUOTE_PARTITION,
        )
        window = read_or_empty(spark, staged, _BY_MONTH)
        months = window.select(QUOTE_PARTITION).distinct()
        emptied = recent.select(QUOTE_PARTITION).distinct().join(months, QUOTE_PARTITION, "left_anti")
        if emptied.isEmpty():
            publish_staged(spark, staged, target, _BY_MONTH, QUOTE_PARTITION, dynamic=True)
        else:
            older = stored.where(month.isNull() | (month < first_month))
            replace_snapshot(older.unionByName(window), target, QUOTE_PARTITION)
        discard(spark, staged)
    else:
        result = _month_layout(refresh(read_quote_history(spark, target), stage, as_of, days))
        replace_snapshot(result, target, QUOTE_PARTITION)


def load_quotes(
    assets: DataFrame,
    landed: DataFrame,
    target: str,
    stage_path: str,
    as_of: str | _dt.datetime,
    days: int = REFRESH_DAYS,
) -> LoadResult:
    """Weekly quote refresh of the table at ``target`` through a stage.

    1. If an earlier run stopped while publishing, complete the target from the copy it
       had staged.
    2. Decode the universe's responses into the stage (replacing the last one).
    3. Refuse to publish, keeping the target, when the stage is empty.
    4. Make the target its rows before ``as_of - days`` (or undated) plus the stage's
       rows from then on.

    Every run decodes the responses it is given, so a rerun with corrected responses
    publishes the corrections.  The target may be empty or missing, and may end up so.
    It is kept partitioned by month, and a weekly refresh rewrites only the one or two
    months its window touches (see :func:`publish_quote_refresh`).
    """
    spark = assets.sparkSession
    _finish_quote_publication(spark, target, "quotes")
    truncate_load(quote_stage(assets, landed, as_of), stage_path, QUOTES)
    stage = spark.read.parquet(stage_path)
    if stage.isEmpty():
        raise EmptyBatchError("quote stage is empty; stock_quotes_history left unchanged")
    failed = _missing_keys(ticker_universe(assets), stage)
    publish_quote_refresh(stage, target, as_of, days, "quotes")
    return LoadResult(read_quote_history(spark, target), None, failed=failed)


def repair_quotes(assets: DataFrame, landed: DataFrame, target: str, as_of: str | _dt.datetime) -> LoadResult:
    """Mend the whole quote history at ``target`` from the landed responses.

    Days that earlier refreshes missed are filled, late corrections are taken, and one
    bar per ticker and day stays (see :func:`mend_quote_history`).  ``audit`` has one row:
    ``days_filled``, ``days_corrected`` (another price or volume) and ``surplus_rows``, the
    stored repeats dropped.  The new table is complete before the old one is touched, and
    running the job again with the same responses changes nothing.
    """
    spark = assets.sparkSession
    _finish_quote_publication(spark, target, "quotes")
    mended = materialize(
        mend_quote_history(read_quote_history(spark, target), quote_stage(assets, landed, as_of)),
        f"{run_dir(spark, 'repair_quotes')}/mended",
    )
    values = ("close", "adjustedClose", "open", "high", "low", "volume")
    same = F.struct(*values).eqNullSafe(F.struct(*(F.col(f"replaced.{v}").alias(v) for v in values)))
    known = F.col("n_stored") > 0
    audit = mended.agg(
        F.count_if(~known).alias("days_filled"),
        F.count_if(known & ~same).alias("days_corrected"),
        F.coalesce(F.sum(F.when(known, F.col("n_stored") - 1)), F.lit(0)).alias("surplus_rows"),
    )
    replace_snapshot(_month_layout(mended), target, QUOTE_PARTITION)
    return LoadResult(read_quote_history(spark, target), None, audit=audit)


NEWS_MARK = "_mark_before"


def append_news_once(
    spark: SparkSession, new_rows: DataFrame | None, target: str, run_key: str
) -> DataFrame:
    """Append staged news rows to ``target`` exactly once, even across stops.

    ``new_rows`` carries the rows to append plus ``_mark_before``, the mark
    they were selected against; they are staged under ``run_key`` and then
    appended.  When rows were already staged under ``run_key`` (a run stopped
    part-way; ``new_rows`` may then be ``None``), the run resumes: every staged
    row is newer than that mark and, with a single writer, every stored row
    newer than it was appended by this run, so the rows still missing are the
    staged multiset minus those stored rows (``exceptAll``).  Returns the
    staged rows.
    """
    staged = completed_publication(spark, target, run_key)
    resuming = staged is not None
    if staged is None:
        if new_rows is None:
            raise ValueError(f"no staged news rows for run {run_key!r}")
        staged = stage_publication(new_rows, target, run_key)
    rows = spark.read.parquet(staged)
    appended = align_to_schema(rows, NEWS)
    if rows.isEmpty():
        return appended
    missing = appended
    if resuming:
        mark = rows.select(F.max(NEWS_MARK)).scalar()
        ts = published_at()
        already = align_to_schema(
            spark.read.parquet(target).where(ts.isNotNull() & (mark.isNull() | (ts > mark))),
            NEWS,
        )
        missing = materialize(
            appended.exceptAll(already), f"{run_dir(spark, 'news_append')}/missing"
        )
        if missing.isEmpty():
            return appended
    append_by_name(missing, target, NEWS)
    return appended


def load_news(assets: DataFrame, landed: DataFrame, target: str, stage_path: str) -> LoadResult:
    """Daily news load: stage the decoded batch, append what is newer than the mark.

    The stage replaces the previous one, with a 0-based ``index``.  Rows published
    after the latest publication time stored in ``target`` are appended by name; the
    stage is emptied after a successful append, and nothing is written when no row
    passes.  ``audit`` holds the stage size, rows appended and the publication marks
    before and after.

    If an earlier run stopped while appending, the rows it had staged and not yet
    appended are added first (see :func:`append_news_once`); they belong to this
    run's result, and its audit counts from the mark that run had found.
    """
    spark = assets.sparkSession
    work = run_dir(spark, "load_news")
    parts, first_mark = [], None
    stopped = completed_publication(spark, target, "news")
    if stopped is not None:
        first_mark = spark.read.parquet(stopped).agg(F.max(NEWS_MARK)).first()[0]
        parts.append(append_news_once(spark, None, target, "news"))
        mark_published(spark, stopped)
    truncate_load(row_index(news_stage(assets, landed), "index"), stage_path, NEWS)
    stage = spark.read.parquet(stage_path)
    current = align_to_schema(read_or_empty(spark, target, NEWS), NEWS)
    audit = materialize(load_audit(stage, current), f"{work}/audit")
    found = audit.first()
    if found["new_rows"]:
        mark = F.lit(found["mark_before"]).cast("timestamp_ntz")
        new_rows = align_to_schema(filter_after_mark(stage, mark), NEWS).withColumn(NEWS_MARK, mark)
        parts.append(append_news_once(spark, new_rows, target, "news"))
        mark_published(spark, completed_publication(spark, target, "news"))
    if stopped is not None:
        audit = materialize(
            load_audit(stage, current, F.lit(first_mark).cast("timestamp_ntz")), f"{work}/audit-resumed"
        )
    appended = union_batches([empty_frame(spark, NEWS), *parts])
    n = appended.count()
    if n > 0:
        truncate_load(empty_frame(spark, NEWS), stage_path, NEWS)
    return LoadResult(appended, n, audit=audit)


def build_models(
    transac: DataFrame, quotes: DataFrame, info: DataFrame, root: str
) -> DataFrame:
    """Weekly model build: positions, then returns from the written positions, then stocks.

    Each table fully replaces its previous copy under ``root``.  Returns
    ``(table_name, row_count)`` counted from the written tables.
    """
    spark = transac.sparkSession
    base = root.rstrip("/")
    replace_snapshot(daily_positions(transac, quotes), f"{base}/positions")
    positions = spark.read.parquet(f"{base}/positions")
    replace_snapshot(portfolio_returns(positions, quotes), f"{base}/returns")
    replace_snapshot(stocks_owned(info, transac), f"{base}/stocks")
    counts = [
        spark.read.parquet(f"{base}/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in ("positions", "returns", "stocks")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def backup(tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Weekly backup of stage and production tables to ``dest``; see ``export_snapshot``."""
    return export_snapshot(tables, dest)


__all__ = [
    "EmptyBatchError",
    "LoadResult",
    "backup",
    "build_models",
    "clean_ledger",
    "load_assets",
    "load_info_fields",
    "load_news",
    "load_quotes",
    "load_stock_info",
    "repair_quotes",
]


# ------------------------------------------------------------------ oracle SQL
# DuckDB statements of what the backup and the quote refresh give.

BACKED_UP_TABLES = [
    "transac",
    "assets_raw",
    "stock_info",
    "stock_quotes_history",
    "stock_news",
    "catalog_payloads",
    "quote_payloads",
    "info_payloads",
    "news_payloads",
]

EXPORT_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in BACKED_UP_TABLES
)


# The quote refresh of the landed run of 2024-07-05 18:00 with the 7-day window.
LOAD_QUOTES_SQL = f"""
SELECT date, open, high, low, close, volume, adjustedClose, ticker, loaded_at
FROM stock_quotes_history WHERE date < {CUTOFF_SQL} OR date IS NULL
UNION ALL
SELECT date, open, high, low, close, volume, adjustedClose, ticker, loaded_at
FROM ({QUOTE_STAGE_SQL}) WHERE date >= {CUTOFF_SQL}
"""
