"""Streaming decoders, a stateful holdings aggregate and micro-batch loads.

* ``stream_decode_quotes`` / ``stream_decode_news``: stateless decode of each
  landed file into an append-only Parquet folder (exactly-once file sink).
* ``streaming_holdings``: net shares, net cost and trade count per ticker,
  kept in the state store; each micro-batch rewrites only the hash buckets of
  the tickers it changed.
* ``stream_news_after_mark``: each micro-batch appends its articles newer than
  the target's high-water mark, which therefore advances batch by batch.
* ``stream_missing_quotes``: an alarm for every ticker that falls silent for longer than
  the quote refresh can mend.
* ``stream_quote_refresh``: each micro-batch replaces, for the tickers it
  carries, their trailing window in the target.

Micro-batch loads are idempotent: replaying a batch after a failure (same
``batch_id``) appends nothing new and rewrites the same window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketbook.functions.columns import window_cutoff
from marketbook.functions.frames import align_to_schema, row_index
from marketbook.operators.incremental import REFRESH_DAYS, filter_after_mark, missing_quotes, published_at
from marketbook.operators.staging import news_stage, quote_stage
from marketbook.plans.jobs import NEWS_MARK, append_news_once, publish_quote_refresh
from marketbook.schemas import AMOUNT, NEWS
from marketbook.session import materialize, run_dir
from marketbook.sinks import (
    completed_publication,
    discard,
    empty_frame,
    partitioned_by,
    publish_once,
    read_or_empty,
)
from marketbook.sources.payloads import NEWS_COLUMNS, decode_news, decode_quote_history


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over the Parquet files landed in ``folder``.

    ``name_glob`` restricts it to matching entries (for a folder shared by several
    feeds), each a single file or a folder of files, partitioned or not;
    ``files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if not name_glob:
        return reader.parquet(folder)
    # Braces make even a plain name a pattern: a path without one has to be a folder.
    # Below a pattern, partition folders give their columns only with a base path.
    return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{{{name_glob}}}")


def _run(writer, trigger_once: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
    return query


def stream_decode_quotes(
    stream: DataFrame, output: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Decode landed quote responses into bars appended to ``output``."""
    writer = (
        decode_quote_history(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", output)
    )
    return _run(writer, trigger_once)


def stream_decode_news(
    stream: DataFrame, output: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Decode landed news responses into flat article rows appended to ``output``."""
    writer = (
        decode_news(stream)
        .select(*NEWS_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", output)
    )
    return _run(writer, trigger_once)


def holdings_aggregate(trades: DataFrame) -> DataFrame:
    """Per non-null ticker: net shares, net cost (null prices add nothing) and trades."""
    return (
        trades.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.sum("quantity").cast(T.LongType()).alias("total_quantity"),
            F.sum(F.col("quantity") * F.col("price")).cast(AMOUNT).alias("total_position"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


HOLDING_BUCKETS = 64
_BUCKET = "bucket"
HOLDINGS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_position", T.DecimalType(38, 6)),
        T.StructField("trades", T.LongType()),
    ]
)


def read_holdings(spark: SparkSession, output: str) -> DataFrame:
    """The current holdings table written by :func:`streaming_holdings`."""
    return read_or_empty(spark, output, HOLDINGS).select(HOLDINGS.names)


def streaming_holdings(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger_once: bool = True,
    buckets: int = HOLDING_BUCKETS,
) -> StreamingQuery:
    """Maintain per-ticker holdings as ledger rows arrive.

    The running sums live in the checkpointed state store (one entry per
    ticker).  In update mode each micro-batch yields only the tickers it
    changed; ``output`` is partitioned by a hash bucket of the ticker, and a
    batch rewrites only the buckets holding its tickers (dynamic partition
    overwrite), so its cost follows the batch, not the number of tickers.
    The merged buckets are staged under the batch id until they are in place, so a
    replayed batch publishes the same content.
    """

    def publish(changed: DataFrame, batch_id: int) -> None:
        if changed.isEmpty():
            return
        spark = changed.sparkSession
        key = f"holdings|{checkpoint}|{batch_id}"
        bucket = F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast(T.IntegerType())
        work = f"{run_dir(spark, 'holdings')}/changed"
        merged = rows = materialize(changed.withColumn(_BUCKET, bucket), work)
        stored = partitioned_by(spark, output, _BUCKET)
        if stored:
            kept = (
                spark.read.parquet(output)
                .join(rows.select(_BUCKET).distinct(), _BUCKET, "left_semi")
                .join(rows.select("ticker"), "ticker", "left_anti")
            )
            merged = kept.unionByName(rows)
        publish_once(merged, output, key, _BUCKET, dynamic=stored)
        discard(spark, work)

    writer = (
        holdings_aggregate(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _run(writer, trigger_once)


def stream_news_after_mark(
    stream: DataFrame,
    assets: DataFrame,
    target: str,
    appended_log: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Append each micro-batch's articles newer than the target's current mark.

    The mark is re-read from ``target`` for every batch, so it advances as
    batches land.  Each batch's rows are staged before they are appended, so
    a replayed batch appends exactly what is still missing; they are also
    written to ``appended_log/batch=n``.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_key = f"stream|{checkpoint}|{batch_id}"
        new_rows = None
        if completed_publication(spark, target, run_key) is None:
            current = read_or_empty(spark, target, NEWS)
            mark = current.select(F.max(published_at())).scalar()
            stage = row_index(news_stage(assets, batch), "index")
            new_rows = align_to_schema(filter_after_mark(stage, mark), NEWS).withColumn(
                NEWS_MARK, mark
            )
        # a replayed batch resumes from what it staged before
        appended = append_news_once(spark, new_rows, target, run_key)
        appended.write.mode("overwrite").parquet(f"{appended_log}/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return _run(writer, trigger_once)


ALARMS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("last_dt", T.DateType()),
        T.StructField("raised_dt", T.DateType()),
    ]
)
_SILENCE = T.StructType([*ALARMS.fields[:2], T.StructField("raised", T.BooleanType())])


def read_alarms(spark: SparkSession, output: str) -> DataFrame:
    """All alarms written by :func:`stream_missing_quotes`."""
    return align_to_schema(read_or_empty(spark, output, ALARMS), ALARMS)


def stream_missing_quotes(
    stream: DataFrame,
    output: str,
    state: str,
    checkpoint: str,
    days: int = REFRESH_DAYS,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Raise one alarm per ticker and gap when no bar arrives for more than ``days`` days.

    Bars arrive in order of date over all tickers; time passes with the bars of any of
    them, not with the clock, so the alarms do not depend on how the stream is cut into
    batches.  Each batch writes its alarms to ``output/batch=n`` and the tickers' last days to
    one of two folders under ``state``, reading the other, so a replayed batch writes the
    same again.
    """

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = f"{state}/{(batch_id - 1) % 2}"
        before = read_or_empty(spark, last, _SILENCE) if batch_id else empty_frame(spark, _SILENCE)
        bars = batch.where("date IS NOT NULL").select("ticker", F.to_date("date").alias("day"))
        alarms, after = missing_quotes(
            materialize(bars.distinct(), f"{run_dir(spark, 'missing_quotes')}/days"), before, days
        )
        align_to_schema(alarms, ALARMS).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        align_to_schema(after, _SILENCE).write.mode("overwrite").parquet(f"{state}/{batch_id % 2}")

    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch), trigger_once)


def refresh_tickers_window(
    target: DataFrame, stage: DataFrame, as_of: str | _dt.datetime, days: int = REFRESH_DAYS
) -> DataFrame:
    """Replace the trailing window of only the tickers present in ``stage``.

    Other tickers keep their rows: a micro-batch carries responses for some
    tickers, so it must not clear the window of the rest.
    """
    cutoff = window_cutoff(as_of, days)
    batch_tickers = stage.select("ticker").distinct().withColumn("_in_batch", F.lit(True))
    kept = (
        target.join(batch_tickers, "ticker", "left")
        .where(
            F.col("_in_batch").isNull() | F.col("date").isNull() | (F.col("date") < cutoff)
        )
        .select(*target.columns)
    )
    fresh = stage.where(F.col("date") >= cutoff).select(*target.columns)
    return kept.unionByName(fresh)


def stream_quote_refresh(
    stream: DataFrame,
    assets: DataFrame,
    target: str,
    checkpoint: str,
    as_of: str | _dt.datetime,
    days: int = REFRESH_DAYS,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Apply the trailing-window refresh to ``target`` for each micro-batch of responses.

    ``target`` is kept partitioned by month like the batch refresh; each
    batch replaces the window of the tickers it carries.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        # parsed once: the refresh reads the stage several times
        stage = materialize(
            quote_stage(assets, batch, as_of), f"{run_dir(batch.sparkSession, 'quote_batch')}/stage"
        )
        if stage.isEmpty():
            return
        # keyed by batch: a replayed batch republishes what it staged before
        publish_quote_refresh(
            stage, target, as_of, days, f"stream|{checkpoint}|{batch_id}", refresh_tickers_window
        )

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return _run(writer, trigger_once)



# DuckDB statement of the holdings once every ledger row has arrived.
STREAMING_HOLDINGS_SQL = """
SELECT ticker, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(quantity * price) AS DECIMAL(38,6)) AS total_position, count(*) AS trades
FROM transac WHERE ticker IS NOT NULL GROUP BY ticker
"""
