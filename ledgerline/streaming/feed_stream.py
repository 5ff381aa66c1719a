"""Structured Streaming over the landing folder.

The stream is the dropped files' text lines, each with the name and arrival time of its file,
so a micro-batch reads the files that landed since the last one and nothing else. It comes
from a folder to which lines are appended as Parquet (landed_lines) or from the dropped text
files themselves (sources.files.text_file_stream). Each job parses its lines as the batch
loader does and updates its output. Progress lives in a checkpoint folder on shared storage,
so a job stopped at any moment resumes where it stopped: a file's lines are never missed and
never counted twice.

Sinks are exactly-once: Spark's Parquet file sink (committed files are listed
in its own log, so readers never see a half-written batch), or foreachBatch
writes that overwrite a folder named by the batch id (a replayed batch
rewrites the same folder, and a folder appears only once fully written).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.dates import utc_day, with_normalized_day
from ledgerline.functions.money import finite, money_parts, money_sum, money_value
from ledgerline.operators import reports
from ledgerline.sources.feed import checked_lines, scan_feed

LANDED = "file_name STRING, arrived_at TIMESTAMP, line_no LONG, line STRING"


def landed_lines(spark: SparkSession, landing: str, parts_per_batch: int | None = None) -> DataFrame:
    """Lines appended to a Parquet folder as a stream, oldest parts first.

    A dropped file's lines lie in one part; a file without lines has a row without line_no.
    A micro-batch takes all parts that wait unless it is given a limit.
    """
    reader = spark.readStream.schema(LANDED)
    if parts_per_batch:
        reader = reader.option("maxFilesPerTrigger", parts_per_batch)
    return reader.parquet(landing)


def arriving_rows(lines: DataFrame) -> DataFrame:
    """Parsed rows of landed lines, day normalized, with their file's arrival time."""
    return with_normalized_day(scan_feed(lines, also=("arrived_at",)))


INGEST_COLUMNS = ["file_name", "line_no", "product_id", "category", "sales_amount", "quantity", "date", "arrived_at"]


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _append_batches(lines: DataFrame, checkpoint: str, until_caught_up: bool, handle) -> StreamingQuery:
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if until_caught_up:
        return _run(writer.trigger(availableNow=True).start())
    return writer.start()


def ingest(lines: DataFrame, table: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Append every arriving file's parsed rows to a Parquet sales table, exactly once.

    Micro-batch <id> writes table/batch=<id>, replacing it if the batch is run
    again after a failure, so each line lands once. With until_caught_up the job
    processes everything that has arrived and stops (Trigger.AvailableNow);
    otherwise it keeps running and returns the live query.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = arriving_rows(batch).select(*INGEST_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return _append_batches(lines, checkpoint, until_caught_up, handle)


def high_value_alerts(
    lines: DataFrame, table: str, checkpoint: str, threshold: float = 1000.0, until_caught_up: bool = True
) -> StreamingQuery:
    """Emit each arriving row with sales_amount >= threshold once, as its file lands."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = arriving_rows(batch).where(F.col("sales_amount") >= F.lit(threshold))
        rows.select(*INGEST_COLUMNS).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return _append_batches(lines, checkpoint, until_caught_up, handle)


def clean_sales(lines: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep the trusted sales table current: no repeated deliveries, no faulty lines.

    A file whose lines all equal those of a file that arrived strictly earlier is skipped,
    however long ago that was. All files seen are kept in out/files with their number of lines
    and 128 bits of hashes of them, a few bytes for each. The other files' lines are appended
    to out/sales, or to out/quarantine with their problems; out/skipped_files lists the skipped
    files with their originals. Files have to land in the order of their arrival times.

    A micro-batch's lines are read and parsed once, and kept until it has been written.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, table: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{out}/{table}/batch={batch_id}")
            return batch.sparkSession.read.schema(rows.schema).parquet(f"{out}/{table}/batch={batch_id}")

        # the text of a line is needed again only for the quarantine
        lines = checked_lines(batch, also=("arrived_at",), every_line=True).select(
            *INGEST_COLUMNS, "problems", F.when(F.col("problems") != "", F.col("line")).alias("line"),
            F.xxhash64("line_no", "line").alias("content"),
            F.xxhash64(F.lit("second"), "line", "line_no").alias("second_content"),
        ).persist()
        content = ["lines", "content", "second_content"]
        files = lines.groupBy("file_name").agg(
            F.min("arrived_at").alias("arrived_at"), F.count("line_no").alias("lines"),
            F.bit_xor("content").alias("content"), F.bit_xor("second_content").alias("second_content"),
        )
        files = write(files, "files")
        seen = batch.sparkSession.read.parquet(f"{out}/files").where(F.col("batch") <= batch_id)
        first = seen.join(files.select(content).distinct(), content, "left_semi").groupBy(content)
        first = first.agg(F.min(F.struct("arrived_at", "file_name")).alias("first"))
        repeated = files.join(first, content).where(F.col("first.arrived_at") < F.col("arrived_at"))
        skipped = write(repeated.select("file_name", "arrived_at", F.col("first.file_name").alias("original_file")), "skipped_files")
        kept = lines.join(skipped.select("file_name"), "file_name", "left_anti")
        write(kept.where("problems = ''").select(*INGEST_COLUMNS), "sales")
        write(kept.where("problems != ''").select("file_name", "line_no", "line", "problems"), "quarantine")
        lines.unpersist()

    return _append_batches(lines, checkpoint, until_caught_up, handle)


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """The rows an appending job (ingest, alerts) has written, all batches together."""
    return spark.read.parquet(table).drop("batch")


def _latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version written by a foreachBatch result table.

    Each micro-batch writes its full result to folder/batch=<id>; a batch that
    failed midway left nothing visible (the writer commits a folder at once),
    so the highest batch id present is complete.
    """
    versions = spark.read.parquet(folder)
    newest = versions.agg(F.max("batch")).scalar()
    return versions.where(F.col("batch") == newest).drop("batch")


def _totals_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The totals that the batch before `batch_id` wrote; the first batch has none before it.

    Missing totals of a later batch fail the job, as going on would count from zero again.
    """
    return spark.read.parquet(f"{folder}/batch={batch_id - 1}") if batch_id else None


def _keep_current(
    lines: DataFrame, result: str, checkpoint: str, keys: list[str], partial, finish, until_caught_up: bool
) -> StreamingQuery:
    """Keep a grouped result current as files arrive.

    Each micro-batch reduces its own files' rows
    to additive totals per key (partial), adds the totals of the previous batch
    (read back from Parquet, so lineage never grows) and writes the new totals
    to result/_totals/batch=<id> and finish(totals) to result/batch=<id>. A
    batch run again after a failure starts from the same previous totals and
    rewrites the same folders, so nothing is counted twice.
    """
    totals_folder = f"{result}/_totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = partial(arriving_rows(batch))
        before = _totals_before(batch.sparkSession, totals_folder, batch_id)
        if before is not None:
            sums = [F.sum(c).alias(c) for c in fresh.columns if c not in keys]
            fresh = before.unionByName(fresh).groupBy(*keys).agg(*sums)
        fresh.write.mode("overwrite").parquet(f"{totals_folder}/batch={batch_id}")
        totals = batch.sparkSession.read.parquet(f"{totals_folder}/batch={batch_id}")
        finish(totals).write.mode("overwrite").parquet(f"{result}/batch={batch_id}")

    return _append_batches(lines, checkpoint, until_caught_up, handle)


def _money_parts(amount) -> list:
    return [F.sum(part).alias(f"_{name}") for name, part in money_parts(amount).items()]


def _total() -> Column:
    return F.struct(*[F.col(f"_{name}").alias(name) for name in ("whole", "micros", "huge")])


def live_daily_trends(lines: DataFrame, result: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep the daily trend table current (totals per day)."""

    def partial(rows: DataFrame) -> DataFrame:
        return rows.groupBy("date").agg(
            F.count(F.lit(1)).alias("_n"), F.sum(F.col("quantity").cast("long")).alias("_q"),
            *_money_parts(F.col("sales_amount")),
        )

    def finish(t: DataFrame) -> DataFrame:
        return t.select(
            "date", F.col("_n").alias("daily_transactions"), F.col("_q").alias("daily_quantity"),
            money_value(_total()).alias("daily_sales"),
        )

    return _keep_current(lines, result, checkpoint, ["date"], partial, finish, until_caught_up)


def live_category_performance(lines: DataFrame, result: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep the category performance table current (sums and counts per category;
    means derived from them when the table is published)."""

    def partial(rows: DataFrame) -> DataFrame:
        return rows.groupBy("category").agg(
            F.count(F.lit(1)).alias("_n"), F.sum(F.col("quantity").cast("long")).alias("_q"),
            F.count("quantity").alias("_nq"), F.count(F.when(finite(F.col("sales_amount")), F.lit(1))).alias("_na"),
            *_money_parts(F.col("sales_amount")),
        )

    def finish(t: DataFrame) -> DataFrame:
        total = money_value(_total())
        return t.select(
            "category",
            F.col("_n").alias("total_transactions"),
            F.col("_q").alias("total_quantity"),
            total.alias("total_sales"),
            F.try_divide(total, F.col("_na")).alias("avg_sales_amount"),
            F.try_divide(F.col("_q").cast("double"), F.col("_nq")).alias("avg_quantity_per_transaction"),
        )

    return _keep_current(lines, result, checkpoint, ["category"], partial, finish, until_caught_up)


def live_insights_report(lines: DataFrame, result: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep the one-row insights report current.

    The kept totals are those the report is built from: per category, per
    (product_id, category) and per day, as one aggregation over three grouping
    sets; after each micro-batch the report row is recomputed from them.
    """
    keys = ["gid", "category", "product_id", "date"]

    def partial(rows: DataFrame) -> DataFrame:
        return rows.groupingSets(
            [["category"], ["product_id", "category"], ["date"]], "category", "product_id", "date"
        ).agg(
            F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"),
            F.sum(F.col("quantity").cast("long")).alias("units"), *_money_parts(F.col("sales_amount")),
        )

    def finish(t: DataFrame) -> DataFrame:
        return reports.report_from_totals(t.withColumn("total", _total()))

    return _keep_current(lines, result, checkpoint, keys, partial, finish, until_caught_up)


def watermarked_daily_sales(
    lines: DataFrame, table: str, checkpoint: str, lateness: str = "3 days", until_caught_up: bool = True
) -> StreamingQuery:
    """Daily revenue, each day closed once the watermark reaches it; rows for a closed day are dropped.

    The watermark is the latest day seen minus `lateness`. A row counts as seen on its
    business day or the day its file arrived, whichever is earlier, so one dated far ahead
    doesn't close the days before it. Closed days are appended to a Parquet table exactly
    once; state holds only open days.
    """
    rows = arriving_rows(lines).where(F.col("date").isNotNull())
    day = F.least(F.to_date("date", "yyyy-MM-dd"), utc_day(F.col("arrived_at")))
    timed = rows.withColumn("day_start", day.cast("timestamp"))
    agg = (
        timed.withWatermark("day_start", lateness)
        .groupBy("day_start", "date")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum(F.col("sales_amount")).alias("sales"))
        .select("date", "transactions", "sales")
    )
    writer = agg.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if until_caught_up:
        return _run(writer.trigger(availableNow=True).start(table))
    return writer.start(table)


def read_result(spark: SparkSession, result: str) -> DataFrame:
    """The newest published version of a live result table."""
    return _latest_version(spark, result)
