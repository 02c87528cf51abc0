"""Streaming sales ingest and a continuously updated market share report.

Wide sales extracts land as Parquet files in a folder. Progress (which files
were read) and aggregation state live in the checkpoint folder, so a query
stopped between or inside micro-batches resumes without losing or repeating
rows. Checkpoints belong in the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rxmart.plans import conform, reports
from rxmart.sources.extracts import EXTRACT_SCHEMAS, normalize_headers
from rxmart.sources.tables import TableStore


def sales_file_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Wide sales files as a stream, with the declared sales schema."""
    reader = spark.readStream.schema(StructType.fromDDL(EXTRACT_SCHEMAS["rx_sales"]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return normalize_headers(reader.parquet(source_dir))


def sales_ingest_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Reshape arriving wide sales files into long monthly sales, appended as Parquet.

    The file sink commits each micro-batch in its metadata log together with
    the source offsets in the checkpoint, so every input row contributes its
    twelve rows exactly once across restarts.
    """
    long = conform.sl_sales(sales_file_stream(spark, source_dir, max_files_per_trigger), whole=True)
    writer = (long.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def market_share_stream(spark: SparkSession, source_dir: str, products: DataFrame, store: TableStore,
                        table: str, checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the market share report current while sales files arrive.

    Running per-pack totals (dollars as exact cents) are kept in the streaming
    state store. After each micro-batch the current totals, one row per pack,
    are joined to the static product table and stored as a new version of ``table``.
    Readers always see a whole report, and replaying a batch after a restart gives the same one.
    """
    sales = conform.sl_sales(sales_file_stream(spark, source_dir, max_files_per_trigger))
    totals = reports.product_totals(sales)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        store.write(reports.market_share_from_totals(batch, products), table, "Market share of the sales so far")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
