"""Facts from two streams: order headers and order lines, in any order of arrival.

Each micro-batch first keeps the headers and lines that have come as they are, next to
the progress of the query, and then loads the lines that now have a header. A line
waits for its header, and a header for more lines, however long it takes. Waiting
rows are plain Parquet and written once, so they take about as much room as the
source tables; a streaming join would keep them in its state, several times as large.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.warehouse import Unit, Warehouse
from starload.sources.extracts import missing_required
from starload.sources.schemas import SOURCE_SCHEMAS
from starload.streaming.facts import StreamedFactLoad, run_fact_stream

HEADERS, LINES = "sales_order_header", "sales_order_detail"


class ArrivedRows:
    """Headers and lines of all micro-batches so far, in one unit for each batch."""

    TABLE = "OrderRows"

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.store = Warehouse(spark, f"{checkpoint}/arrived")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the rows of a batch; one that is replayed is kept once."""
        if self.store.is_logged(self.TABLE, batch_id):
            return
        run = self.store.new_run_id()
        _, rows = self.store.write("", self.TABLE, batch_id, run, batch)
        self.store.commit(Unit(self.TABLE, batch_id, run, rows, 0, None))

    def rows(self, table: str, first: int = 0, last: int | None = None) -> DataFrame:
        """Valid rows of a source table that came with the batches from ``first`` to ``last``."""
        units = [u for u in self.store.units(self.TABLE) if first <= u.day_key and (last is None or u.day_key <= last)]
        if not units:
            return self.store.spark.createDataFrame([], SOURCE_SCHEMAS[table])
        found = self.store.spark.read.parquet(*[self.store.unit_path("", self.TABLE, u.day_key, u.run_id) for u in units])
        return found.where(F.col("source_table") == table).select(*SOURCE_SCHEMAS[table].names).where(~missing_required(table))


class JoinedLineLoad(StreamedFactLoad):
    """``foreachBatch`` handler for order headers and order lines that arrive together or apart."""

    def load(self, arrived: ArrivedRows, batch: DataFrame, batch_id: int) -> None:
        if self.sink.is_logged("FactSales", batch_id):
            return
        arrived.add(batch, batch_id)
        self.append(self.keyed(self.matched(arrived, batch_id)), batch_id)

    def matched(self, arrived: ArrivedRows, batch_id: int) -> DataFrame:
        """Each order line once, with its header, as soon as both have arrived; repeated lines are ignored."""
        lines = arrived.rows(LINES, batch_id, batch_id).join(self.orders(arrived.rows(HEADERS, last=batch_id)), "sales_order_id")
        earlier = self.sink.units("FactSales")
        if earlier:
            come = self.orders(arrived.rows(HEADERS, batch_id, batch_id))
            waited = arrived.rows(LINES, last=batch_id - 1).join(come, "sales_order_id")
            lines = lines.unionByName(waited)
        kept = self.sink.facts() if any(u.rows_written for u in earlier) else None
        for loaded in (kept, self.sink.quarantine("FactSales")):
            if loaded is not None:
                ids = loaded.select(F.col("SalesOrderDetailID").alias("sales_order_detail_id"))
                lines = lines.join(ids, "sales_order_detail_id", "left_anti")
        # Copies of a line name the same order, by which the join has dealt the rows already.
        return lines.dropDuplicates(["sales_order_id", "sales_order_detail_id"])


def order_rows(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Both streams as one, each row with the name of its table and without the columns of the other."""
    tagged = [df.withColumn("source_table", F.lit(t)) for t, df in ((HEADERS, headers), (LINES, lines))]
    return tagged[0].unionByName(tagged[1], allowMissingColumns=True)


def run_order_streams(headers: DataFrame, lines: DataFrame, handler: JoinedLineLoad, checkpoint: str) -> None:
    """Process all headers and lines available now; what finds no partner waits in ``checkpoint``."""
    arrived = ArrivedRows(headers.sparkSession, checkpoint)
    run_fact_stream(order_rows(headers, lines), partial(handler.load, arrived), f"{checkpoint}/progress")


def waiting_lines(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Order lines whose header has not arrived, each once."""
    arrived = ArrivedRows(spark, checkpoint)
    lines = arrived.rows(LINES).join(arrived.rows(HEADERS).select("sales_order_id"), "sales_order_id", "left_anti")
    return lines.dropDuplicates(["sales_order_detail_id"])
