"""Daily rating counts per item by rating time, with late lines bounded.

Lines arrive in ``received_at`` order. A rating counts only when it arrives at
most ``lateness`` after it was made; later ones are counted in a side table.
That rule closes each daily window ``lateness`` after its end. Every micro-batch
stores its own counts, and reading them adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkmining.sources import ratings as rsrc
from sparkmining.streaming.tables import read_batches, summed, write_batch

LATENESS_DAYS = 7

COUNT_TYPES = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)
LATE_TYPES = T.StructType([T.StructField("late_rows", T.LongType())])


def _timed(lines: DataFrame) -> DataFrame:
    parsed = rsrc.parse_rating_lines(lines)
    return parsed.filter(F.col("reason").isNull() & F.col("rated_at").isNotNull())


def start_item_rating_counts(
    lines: DataFrame, root: str, checkpoint: str, lateness_days: int = LATENESS_DAYS, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the counting query and the late-row side query; returns both."""
    timed = _timed(lines)
    limit = F.col("rated_at") + F.make_dt_interval(F.lit(lateness_days))
    on_time = timed.filter(F.col("received_at") <= limit)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))

    # The rule is applied to each row by its own arrival, so no row, however its
    # time is off, closes a window for others, and no state is kept between batches.
    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("item_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        write_batch(counts, f"{root}/counts", batch_id)

    def count_late(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).alias("late_rows")), f"{root}/late", batch_id)

    q1 = _trigger(
        on_time.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint}/counts"),
        available_now,
    ).start()
    late = timed.filter(F.col("received_at") > limit)
    q2 = _trigger(
        late.writeStream.foreachBatch(count_late).option("checkpointLocation", f"{checkpoint}/late"),
        available_now,
    ).start()
    return [q1, q2]


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def current_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """item_id, day, n and mean_rating over all batches."""
    state = summed(read_batches(spark, f"{root}/counts", COUNT_TYPES), ["item_id", "day"], ["n", "total"])
    return state.select("item_id", "day", F.col("n").cast("long"), (F.col("total") / F.col("n")).alias("mean_rating"))


def late_row_count(spark: SparkSession, root: str) -> DataFrame:
    return summed(read_batches(spark, f"{root}/late", LATE_TYPES), [], ["late_rows"])
