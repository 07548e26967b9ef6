"""Bursts of activity on an account, kept up to date while its transactions arrive.

Two tables are the state.  One holds every transaction seen, once, so rows sent
again count for nothing.  The other holds the runs of transactions within each
hour of an account; a micro-batch works out anew only the hours it touches, and
the latest version of an hour counts.  Bursts are joined from these runs when
they are read, so a row that comes weeks late can still lengthen a burst or
make one of two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerflow.operators.purchases import activity_runs, joined_bursts
from tellerflow.streaming.tokens import write_token
from tellerflow.warehouse import Warehouse

SEEN, RUNS = "_burst_transactions", "_burst_runs"
KEY = ["account_id", "transaction_id", "created_date"]


def _hour() -> F.Column:
    return F.date_trunc("hour", "created_date").cast("timestamp_ntz").alias("hour")


def start_burst_stream(spark: SparkSession, wh: Warehouse, source: DataFrame, checkpoint: str, name: str = "bursts",
                       available_now: bool = True) -> StreamingQuery:
    """Follow a stream of transactions; ``bursts`` reads what they make."""
    times = source.select(*KEY).where(" and ".join(f"{c} is not null" for c in KEY))
    wh.create(SEEN, times.schema)
    wh.create(RUNS, activity_runs(spark.createDataFrame([], times.schema)).withColumn("version", F.lit(0).cast("bigint")).schema)

    def follow(batch: DataFrame, batch_id: int) -> None:
        token = write_token(spark, name, batch_id)
        rows = batch.distinct()
        span = rows.agg(F.min("created_date"), F.max("created_date")).first()
        if span[0] is None:
            return
        hour = F.expr("interval 1 hour")
        seen = wh.table(SEEN, exclude_load=token).where(
            F.col("created_date").between(F.lit(span[0]) - hour, F.lit(span[1]) + hour))
        wh.append(SEEN, rows.join(seen, KEY, "left_anti"), load_id=token)
        fresh = wh.table(SEEN, only_load=token)
        touched = fresh.select("account_id", _hour()).distinct()
        both = seen.unionByName(fresh).select("*", _hour()).join(touched, ["account_id", "hour"], "left_semi").select(*KEY)
        version = wh.table(RUNS, exclude_load=token).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0] + 1
        wh.append(RUNS, activity_runs(both).withColumn("version", F.lit(version)), load_id=token)

    writer = times.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def bursts(wh: Warehouse) -> DataFrame:
    """All bursts of three transactions or more, as of the last micro-batch."""
    runs = wh.table(RUNS)
    latest = runs.groupBy("account_id", "hour").agg(F.max("version").alias("version"))
    return joined_bursts(runs.join(latest, ["account_id", "hour", "version"]).drop("hour", "version"))
