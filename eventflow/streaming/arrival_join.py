"""Count-window join of two streams of which either may run ahead of the other.

Panes depend on the common arrival order of both sides, so a row is paired only when both sides
have passed its time. Until then it waits in a table that each micro-batch writes anew, together
with the single rows of open panes. The pairs are therefore the same for any micro-batches. Rows
still waiting when a run ends are paired provisionally, and the next run replaces those pairs.

Second deliveries are told by ``side`` and ``seq`` from all rows stored so far. A new row behind the
time that both sides have passed changes panes already written: its micro-batch then pairs all stored
rows again, and its pairs replace those of the batches before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import micros_since_epoch
from eventflow.operators.count_windows import panes
from eventflow.streaming import commits

CLOCK = "ingested_at"
ORDER = [CLOCK, "side", "seq"]
#: Ends the name of an attempt whose pairs replace all earlier ones.
WHOLE = "-whole"


def _time() -> Column:
    return micros_since_epoch(F.col(CLOCK))


def passed_by_both(rows: DataFrame) -> int | None:
    """The older of the two sides' newest times, or None while a side has no rows."""
    newest = [r.newest for r in rows.groupBy("side").agg(F.max(_time()).alias("newest")).collect()]
    return min(newest) if len(newest) == 2 and None not in newest else None


def waiting_rows(spark: SparkSession, folder: str, schema, before: int | None = None) -> DataFrame:
    """Rows that wait for a partner or for the other side, after the newest batch (below ``before``)."""
    attempt = commits.latest_attempt(spark, folder, before)
    if attempt is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{attempt}/waiting")


def pair_folders(spark: SparkSession, folder: str) -> list[str]:
    """The folders of the pairs that hold."""
    found = []
    for attempt in commits.all_attempts(spark, folder):
        found.append(f"{attempt}/pairs")
        if attempt.endswith(WHOLE):
            break
    return found


def stored_rows(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Every row of the committed batches, each once."""
    paths = [f"{attempt}/rows" for attempt in commits.all_attempts(spark, folder)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def pair_arrivals(folder: str, key: str, join: Callable[[DataFrame], DataFrame],
                  write: Callable[[DataFrame, str], object]) -> Callable[[DataFrame, int], None]:
    """A batch function for rows with ``side``, ``seq`` and ``ingested_at``.

    ``join`` pairs rows in batch, in panes of two per ``key`` and in ``ORDER``; ``write`` stores
    the pairs in a folder.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if commits.attempt_of(spark, folder, batch_id):
            return
        waiting = waiting_rows(spark, folder, batch.schema, batch_id)
        passed = passed_by_both(waiting)
        before = stored_rows(spark, folder, batch.schema)
        known = before.select(F.col("side").alias("_side"), F.col("seq").alias("_seq"))
        new = batch.join(known, F.col("side").eqNullSafe(F.col("_side")) & F.col("seq").eqNullSafe(F.col("_seq")),
                         "left_anti").persist()
        late = passed is not None and not new.where(_time() < passed).isEmpty()
        rows = (before if late else waiting).unionByName(new).persist()
        try:
            passed = passed_by_both(rows)
            due = F.lit(False) if passed is None else F.coalesce(_time() < passed, F.lit(False))
            attempt = commits.new_attempt(folder, batch_id) + (WHOLE if late else "")
            new.write.parquet(f"{attempt}/rows")
            write(join(rows.where(due)), f"{attempt}/pairs")
            open_panes = panes(rows.where(due), [key], time=CLOCK, order=ORDER,
                               copy_key=["side", "seq"]).where("not full")
            open_panes.select(batch.columns).unionByName(rows.where(~due)) \
                .write.parquet(f"{attempt}/waiting")
        finally:
            rows.unpersist()
            new.unpersist()
        commits.commit(spark, folder, batch_id, attempt)

    return run
