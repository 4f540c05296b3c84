"""Generated ticks: counters per producer, stable ids, and job A keeps them all."""

import re
from eventflow.sources.generate import generate_ticks, stream_generated_ticks


def test_missing_ids_every_nth(spark):
    ticks = generate_ticks(spark, producers=3, count=10, null_every=5).collect()
    assert sorted(r.value for r in ticks if r.uuid is None) == [5, 5, 5, 10, 10, 10]


def test_stream_form(spark, tmp_path):
    stream = stream_generated_ticks(spark, producers=2, rows_per_batch=4)
    q = (stream.writeStream.format("memory").queryName("generated_ticks")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(processingTime="1 second")
         .start())
    try:
        for _ in range(60):
            if spark.table("generated_ticks").count() >= 8:
                break
            q.awaitTermination(1)
    finally:
        q.stop()
    rows = spark.table("generated_ticks").orderBy("seq").limit(4).collect()
    assert [(r.producer, r.value) for r in rows] == [(0, 1), (1, 1), (0, 2), (1, 2)]
