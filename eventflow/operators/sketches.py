"""Bounded-memory first sightings with a Bloom filter.

Keys are hash-partitioned, so each task sees every row of its keys; rows are sorted by
time within the task and scanned with a Bloom filter of the keys seen so far. A row is
kept when its key is not in the filter. The filter has no false negatives, so a repeat is
never kept; a false positive only loses a first sighting. The filter is sized from an
approximate count of distinct keys for a target false-positive rate, so memory per task
is fixed in advance instead of growing with a hash set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.dedup import split_missing_ids
from eventflow.session import ship_package

HASH = "_key_hash"


def bloom_size(keys: int, fpr: float) -> tuple[int, int]:
    """Bits and hash functions for ``keys`` entries at false-positive rate ``fpr``."""
    keys = max(keys, 1)
    bits = max(64, int(math.ceil(-keys * math.log(fpr) / (math.log(2) ** 2))))
    hashes = max(1, int(round(bits / keys * math.log(2))))
    return bits, hashes


def _scan(bits: int, hashes: int):
    words = (bits + 63) // 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(words, dtype=np.uint64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            h = batch.column(HASH).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            h1 = h & np.uint64(0xFFFFFFFF)
            h2 = (h >> np.uint64(32)) | np.uint64(1)
            pos = np.stack([(h1 + np.uint64(i) * h2) % np.uint64(bits) for i in range(hashes)])
            word, bit = pos >> np.uint64(6), np.uint64(1) << (pos & np.uint64(63))
            seen = np.all((table[word] & bit) != 0, axis=0)
            _, first = np.unique(h, return_index=True)
            new_in_batch = np.zeros(len(h), dtype=bool)
            new_in_batch[first] = True
            keep = new_in_batch & ~seen
            np.bitwise_or.at(table, word.ravel(), bit.ravel())
            yield batch.filter(pa.array(keep)).drop_columns([HASH])

    return run


def bloom_first_sighting(df: DataFrame, keys: Sequence[str], *, order: Sequence[str],
                         id_col: str, copy_key: Sequence[str] | None = None,
                         fpr: float = 0.002, partitions: int | None = None,
                         expected_keys: int | None = None) -> DataFrame:
    """First row of each key in ``order`` with bounded memory; rows without an id all
    pass. At most about ``fpr`` of the first sightings are missed."""
    spark = df.sparkSession
    ship_package(spark)
    keyed, missing = split_missing_ids(df, id_col, copy_key)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if expected_keys is None:
        # One small aggregate: an HLL estimate of the distinct keys sizes the filters.
        expected_keys = keyed.select(F.approx_count_distinct(F.struct(*keys), 0.05)).first()[0]
    per_task = int(expected_keys * 1.3 / partitions) + 1
    bits, hashes = bloom_size(per_task, fpr)
    hashed = keyed.withColumn(HASH, F.xxhash64(*keys))
    ordered = hashed.repartition(partitions, HASH).sortWithinPartitions(*order)
    out = ordered.mapInArrow(_scan(bits, hashes), T.StructType(keyed.schema.fields))
    return out.unionByName(missing)
