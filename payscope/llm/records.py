"""Hash bucketing for large volumes of small numeric records.

Spark's per-row overhead dominates for records this small, so they are packed into binary payloads
by key bucket before the shuffle, and each task processes a whole bucket at a time.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payscope.llm.batches import to_binary_array, flatten_bytes, run_offsets

RECORDS_PER_BUCKET = 2**17


def map_buckets(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    record_dtype: np.dtype,
    keys: Sequence[str],
    n_records: int,
    transform: Callable[[np.ndarray], Sequence],
    schema: StructType,
) -> DataFrame:
    """Bucket records by `keys` and apply `transform` to each bucket to produce `schema`'s columns.

    `extract_records` returns one array per `record_dtype` field for an input batch. The bucket count
    scales with `n_records`, so bucket size is bounded provided the caller has split its hot keys.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = 4 * n_partitions + n_records // RECORDS_PER_BUCKET
    arrow_schema = to_arrow_schema(schema)

    def pack_records(buffer: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        columns = map(np.concatenate, zip(*buffer, strict=True))
        fields = dict(zip(record_dtype.names, columns, strict=True))
        buckets = (sum(fields[key] for key in keys) % (2**31 - 1) % n_buckets).astype(
            np.int32
        )
        order = buckets.argsort()
        records = np.empty(len(buckets), record_dtype)
        for name, field in fields.items():
            records[name] = field[order]
        offsets = run_offsets(buckets[order])
        payloads = to_binary_array(
            records.view(np.uint8), offsets * record_dtype.itemsize
        )
        return pa.record_batch(
            {
                "bucket": buckets[order[offsets[:-1]]],
                "records": payloads.cast(pa.binary()),
            }
        )

    def bucket_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(extract_records(batch))
            if (n_buffered := n_buffered + len(buffer[-1][0])) >= RECORDS_PER_BUCKET:
                yield pack_records(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield pack_records(buffer)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        data, _ = flatten_bytes(bucket["records"].combine_chunks())
        return pa.table(list(transform(data.view(record_dtype))), schema=arrow_schema)

    bucketed_df = df.mapInArrow(bucket_records, "bucket int, records binary")
    return bucketed_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def recurring(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once, sorted by key."""
    order = keys.argsort()
    counts = np.diff(run_offsets(keys[order]))
    return order[(counts > 1).repeat(counts)]
