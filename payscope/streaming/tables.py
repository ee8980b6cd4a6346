"""Tables built incrementally from the feed."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import row_hash, quoted
from payscope.functions.salary import is_modelling_eligible, is_labelled, log_salary
from payscope.operators.features import with_base_features
from payscope.operators.versions import as_histories
from payscope.runtime import new_scratch_path
from payscope.schema import POSTING_COLUMNS
from payscope.settings import DEFAULTS, FeatureRules, Settings
from payscope.sources.posting_stores import latest_postings
from payscope.sources.tables import read_feed_stream
from payscope.streaming.feed import append_to, run_available_now, state_settings


def stream_labelled_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each new labelled posting's target and features to the `features` table.

    Deliveries that are ineligible for training go to `set_aside`, with a rejection reason.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream-features")
    feed = read_feed_stream(spark, data_dir, settings.feed.files_per_batch)
    features = deduplicate_labelled_rows(feed, settings.features).drop("salary_avg")
    reason = F.when(is_labelled(), "unusable_salary").otherwise("unlabelled")
    rejected_df = feed.filter(~is_modelling_eligible()).withColumn("reason", reason)
    with state_settings(spark):
        run_available_now(
            out_dir,
            features=append_to(features, f"{out_dir}/features"),
            set_aside=append_to(rejected_df, f"{out_dir}/set_aside"),
        )
    return spark.read.schema(features.schema).parquet(f"{out_dir}/features")


def deduplicate_labelled_rows(
    feed: DataFrame, rules: FeatureRules, *extra_keys: str
) -> DataFrame:
    """Return deduplicated feature rows for the deliveries that are eligible for modelling.

    The deduplication key is the posting columns plus `extra_keys`. Duplicates can arrive at any
    time, so state never expires, but it stores only row hashes.
    """
    output_columns = [
        "job_id",
        "country",
        "job_level",
        "salary_avg",
        "log_salary",
        *rules.inputs,
        *extra_keys,
    ]
    row_key = row_hash([*POSTING_COLUMNS, *extra_keys])
    df = (
        with_base_features(feed.filter(is_modelling_eligible()), rules)
        .withColumns({"log_salary": log_salary(), "row_key": row_key})
        .select("row_key", *map(quoted, dict.fromkeys(output_columns)))
    )
    return (
        df.mapInArrow(_thin_out, df.schema).dropDuplicates(["row_key"]).drop("row_key")
    )


def _thin_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop duplicates within each Arrow batch.

    Streaming `dropDuplicates` has no map-side combine, so a heavily duplicated posting would
    otherwise skew the shuffle onto a single task.
    """
    for batch in batches:
        keys = np.column_stack(
            [hash_part.to_numpy() for hash_part in batch["row_key"].flatten()]
        )
        yield batch.take(np.unique(keys, axis=0, return_index=True)[1])


def stream_latest_postings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each posting's latest version and delivery count into the `postings` table.

    State lives in the table rather than in a state store. Each micro-batch writes only the jobs
    it contains, and the table is compacted once enough changes accumulate.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream-latest")
    feed = as_histories(
        read_feed_stream(spark, data_dir, settings.feed.files_per_batch)
    )
    table = latest_postings(spark, f"{out_dir}/postings")
    run_available_now(out_dir, postings=feed.writeStream.foreachBatch(table.upsert))
    return table.read()
