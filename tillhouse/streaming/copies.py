"""Deduplication of redelivered updates in a stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Keep the first row for each ``update_id``.

    Spark shuffles all rows with the same ID to one task, and streaming deduplication has no map-side aggregation.
    Duplicates are therefore dropped within each Arrow batch first, which limits skew from a heavily repeated update.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["update_id"]), batch["update_id"])
            )

    return updates_df.mapInArrow(
        deduplicate_within_batches, updates_df.schema
    ).dropDuplicates(["update_id"])
