"""Mix sources to target weights using Poisson resampling.

A source of S bytes that should make up a fraction w of a mix of B bytes must be repeated w * B / S
times on average. Each of its documents samples its copy count from a Poisson distribution with that mean,
by evaluating the inverse CDF at a hash of the document. Documents are therefore sampled independently, a large
source is never collected into one partition, and task retries are deterministic.

Documents need a ``source`` column; null is treated as a regular source. A document's size is its UTF-8 byte length
plus one, so null and empty texts have size one. Rows with the same id and text get the same count. A tiny
source may be repeated millions of times, so a large mean is divided into splits, whose counts sum to a Poisson count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    greatest,
    lit,
    log,
    nullif,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.documents import pack_columns, text_or_empty, unpack_columns
from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import materialize

# Broadcast the rates for up to this many sources, at 16 bytes each. Above that, use a join that salts large sources.
MAX_BROADCAST_SOURCES = 1_000_000

# Maximum Poisson mean per split. A split always produces fewer than twice this many copies.
_MAX_MEAN_PER_SPLIT = 4_096


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its size in ``bytes``, target ``weight`` and ``rate`` (mean copies per document).

    ``weights`` are normalized to sum to one over the sources present, and unlisted sources are
    excluded. By default, a source's weight is its size to the power 1 / ``temperature``, which
    downweights large sources. The mix is ``epochs`` times the size of the input.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not 0 <= weight < float("inf") for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    source_bytes = F.sum(octet_length(text_or_empty()).cast("long") + 1).alias("bytes")
    sizes_df = materialize(
        docs.groupBy(col("source").cast("string").alias("source")).agg(source_bytes)
    )
    raw_weight = (
        F.pow("bytes", 1 / temperature)
        if weights is None
        else _configured_weight(weights)
    )
    total_bytes, total_weight = sizes_df.agg(F.sum("bytes"), F.sum(raw_weight)).first()
    if total_bytes and not total_weight:
        raise ValueError("None of the sources with a positive weight has a document")
    weight = raw_weight / (total_weight or 1)
    rate = weight * float(epochs * (total_bytes or 0)) / col("bytes")
    return sizes_df.select(
        "source", "bytes", weight.alias("weight"), rate.alias("rate")
    )


def mix(
    docs: DataFrame, rates_df: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Replicate each document by its sampled count, and return the rows in a global random order.

    ``numbered`` adds ``copy``, which distinguishes a document's copies, and ``shuffle_key``, the sort key.
    """
    df = pack_columns(docs).withColumn("origin", _source_join_key("row.source"))
    rates_df = rates_df.select(_source_join_key("source").alias("origin"), "rate")
    if rates_df.count() <= MAX_BROADCAST_SOURCES:
        df = df.join(broadcast(rates_df), "origin")
    else:
        df = salted_join(df, rates_df, ["origin"], ["doc"])
    n_splits = greatest(ceil(col("rate") / _MAX_MEAN_PER_SPLIT), lit(1))
    part_id = explode(sequence(lit(0), n_splits - 1)).alias("part")
    df = df.select("doc", "row", (col("rate") / n_splits).alias("mean"), part_id)
    sample_hash = xxhash64(lit(seed), "doc", nullif("part", lit(0)))
    df = df.withColumn(
        "uniform", (shiftrightunsigned(sample_hash, 12) + 0.5) / float(2**52)
    )
    counts_df = df.select(
        "doc",
        "row",
        "part",
        poisson_quantile(col("uniform"), col("mean")).alias("count"),
    )
    first_copy_id = f"part * {2 * _MAX_MEAN_PER_SPLIT}"
    copy_ids = (
        f"IF(count > 0, sequence({first_copy_id}, {first_copy_id} + count - 1), NULL)"
    )
    copies_df = counts_df.selectExpr("doc", "row", f"explode({copy_ids}) AS copy")
    keyed_df = copies_df.select(
        "row", "copy", xxhash64(lit(seed), "doc", "copy").alias("key")
    )

    # The keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_id = shiftright((shiftright("key", 32) + 2**31) * n_partitions, 32).cast("int")
    shuffled_df = keyed_df.repartitionById(n_partitions, part_id).sortWithinPartitions(
        "key"
    )
    return (
        unpack_columns(shuffled_df, copy=col("copy"), shuffle_key=col("key"))
        if numbered
        else unpack_columns(shuffled_df)
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF reaches ``probability``. Uses log space to support large means."""

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["total"] + exp(acc["log_term"])
        return struct(
            (acc["log_term"] + log(mean / (count + 1))).alias("log_term"),
            cdf.alias("total"),
            (acc["below"] + (cdf < probability).cast("int")).alias("below"),
        )

    # The tail probability beyond this count is less than 1e-17.
    max_count = ceil(mean + 9 * sqrt(mean) + 15).cast("int")
    initial = struct(
        (-mean).alias("log_term"), lit(0.0).alias("total"), lit(0).alias("below")
    )
    return when(
        mean > 0, aggregate(sequence(lit(0), max_count), initial, add_term)["below"]
    ).otherwise(0)


def _source_join_key(source: str) -> Column:
    """Hash the source column into a fixed-size, null-safe join key."""
    return xxhash64(col(source).cast("string"))


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    weight_map = create_map(
        *(
            lit(x)
            for name, weight in weights.items()
            if name is not None
            for x in (name, float(weight))
        )
    )
    mapped_weight = coalesce(
        weight_map.cast("map<string, double>")[col("source")], lit(0.0)
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )
