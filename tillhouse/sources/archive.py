"""The archive of delivered files: ``csv_files`` holds file metadata and headers, ``csv_records`` the data records."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    when,
)

from tillhouse.functions import csv
from tillhouse.schemas import DATASETS, Dataset
from tillhouse.sources.records import validate_headers, validate_records
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Location

RECORDS_PER_PART = 500_000

# Larger file lists get no broadcast hint. At three files a day, this covers about ninety years.
MAX_BROADCAST_FILES = 100_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_MALFORMED_QUOTE_MARKER = '?""'


@dataclass(frozen=True)
class Delivery:
    """One day's input folder and the expected file name for each dataset. A file may not have been delivered."""

    date: datetime.date
    folder: str
    file_names: Mapping[str, str]


def validate_archived_headers(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return the files of ``datasets`` with their :func:`validate_headers` results."""
    return validate_headers(_filter_by_datasets(files, datasets)).drop("header")


def with_file(records: DataFrame, files: DataFrame) -> DataFrame:
    """Join each record to its file's metadata, dropping records whose file is not in ``files``.

    ``files`` is broadcast, since a shuffle would send all records of a file to a single task. If it is
    too large to broadcast, the optimizer chooses the join strategy.
    """
    return records.join(
        broadcast(files) if files.count() <= MAX_BROADCAST_FILES else files, "file_id"
    )


def validate_archived_records(
    files: DataFrame, records: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Apply the loader's validation rules to the non-blank records of files with a valid header."""
    readable_files = (
        validate_archived_headers(files, datasets)
        .where("header_good")
        .drop("header_good")
    )
    return validate_records(with_file(records, readable_files), datasets)


def restore_deliveries(
    files: DataFrame,
    records: DataFrame,
    target: Location,
    datasets: Sequence[Dataset] = DATASETS,
    vary_line_ends: bool = False,
    compression: str = "none",
) -> list[Delivery]:
    """Restore the archived files as CSV under ``target``, one folder per day. Return the deliveries, oldest first.

    If a day has several files for a dataset, only the latest is restored, as it would have overwritten the others.
    Lines end in CRLF. With ``vary_line_ends``, files cycle through LF, CRLF, CR and mixed line endings.
    ``compression`` is the name of a Spark compression codec, such as gzip.
    """
    files = files.groupBy("delivery_date", "dataset").agg(
        F.max("file_id").alias("file_id"), max_by("header", "file_id").alias("header")
    )
    files_with_header = _filter_by_datasets(files, datasets).where("header IS NOT NULL")
    _write_files(files_with_header, records, target, vary_line_ends, compression)

    file_names = {dataset.name: f"dataset={dataset.name}" for dataset in datasets}
    empty_datasets_agg = collect_set(
        when(isnull("header") & col("dataset").isin(*file_names), col("dataset"))
    )
    deliveries = []
    for date, empty_datasets in sorted(
        files.groupBy("delivery_date").agg(empty_datasets_agg).collect()
    ):
        folder = target / f"delivery_date={date.isoformat()}"
        for dataset in empty_datasets:
            (folder / file_names[dataset]).create()
        deliveries.append(Delivery(date, folder.path, file_names))
    return deliveries


def _write_files(
    files: DataFrame,
    records: DataFrame,
    target: Location,
    vary_line_ends: bool,
    codec: str,
) -> None:
    """Write all files in one job. Large files are split into parts, each with the header, to limit task size."""
    files_with_counts = files.join(
        records.groupBy("file_id").count(), "file_id", "left"
    )
    files = materialize(
        files_with_counts.withColumn(
            "parts", expr(f"coalesce(count, 0) DIV {RECORDS_PER_PART} + 1")
        )
    )
    header = col("header")
    record = col("record_text")
    partition_cols = ["delivery_date", "dataset", "part"]
    header_lines = files.withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    ).select(
        *partition_cols,
        "file_id",
        lit(None).alias("record_id"),
        _to_line_preserving_errors(
            header, csv.has_valid_quoting(header) & ~header.startswith(_BYTE_ORDER_MARK)
        ),
    )
    record_lines = (
        with_file(records, files.drop("header"))
        .withColumn("part", pmod(F.hash("record_id"), "parts"))
        .select(
            *partition_cols,
            "file_id",
            "record_id",
            _to_line_preserving_errors(record, csv.has_valid_quoting(record)),
        )
    )

    def write_lines(df: DataFrame, line: Column, line_sep: str) -> None:
        sorted_df = df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, "record_id"
        )
        sorted_df.select(*partition_cols, line).write.mode("append").partitionBy(
            *partition_cols
        ).text(target.path, codec, line_sep)

    lines = header_lines.union(record_lines)
    if not vary_line_ends:
        write_lines(lines, col("line"), "\r\n")
        return
    # The writer takes a single line separator, so other endings are made by adding CR or LF to the lines themselves.
    lines = lines.withColumn("style", pmod("file_id", lit(4))).withColumn(
        "turn", pmod("record_id", lit(3))
    )
    write_lines(
        lines.where("style < 2"), expr(r"line || IF(style = 1, '\r', '')"), "\n"
    )
    mixed_endings_sql = r"IF(style = 3 AND turn = 1, '\n', '') || line || IF(style = 3 AND turn = 2, '\n', '')"
    write_lines(lines.where("style >= 2"), expr(mixed_endings_sql), "\r")


def _filter_by_datasets(files: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    return files.where(col("dataset").isin([dataset.name for dataset in datasets]))


def _to_line_preserving_errors(text: Column, is_well_formed: Column) -> Column:
    """Build a flat-file line that is invalid if and only if ``text`` is.

    Without the archive's record boundaries, two records that each have an unclosed quote could parse as
    one valid record. Prefixing stray quotes keeps such text malformed regardless of the adjacent lines.
    """
    return (
        when(is_well_formed, text)
        .otherwise(concat(lit(_MALFORMED_QUOTE_MARKER), text))
        .alias("line")
    )
