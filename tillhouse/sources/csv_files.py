"""Read a delivered CSV file in parallel, supporting any line endings and multiline fields.

The input is a single file or a directory of part files that each start with the same header. It is read as
text lines, which Spark can split at any size, whereas Spark's ``multiLine`` CSV mode reads each file in a
single task. LF, CRLF and CR all terminate a record and may be mixed; inside quotes they are preserved.

Spreadsheets terminate records with CRLF and use LF for line breaks within a field. A file that starts that way
is split on CRLF only, which keeps those fields intact in a single pass.

Other files with multiline fields, and large compressed files, are first materialized as a table of numbered
lines. All later steps read that table, so they see the same line ids at any parallelism.
"""

import codecs
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    size,
    split,
    struct,
    when,
)

from tillhouse.errors import RejectedFileError
from tillhouse.functions import csv
from tillhouse.schemas import Dataset
from tillhouse.sources.buckets import Buckets
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.records import apply_validation_rules, validate_headers
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Location

# Bytes sampled from the start of a file to detect its header and format. Far longer than any valid header.
HEAD_BYTES = 1 << 18

# When splitting on CRLF only, the reader skips longer lines, and the file is then reread line by line.
MAX_LINE_BYTES = 1 << 24

# Bounds on the input size per task. Compressed parts are not splittable, so larger ones must be redistributed.
MIN_TASK_BYTES = 4 << 20
MAX_TASK_BYTES = 128 << 20

# Parquet row group size of the numbered-lines table, which determines how finely it can be split.
LINE_GROUP_BYTES = 4 << 20

_TYPICAL_COMPRESSION_RATIO = 3
_MAX_PREVIEW_CHARS = 120
# Bin size, in line ids, for the range join between lines and record spans.
_RUN_LINES = 64
# A compressed part is a single block of unbounded length, so blocks are subdivided every this many ids.
_BLOCK_LINES = 1 << 20


@dataclass(frozen=True)
class CsvFile:
    """A delivered file with a valid header. If its dataset has a key, records are partitioned into ``buckets``."""

    spark: SparkSession
    path: str
    dataset: Dataset
    header: Row
    parts: int
    head: bytes
    splits_at_crlf: bool
    needs_spreading: bool
    buckets: Buckets | None

    @classmethod
    def open(cls, spark: SparkSession, path: str, dataset: Dataset) -> "CsvFile":
        """Inspect the start of the file. Raises ``RejectedFileError`` if it is empty or its header is invalid."""
        files = [
            Location.from_uri(spark, file)
            for file in sorted(_text(spark, path).inputFiles())
        ]
        heads = (file.read_start(HEAD_BYTES) for file in files)
        head = next(filter(None, heads), b"").removeprefix(codecs.BOM_UTF8)
        if not head:
            raise RejectedFileError("the file is empty")
        line = re.match(rb"[^\r\n]*", head)[0].decode(errors="replace")
        header = _validate_header(spark, line, dataset)
        if not header.header_good:
            preview = line[:_MAX_PREVIEW_CHARS] + "..." * (
                len(line) > _MAX_PREVIEW_CHARS
            )
            raise RejectedFileError(
                f"the header {preview!r} must name only columns of {dataset.name}, each at most once"
            )
        total_bytes = Location(spark, path).size()
        compressed_files = _filter_compressed_files(files)
        task_bytes = min(
            max(total_bytes // spark.sparkContext.defaultParallelism, MIN_TASK_BYTES),
            MAX_TASK_BYTES,
        )
        needs_spreading = any(file.size() > task_bytes for file in compressed_files)
        # Skipped lines are detected from the file size, which does not work for compressed files.
        splits_at_crlf = _is_crlf_delimited(head) and not compressed_files
        text_bytes = total_bytes * (
            _TYPICAL_COMPRESSION_RATIO if compressed_files else 1
        )
        buckets = (
            Buckets.for_size(spark, dataset.key, text_bytes) if dataset.key else None
        )
        return cls(
            spark,
            path,
            dataset,
            header,
            len(files),
            head,
            splits_at_crlf,
            needs_spreading,
            buckets,
        )

    @property
    def seems_plain(self) -> bool:
        """Whether the file needs no redistribution and its sampled head has one record per line."""
        if self.needs_spreading:
            return False
        return self.splits_at_crlf or not any(
            line.count(b'"') % 2 for line in self.head.splitlines()[:-1]
        )

    def plain_records(self, observation: Observation) -> DataFrame:
        """Parse each record's columns, ``fault`` and ``bad_column`` in one pass, assuming one record per line.

        After an action has run on the result, pass ``observation`` to :meth:`was_plain` to verify that assumption.
        """
        line = col("value")
        is_header = line == self.header.header
        text_df = (
            _read_crlf_text(self.spark, self.path)
            if self.splits_at_crlf
            else _text(self.spark, self.path)
        )
        may_contain_terminator = (
            line.contains("\n") | line.contains("\r")
        ) & ~csv.has_valid_quoting(line)
        helper_columns = {
            "is_record": ~is_header & ~csv.is_blank(line),
            "is_doubtful": csv.has_unbalanced_quotes(line) | may_contain_terminator,
            "headed_part": when(is_header, col("_metadata.file_path")),
            "bytes_left": when(is_header, col("_metadata.file_size")).otherwise(0)
            - octet_length(line)
            - 2,
        }
        lines_df = text_df.select(
            line.alias("record_text"),
            *(expr.alias(name) for name, expr in helper_columns.items()),
        )
        # Observe after any shuffle. Before it, a retried task would be counted twice.
        lines_df = self._judged(lines_df).observe(
            observation,
            count_if("is_doubtful").alias("doubtful"),
            count("headed_part").alias("headers"),
            size(collect_set("headed_part")).alias("headed_parts"),
            F.sum("bytes_left").alias("unread"),
        )
        return lines_df.where("is_record").drop(*helper_columns)

    def was_plain(self, observation: Observation) -> bool:
        """Check that each line was one record, no line was skipped, and the header appeared exactly once per part."""
        metrics = observation.get
        if (
            metrics["doubtful"]
            or not metrics["headers"] == metrics["headed_parts"] == self.parts
        ):
            return False
        # The last line of each part was counted with a trailing CRLF that it may not have.
        return (
            not self.splits_at_crlf
            or metrics["unread"] + 2 * self.parts < MAX_LINE_BYTES
        )

    def records(self) -> DataFrame:
        """Parse the records of any file, reassembling those whose quoted fields span multiple lines.

        Lines with an odd number of quotes (``edges``) alternately open and close multiline records. Only the lines
        of those records are shuffled. An unmatched final edge is not merged with anything, so its line is malformed.
        """
        lines_df = self._numbered_lines()
        observation = Observation()
        blocks_df = lines_df.groupBy(
            "part", F.expr(f"struct(block, id DIV {_BLOCK_LINES} AS stretch) AS block")
        ).agg(
            F.min("id").alias("first"),
            F.max("id").alias("last"),
            F.expr("min(IF(is_header, id, NULL)) AS header"),
            F.expr("array_sort(collect_list(IF(is_edge, id, NULL))) AS edges"),
        )
        metrics = (
            "count_if(opens_part AND NOT first <=> header) AS unheaded",
            "sum(size(edges)) AS edges",
        )
        spans_df = materialize(
            _find_record_spans(
                _add_block_offsets(materialize(blocks_df)).observe(
                    observation, *map(F.expr, metrics)
                )
            )
        )
        if observation.get["unheaded"]:
            raise RejectedFileError("its parts do not all start with the same header")

        lines_df = lines_df.drop("part", "block")
        in_span = F.expr(f"id DIV {_RUN_LINES} = run AND id BETWEEN low AND high")
        records_df = lines_df.join(spans_df, in_span, "anti").selectExpr(
            "line AS record_text"
        )
        if observation.get["edges"]:
            multiline_df = lines_df.join(
                spans_df.where("opening > 0"), in_span
            ).withColumn("number", F.expr("id + shift"))
            records_df = records_df.union(self._joined(multiline_df))
        return self._judged(records_df.where(~csv.is_blank(col("record_text"))))

    def _numbered_lines(self) -> DataFrame:
        """Return every line with its ``ending`` (CR or LF) and an ``id`` that is consecutive within a file block.

        The reader splits on the more common terminator, and each task then splits on the other. CRLF yields an empty
        line. The result is materialized because block sizes depend on the available cores, so a rescan could assign
        different ids.
        """
        primary_sep, secondary_sep = sorted(
            "\n\r", key=lambda sep: self.head.count(sep.encode()), reverse=True
        )
        value = col("value")
        # Splitting would mask invalid UTF-8, so such lines are left intact and reported as malformed.
        segments = when(is_valid_utf8(value), split(value, secondary_sep)).otherwise(
            array(value)
        )
        text_df = _text(self.spark, self.path, primary_sep).select(
            col("_metadata.file_path").alias("part"),
            col("_metadata.file_block_start").alias("block"),
            segments.alias("pieces"),
        )
        lines_df = text_df.selectExpr(
            "part",
            "block",
            "size(pieces) AS count",
            "posexplode(pieces) AS (place, line)",
        )
        ending = (
            when(F.expr("place + 1 < count"), secondary_sep)
            .otherwise(primary_sep)
            .alias("ending")
        )
        line = col("line")
        flags = (line == self.header.header).alias(
            "is_header"
        ), csv.has_unbalanced_quotes(line).alias("is_edge")
        numbered_df = lines_df.select(
            "part",
            "block",
            line,
            ending,
            *flags,
            monotonically_increasing_id().alias("id"),
        )
        return materialize(numbered_df, {"parquet.block.size": LINE_GROUP_BYTES})

    def _joined(self, lines_df: DataFrame) -> DataFrame:
        """Concatenate the lines of each multiline record, bounding its length without changing its ``fault``.

        A record with more line breaks than the combined maximum length of all text columns must contain a bad value.
        Past that point, only lines that can end a field or have invalid UTF-8 are kept, and no more of them than a
        well-formed record could have.
        """
        max_chars = sum(field.max_length or 0 for field in self.dataset.fields)
        line = col("line")
        can_end_field = replace(line, lit('""')).contains('"')
        is_relevant = (
            F.expr(f"number - opening <= {max_chars}")
            | can_end_field
            | ~is_valid_utf8(line)
        )
        row_number = F.row_number().over(
            Window.partitionBy("part", "opening").orderBy("number")
        )
        truncated_df = (
            lines_df.where(is_relevant)
            .withColumn("place", row_number)
            .where(col("place") <= max_chars + 2 * self.header.width + 2)
        )
        text = concat(line, when(F.expr("id <=> closing"), "").otherwise(col("ending")))
        sorted_lines = array_sort(collect_list(struct("number", text.alias("text"))))[
            "text"
        ]
        records_df = truncated_df.groupBy("part", "opening").agg(
            array_join(sorted_lines, "").alias("record_text")
        )
        return records_df.select("record_text")

    def _judged(self, records_df: DataFrame) -> DataFrame:
        extra_columns = records_df.drop("record_text").columns
        file_metadata = {
            "dataset": self.dataset.name,
            "width": self.header.width,
            "positions": self.header.positions,
        }
        records_df = records_df.withColumns(
            {name: lit(value) for name, value in file_metadata.items()}
        )
        validated_df = apply_validation_rules(records_df, [self.dataset]).select(
            f"{self.dataset.name}.*", "fault", "bad_column", *extra_columns
        )
        return self.buckets.deal(validated_df) if self.buckets else validated_df


def _add_block_offsets(blocks_df: DataFrame) -> DataFrame:
    """Add each block's line and edge offsets within its part. ``id + shift`` is a line's number in the part."""
    part_window = Window.partitionBy("part")
    preceding_window = part_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(expr: str) -> Column:
        return coalesce(F.sum(F.expr(expr)).over(preceding_window), lit(0))

    offsets_df = blocks_df.selectExpr(
        "part",
        "block",
        "first",
        "last",
        "size(edges) AS n",
        "array_max(edges) AS last_edge",
    )
    offsets_df = offsets_df.withColumn(
        "shift", sum_preceding("last - first + 1") - col("first")
    ).select(
        "part",
        "block",
        "shift",
        sum_preceding("n").alias("edges_before"),
        F.sum("n").over(part_window).alias("all_edges"),
        F.max(col("last_edge") + col("shift"))
        .over(preceding_window)
        .alias("edge_before"),
    )
    return blocks_df.join(offsets_df, ["part", "block"]).withColumn(
        "opens_part", F.expr("first + shift = 0")
    )


def _find_record_spans(blocks_df: DataFrame) -> DataFrame:
    """Return the id range, ``low`` to ``high``, that each header or multiline record occupies in a block.

    ``opening`` is the line number of the record's first line, and ``closing`` is the id of its last line if that is
    in this block. Each span has one row per range-join bin (``run``) that it overlaps.
    """
    # A block that starts inside a record treats its first line as an extra edge.
    blocks_df = blocks_df.withColumn("carried", col("edges_before") % 2)
    blocks_df = blocks_df.withColumn(
        "bounds", F.expr("IF(carried = 1, array_prepend(edges, first), edges)")
    )
    record_spans_sql = """transform(bounds, (low, i) -> IF(i % 2 = 0 AND edges_before - carried + i + 1 < all_edges, struct(
        low,
        coalesce(get(bounds, i + 1), last) AS high,
        IF(i < carried, edge_before, low + shift) AS opening,
        get(bounds, i + 1) AS closing), NULL))"""
    header_span_sql = "IF(opens_part, struct(first AS low, first AS high, 0L AS opening, first AS closing), NULL)"
    spans_df = blocks_df.selectExpr(
        "part",
        "shift",
        f"inline(array_compact(array_append({record_spans_sql}, {header_span_sql})))",
    )
    return spans_df.withColumn(
        "run", F.expr(f"explode(sequence(low DIV {_RUN_LINES}, high DIV {_RUN_LINES}))")
    )


def _filter_compressed_files(files: Sequence[Location]) -> list[Location]:
    sample_by_extension = {file.path.rpartition(".")[2]: file for file in files}
    compressed_suffixes = tuple(
        f".{ext}" for ext, file in sample_by_extension.items() if file.is_compressed()
    )
    return [file for file in files if file.path.endswith(compressed_suffixes)]


def _text(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)


def _read_crlf_text(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.option(
        "mapreduce.input.linerecordreader.line.maxlength", MAX_LINE_BYTES
    )
    return reader.text(path, lineSep="\r\n", recursiveFileLookup=True)


def _is_crlf_delimited(head: bytes) -> bool:
    """Check that every line ending outside quotes is CRLF and none inside is. ``head`` may be truncated anywhere."""
    segments = head.removesuffix(b"\r").split(b'"')
    unquoted_text = b" ".join(segments[::2])
    quoted_text = b" ".join(segments[1::2])
    return (
        set(re.findall(rb"\r\n|\r|\n", unquoted_text)) == {b"\r\n"}
        and b"\r\n" not in quoted_text
    )


def _validate_header(spark: SparkSession, line: str, dataset: Dataset) -> Row:
    return validate_headers(
        create_small_df(spark, [(line, dataset.name)], "header string, dataset string")
    ).first()
