"""Deletion vectors, which let readers skip replaced rows without shuffling the table.

Finding the latest row per key otherwise requires joining the table with all its changes on every read. Instead, a
writer that knows which rows it replaces records their Parquet file and row index. At one bit per row, the deletion
vector is small enough to broadcast, so reading the table remains a scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.schemas import LONG, TEXT, schema

_WORDS_PER_BLOCK = 16
_BLOCK_ROWS = 64 * _WORDS_PER_BLOCK

# About 50 MB, covering at least 200 million stored rows. Above this, Spark chooses the join strategy.
MAX_BROADCAST_BLOCKS = 200_000

# One bitmap row per file block that contains replaced rows.
DELETION_VECTOR_SCHEMA = schema(
    _in_folder=TEXT, _in_file=TEXT, _block=LONG, _bits=ArrayType(LONG)
)

# The physical position of a scanned row. Spark generates unique file names for every write.
ROW_POSITION_EXPRS = {
    "_folder": "split_part(_metadata.file_path, '/', -2)",
    "_file": "_metadata.file_name",
    "_index": "_metadata.row_index",
}
ROW_POSITION_COLUMNS = [
    f"{expr} AS {name}" for name, expr in ROW_POSITION_EXPRS.items()
]

# Join condition that matches a row's position to the bitmap block marking it as deleted.
IS_DELETED_SQL = (
    f"_file = _in_file AND _index DIV {_BLOCK_ROWS} = _block"
    f" AND getbit(_bits[int(_index % {_BLOCK_ROWS} DIV 64)], int(_index % 64)) = 1"
)


def extend_deletion_vector(vector_df: DataFrame, deleted_df: DataFrame) -> DataFrame:
    """Return the deletion vector with the row positions in ``deleted_df`` added."""
    word_exprs = (
        f"IF(_index % {_BLOCK_ROWS} DIV 64 = {n}, shiftleft(1L, int(_index % 64)), 0L)"
        for n in range(_WORDS_PER_BLOCK)
    )
    new_blocks_df = deleted_df.selectExpr(
        "_folder",
        "_file",
        f"_index DIV {_BLOCK_ROWS}",
        f"array({', '.join(word_exprs)})",
    )
    bit_or_sql = ", ".join(f"bit_or(_bits[{n}])" for n in range(_WORDS_PER_BLOCK))
    return (
        vector_df.union(new_blocks_df)
        .groupBy("_in_folder", "_in_file", "_block")
        .agg(F.expr(f"array({bit_or_sql}) AS _bits"))
    )


def counts(vector_df: DataFrame) -> dict[str, int]:
    """Count deleted rows per directory. A table has few directories, so the result is safe to collect."""
    deleted_count = F.expr(
        "sum(aggregate(_bits, 0, (total, word) -> total + bit_count(word)))"
    )
    return dict(vector_df.groupBy("_in_folder").agg(deleted_count).collect())
