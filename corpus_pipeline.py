"""Pipeline that converts raw documents into shuffled token ID files.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
source table directory. Each output is checkpointed as Parquet in ``spark.checkpoint.dir`` and read back by the
next stage, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, treats null text as empty, and returns empty output for empty
input. All but the last preserve every input column, even if its name conflicts with an internal column.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import decontamination, mixing, near_duplicates, quality, token_files
from tillhouse.llm.queries import plan_quality_cascade, read_table
from tillhouse.session import build_session
from tillhouse.sources.scratch import new_scratch_path, temporary_tables


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Empty texts are dropped; duplicate rows get the same result."""
    return quality.filter_by_quality(docs, plan_quality_cascade(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Null IDs sort first, and ties on ID are broken by text hash. Only one of a set of identical rows is kept.
    """
    return near_duplicates.deduplicate_clusters(
        docs, near_duplicates.jaccard_join(docs).classes
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a window of a benchmark item. Rows sharing only an ID are checked separately."""
    contamination = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_contaminated_documents(docs, contamination)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and shuffle the result.

    Null is treated as its own source, and duplicate rows are sampled the same number of times.
    """
    return mixing.mix(docs, mixing.compute_sampling_rates(docs), numbered=False)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token IDs in the existing shuffled order and return an index of document positions.

    All rows are written, including duplicates. Empty text yields only the EOS token. Extra columns are not read.
    """
    folder = folder or new_scratch_path(spark, "tokens").path
    token_files.write_tokens(
        docs, folder, token_files.default_tokenizer_path(), by_id=False
    )
    return token_files.index_tokens(spark, folder)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token file index.

    Token files are written to ``token_folder``, which must be new, or by default to the shared scratch directory.
    Stage outputs are kept in the scratch directory for inspection; temporary tables are deleted after each stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = new_scratch_path(spark, name).path
        run_stage = (
            partial(stage, folder=token_folder) if stage is write_token_files else stage
        )
        with temporary_tables():
            run_stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled files of token ids."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, benchmark.parquet and any labels.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the token files and their index"
    )
    options = parser.parse_args()
    run(build_session(), options.tables, f"{options.output}/tokens").write.parquet(
        f"{options.output}/index"
    )
