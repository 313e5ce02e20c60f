import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    replace_word,
)
from tests.support import collect_multiset, collect_rows
from tillhouse.llm import queries
from tillhouse.sources.scratch import materialize

CONTAMINATED_TEXT = generate_text(15, 500)
QUERIES = [
    function
    for function in vars(queries).values()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def write_corpus(folder, rows) -> str:
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array(
            [("web", "web", None)[i % 3] for i in range(len(rows))], pa.string()
        ),
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [CONTAMINATED_TEXT]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    clean_rows = [(i, generate_text(100, i)) for i in range(100, 160)]
    dirty_rows = [
        # This low-quality duplicate has the smallest ID, but is filtered out before deduplication picks a row to keep.
        (1, clean_rows[0][1].upper()),
        (201, clean_rows[1][1]),
        (202, replace_word(clean_rows[2][1], 50, "changed")),
        (
            203,
            f"{generate_text(60, 203)} {CONTAMINATED_TEXT.replace('b', 'B').replace(' ', ', ')}",
        ),
    ]
    folder = write_corpus(tmp_path, clean_rows + dirty_rows + make_edge_case_rows())
    stage_dfs = [queries.read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])

    _, filtered, deduplicated, decontaminated, mixed, indexed = (
        collect_multiset(df.select("doc_id")) for df in stage_dfs
    )
    assert decontaminated == {
        **{(doc_id,): 1 for doc_id, _ in clean_rows},
        (903,): 2,
        (None,): 1,
        (2**63 - 1,): 1,
    }
    assert deduplicated - decontaminated == {(203,): 1}
    assert filtered - deduplicated == {(201,): 1, (202,): 1, (903,): 1}
    assert set(mixed) <= set(decontaminated)
    assert mixed == indexed != decontaminated
    token_ranges = collect_rows(
        stage_dfs[-1].orderBy("start").select("start", "n_tokens")
    )
    assert [start for start, _ in token_ranges] == [
        0,
        *(start + length for start, length in token_ranges[:-1]),
    ]


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    folder = write_corpus(tmp_path_factory.mktemp("empty"), [])
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query=query: query(spark, folder).count())
            for query in [corpus_pipeline.run, *QUERIES]
        }


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, *QUERIES], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_no_rows(empty_results, query):
    assert empty_results[query].result() == 0
