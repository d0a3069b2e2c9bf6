from collections import Counter

import pytest

import corpus_pipeline
from starsift.llm.tables import keep
from starsift.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.support import create_df, collect_sorted, sample_dir

BENCHMARK_TEXT = generate_text(30, 77)
CONTAMINATED_DOC = (30, f"{generate_text(90, 8)} {BENCHMARK_TEXT}", "en", "a")


def test_each_stage_filters_rows_and_run_applies_all_stages(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    docs = input_docs = read_table(spark, data_dir, "documents")
    row_counts = Counter(collect_sorted(input_docs))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, data_dir))
        previous_counts = row_counts
        row_counts = Counter(collect_sorted(docs))
        assert docs.dtypes == input_docs.dtypes
        assert (
            set(row_counts) < set(previous_counts)
            and len(row_counts) > len(previous_counts) / 2
        )
        assert max(row_counts.values()) == (3 if name == "mixing" else 1)

    shards = corpus_pipeline.run(spark, data_dir, str(tmp_path / "shards"))
    assert Counter(collect_sorted(shards, *input_docs.columns)) == row_counts
    assert len(list(tmp_path.glob("shards/shard=*"))) == 24


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [([*corpus.edge_case_rows(), CONTAMINATED_DOC], {5, 6, 7, 8, None}), ([], set())],
    ids=["odd", "empty"],
)
def test_handles_edge_case_and_empty_input(spark, tmp_path, rows, survivors):
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "kept", "contaminated", "target"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = create_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert shards.columns == [*docs.columns, "slot", "shard"]
    assert {doc_id for (doc_id,) in collect_sorted(shards, "doc_id")} == survivors
