"""Test the pipeline end to end on a corpus with one injected defect per stage."""

import pytest

import corpus_pipeline
from siltgate.llm.storage import store
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df

BENCHMARK_ITEM = generate_text("item", 30)
STORY = generate_text("story", 200)
ROWS = [
    (1, f"Accept all cookies\n{STORY}"),
    (2, "12345 67890"),
    (3, f"Accept all cookies!\n{generate_text(3, 50)}"),
    (4, "\n".join(" ".join(STORY.split()[i : i + 20]) for i in range(0, 200, 20))),
    (5, f"{generate_text(5, 80)} {BENCHMARK_ITEM} {generate_text(-5, 80)}"),
    (6, STORY),
]


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(rows, item=BENCHMARK_ITEM):
        docs = documents(spark, rows).selectExpr("*", "'xx' AS lang", "0L AS n_chars")
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        items = make_df(spark, [(0, item)], "item_id bigint, text string")
        items.write.parquet(f"{tmp_path}/benchmark.parquet")
        return docs, str(tmp_path)

    return write_tables


def test_each_stage_removes_only_its_target_defect(spark, tables):
    docs, data_dir = tables(ROWS + EDGE_CASE_ROWS)
    input_dtypes, dropped_ids = docs.dtypes, {}

    for name, stage in corpus_pipeline.STAGES:
        stage_input = docs
        docs = store(stage(spark, docs, data_dir))
        dropped = stage_input.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids[name] = {row.doc_id for row in dropped.collect()}

    assert dropped_ids == {
        "language_id": {2, 9001, 9002, 9003, None},
        "line_dedup": {6, None},
        "near_duplicates": {4, 9006},
        "decontamination": {5},
        "packing": set(),
    }
    assert stage_input.dtypes == input_dtypes
    cleaned_row = stage_input.filter("doc_id = 3").first()
    assert (cleaned_row.text, cleaned_row.n_chars) == (
        generate_text(3, 50),
        len(generate_text(3, 50)),
    )


def test_contaminated_document_is_dropped_after_line_dedup_alters_the_item(
    spark, tables
):
    item = f"{generate_text('head', 20)}\nThe.\n{generate_text('tail', 19)}"
    rows = [
        (1, f"{generate_text(1, 50)}\nThe."),
        (2, f"{generate_text(2, 80)} {item} {generate_text(-2, 80)}"),
    ]

    plan = corpus_pipeline.run(spark, tables(rows, item)[1])

    assert {row.doc_id for row in plan.collect()} == {1}


def test_empty_input_returns_empty_packing_plan(spark, tables):
    assert corpus_pipeline.run(spark, tables([])[1]).isEmpty()
