from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import TextGenerator, create_corpus, with_conflicting_columns
from tracklore.llm.execution import store

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the input tables and return their directory.

    Documents 0 to 99 are toxic, 400 is a near-duplicate, 401 contains a benchmark item, and the rest are clean.
    """
    generator = TextGenerator(1)
    path = tmp_path_factory.mktemp("corpus")
    # A made-up word stands in for a real insult.
    texts = [
        generator.text(60) + " grimblewort" * (doc_id < 100) for doc_id in range(400)
    ]
    benchmark_item = generator.text(25)
    texts += [f"{texts[200]} more", f"{generator.text(40)} {benchmark_item}"]
    rows = [
        (doc_id, text, "large" if doc_id % 5 else "small")
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (rows, DOCUMENTS_SCHEMA),
        "labels": (
            [(doc_id, int(doc_id < 100)) for doc_id in range(0, 400, 2)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([benchmark_item], "item_id long, text string"),
    }
    for name, table in tables.items():
        create_corpus(spark, *table).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    rows = result_df.collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert result_df.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert set(range(100, 400, 5)) < set(doc_counts) < set(range(100, 400))
    assert max(doc_counts.values()) > 1 and len(rows) == pytest.approx(300, abs=1)
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_edge_case_rows_and_extra_columns_pass_through_all_stages(spark, folder):
    rows = [
        (None, None, None),
        (1, "", None),
        (2, "two words", None),
        (3, "ba do " * 100_000, None),
    ]
    docs = with_conflicting_columns(
        create_corpus(spark, [*rows, rows[2]], DOCUMENTS_SCHEMA)
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, folder))
        assert docs.columns == columns
    assert Counter(row[:3] for row in docs.collect()) == Counter(rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, create_corpus(spark, [], DOCUMENTS_SCHEMA), folder).isEmpty()
