"""Test every corpus query against Parquet tables that are empty or contain edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import create_corpus, with_conflicting_columns
from tracklore.llm import queries

EXPECTED_SCHEMAS = {
    queries.document_languages: "held_out boolean, lang_pred string, score double",
    queries.document_shards: "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    queries.near_duplicate_groups: "n_shingles bigint, component_id bigint, kept boolean",
    queries.document_token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.documents_without_similar_lines: "text string, n_lines int, n_removed int",
    queries.source_mixture: (
        "source string, n_tokens bigint, exponent double, weight double, epoch int, block bigint, position double"
    ),
    queries.benchmark_contamination: (
        "contaminated boolean, n_matches int, "
        "matches array<struct<item_id:bigint,first_word:bigint,n_words:bigint,similarity:double>>"
    ),
    queries.document_toxicity: "held_out boolean, score double, predicted int",
    queries.document_likelihoods: (
        "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ),
}
TEXTS = [
    None,
    "",
    " \n\t",
    "\0",
    "😀 語",
    "one two three four five",
    "one two three four five",
    "<|endoftext|>",
]
DOCUMENTS = [
    (2**62 * (index % 3 - 1) + index, text, "en", None)
    for index, text in enumerate(TEXTS)
]
DOCUMENTS += [DOCUMENTS[5], (None, "no id", None, None), (None, None, None, None)]
TABLES = {
    "documents": (DOCUMENTS, "doc_id long, text string, lang string, source string"),
    "labels": (
        [(4, 1), (7, 0), (7, 0), (1, None), (None, 1)],
        "doc_id long, toxic int",
    ),
    "benchmark": ([(1, "two three"), (None, None)], "item_id long, text string"),
}


def write_tables(spark, data_dir, filled: bool) -> str:
    for name, (rows, schema) in TABLES.items():
        df = with_conflicting_columns(
            create_corpus(spark, rows if filled else [], schema)
        )
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, because each spends most of its time waiting on small stages."""
    data_dirs = {
        filled: write_tables(spark, tmp_path_factory.mktemp("corpus"), filled)
        for filled in (False, True)
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            (query, filled): pool.submit(query, spark.newSession(), data_dir)
            for query in EXPECTED_SCHEMAS
            for filled, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("filled", [False, True])
@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_returns_one_row_per_document_even_after_shuffle_output_loss(
    spark, results, query, filled
):
    result_df = results[query, filled].result()
    rows = result_df.collect()
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == f"doc_id bigint, {EXPECTED_SCHEMAS[query]}"
    )
    ids = [row[:1] for row in DOCUMENTS if filled]
    # The mixture plan treats rows that share a doc_id as a single document.
    assert_same_rows(
        [row[:1] for row in rows], set(ids) if query is queries.source_mixture else ids
    )

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), rows)
