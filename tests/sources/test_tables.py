from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit

from tests.comparison import assert_same_rows
from tests.rows import collect_column, create_df
from tracklore import schemas
from tracklore.operators.cleaning import SchemaError
from tracklore.sources.change_table import ChangeTable
from tracklore.sources.tables import (
    conform_to_schema,
    default_excluded_categories,
    default_genre_map,
    read_source,
)
from tracklore.storage import scratch
from tracklore.storage.files import Location


def create_failing_df(spark):
    return spark.range(0, 4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('boom'), id) AS id"
    )


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="boom"):
        warehouse.replace("numbers", create_failing_df(spark))
    assert collect_column(warehouse.read("numbers"), "id") == [0, 1]
    warehouse.replace("numbers", spark.range(1).toDF("other"))
    assert warehouse.read("numbers").columns == ["other"]


def test_partially_written_table_is_treated_as_absent(spark, warehouse):
    with pytest.raises(Exception, match="boom"):
        warehouse.replace("numbers", create_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")
    assert warehouse.create_if_absent("numbers", spark.range(2), key="id")
    assert not warehouse.create_if_absent("numbers", spark.range(5), key="id")
    assert warehouse.read("numbers").count() == 2


def test_conform_to_schema_allows_only_widening_casts(spark):
    narrow_df = create_df(
        spark, "extra int, followers int, artist_name string", [(0, 1, "Ana")]
    )
    assert conform_to_schema(narrow_df, schemas.FOLLOWERS).dtypes == [
        ("artist_name", "string"),
        ("followers", "bigint"),
    ]
    with pytest.raises(SchemaError, match="followers as double"):
        conform_to_schema(
            narrow_df.withColumn("followers", lit(1.5)), schemas.FOLLOWERS
        )


@pytest.mark.parametrize(
    "name, default",
    [
        ("genre_map", default_genre_map),
        ("excluded_categories", default_excluded_categories),
    ],
)
def test_default_rules_match_source_tables(spark, tables, name, default):
    assert_same_rows(
        default(spark).collect(), read_source(spark, tables("sf0.001"), name).collect()
    )


def test_upserts_respect_precedence_across_replays_and_compaction(spark, tmp_path):
    schema = create_df(spark, "key string, version int", []).schema
    change_table = ChangeTable(
        spark, str(tmp_path), schema, ["key"], [desc("version")], compact_every=2
    )
    assert change_table.last_batch() is None and change_table.read().isEmpty()
    batches = [
        (0, [("a", 1), ("b", 5)]),
        (1, [("a", 2)]),
        (2, [("b", 3)]),
        (2, [("b", 3)]),
        (10, [("c", 1)]),
    ]
    for batch_id, rows in batches:
        change_table.apply(create_df(spark, schema, rows), batch_id)
    assert change_table.last_batch() == 10
    assert_same_rows(change_table.read().collect(), [("a", 2), ("b", 5), ("c", 1)])
    assert ("a", 1) not in change_table.stored_rows().collect()
    for _ in range(2):
        change_table.apply(create_df(spark, schema, [("a", 9)]), 11)
        assert_same_rows(
            change_table.stored_rows().collect(),
            [("a", 2), ("b", 5), ("c", 1), ("a", 9)],
        )


def test_compaction_limits_write_amplification(spark, tmp_path):
    change_table = ChangeTable(
        spark, str(tmp_path), spark.range(0).schema, ["id"], ["id"], compact_every=3
    )
    for batch_id in range(9):
        change_table.apply(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert collect_column(change_table.stored_rows(), "id") == list(range(9))
    assert spark.read.parquet(f"{tmp_path}/*/*").filter("id = 0").count() == 2


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert scratch.create_scratch_folder(spark, "test").startswith(
        scratch.get_shared_folder(spark)
    )
    assert spark.sparkContext.getCheckpointDir() is not None


def test_shared_folder_falls_back_to_warehouse_dir(spark, tmp_path):
    checkpoint_dirs = []
    fake_context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    fake_spark = SimpleNamespace(
        sparkContext=fake_context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert (
        [scratch.get_shared_folder(fake_spark)]
        == checkpoint_dirs
        == list(map(str, tmp_path.iterdir()))
    )


def test_read_text_returns_entire_file(spark, tmp_path):
    (tmp_path / "model.json").write_text("é" * 100_000)
    assert Location(spark, str(tmp_path / "model.json")).read_text() == "é" * 100_000
