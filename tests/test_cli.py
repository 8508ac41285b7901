import pytest

from tests.rough_tables import write_rows
from tests.rows import DEFAULT_TRACK, update
from tracklore.cli import main
from tracklore.sources.tables import Warehouse


def test_queries_command_lists_descriptions(capsys):
    main(["queries"])
    assert "One labelled row per song" in capsys.readouterr().out


def test_query_command_prints_and_saves_result(spark, tables, tmp_path, capsys):
    main(
        [
            "query",
            "major_category_counts",
            tables("sf0.001"),
            "--save-to",
            str(tmp_path),
        ]
    )
    assert "Record Of The Year" in capsys.readouterr().out
    assert Warehouse(spark, str(tmp_path)).read("major_category_counts").count() == 4


def test_daily_command_runs_pipeline(spark, tables, tmp_path, capsys):
    catalog_path = tmp_path / "catalog.csv"
    source_dir = tables("sf0.001")
    catalog_path.write_text(
        ",".join(DEFAULT_TRACK) + "\n" + ",".join(map(str, DEFAULT_TRACK.values()))
    )
    options = [
        "--awards",
        source_dir,
        "--call-logs",
        source_dir,
        "--rules",
        source_dir,
        "--awards-order",
        "year",
        "title",
    ]
    main(["daily", str(catalog_path), str(tmp_path / "target"), *options])
    assert "export|      1|        1|" in capsys.readouterr().out


def test_stream_command_processes_available_files(spark, tables, tmp_path, capsys):
    (tmp_path / "track_updates").mkdir()
    write_rows(
        tmp_path / "track_updates/first.parquet", "track_updates", [update(1, "T", 0)]
    )
    main(
        [
            "stream",
            "genre-activity",
            str(tmp_path),
            tables("sf0.001"),
            str(tmp_path / "target"),
        ]
    )
    assert "2025-03-01|    Rock/Metal|      1|" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, shown",
    [
        (["train", "award-wins"], "win_probability"),
        (["apply-updates"], "reason"),
        (["refresh-profiles"], "updated"),
    ],
)
def test_job_commands_print_and_publish_results(
    spark, tables, tmp_path, capsys, command, shown
):
    main([*command, tables("sf0.001"), str(tmp_path)])
    assert shown in capsys.readouterr().out
    assert list(tmp_path.rglob("_PUBLISHED"))
