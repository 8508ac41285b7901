import json
from math import nan

import pytest

from tests.rows import create_df
from tracklore.sources.json_records import read_json_records, write_json_records

SCHEMA = "id bigint, text string, share double"


def test_round_trip_preserves_values_except_nan(spark, tmp_path):
    df = create_df(
        spark,
        SCHEMA,
        [
            (1, "null", 0.1 + 0.2),
            (2, ' "1"\n🌙', nan),
            (3, "", 1e-300),
            (2**63 - 1, None, None),
        ],
    )
    write_json_records(df, str(tmp_path / "out"))
    actual = sorted(
        map(tuple, read_json_records(spark, str(tmp_path / "out"), df.schema).collect())
    )
    assert actual == [
        (1, "null", 0.1 + 0.2),
        (2, ' "1"\n🌙', None),
        (3, "", 1e-300),
        (2**63 - 1, None, None),
    ]
    lines = [
        line
        for file in (tmp_path / "out").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [df.columns] * 4


@pytest.mark.parametrize("indent", [None, 2])
def test_reads_top_level_json_array(spark, tmp_path, indent):
    file = tmp_path / "records.json"
    file.write_text(
        " \n" * 100_000
        + json.dumps([{"id": 1, "text": "a"}, {"id": 2, "share": 0.5}], indent=indent)
    )
    df = read_json_records(spark, str(file), create_df(spark, SCHEMA, []).schema)
    assert df.collect() == [(1, "a", None), (2, None, 0.5)]


def test_malformed_record_raises(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "records.json").write_text('{"id": 1}\n{"id": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_json_records(
            spark, str(tmp_path), create_df(spark, SCHEMA, []).schema
        ).collect()
