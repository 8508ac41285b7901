import csv
import io
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows
from tests.rows import create_df
from tracklore.operators.cleaning import SchemaError
from tracklore.sources import csv_delivery
from tracklore.sources.csv_files import export_csv, read_export, scan_csv

EDGE_CASE_VALUES = [
    "",
    " ",
    " x\t",
    "NA",
    "null",
    'a"b',
    '"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "a\\",
    '\\"',
    "#x",
    "🌙",
]
HEADER = "name,count,share,flag"


@pytest.fixture
def layout(spark):
    return StructType.fromDDL("name string, count bigint, share double, flag boolean")


def deliver(spark, folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return csv_delivery.read_delivery(spark, str(folder))


@pytest.mark.parametrize("block_bytes", ["300", "128m"])
def test_parses_records_across_partition_boundaries(
    spark, settings, tmp_path, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    rng = random.Random(11)
    # Synthetic values that are deliberately hard to parse, built from quotes, commas and line breaks.
    tokens = ['"', '""', ",", "\n", "\n", "\r\n", '","', "x"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in "ab"]
        for _ in range(400)
    ]
    records[7][0] = "long\n" * 400
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b"], *records])
    delivery = deliver(spark, tmp_path, {"big.csv": buffer.getvalue()})
    validated_df = csv_delivery.check_records(
        delivery, StructType.fromDDL("a string, b string")
    )
    expected = [
        (record_no, "accepted", *fields)
        for record_no, fields in enumerate(records, start=1)
    ]
    assert_same_rows(
        validated_df.select("record_no", "verdict", "a", "b").collect(), expected
    )


@pytest.mark.parametrize("block_bytes", ["200k", "128m"])
def test_unclosed_quote_detection_spans_whole_file(
    spark, settings, tmp_path, layout, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    valid_line = "x,1,1,true\n"
    prefix = f'{HEADER}\n{valid_line}"opened\n{valid_line * 60_000}'
    delivery = deliver(
        spark,
        tmp_path,
        {"broken.csv": prefix, "long.csv": f'{prefix}closed",1,1,true\n{valid_line}'},
    )
    grouped = csv_delivery.check_records(delivery, layout).groupBy(
        "file_name", "verdict"
    )
    assert_same_rows(
        grouped.agg(count_distinct("record_no"), F.max("record_no")).collect(),
        [
            ("broken.csv", "accepted", 1, 1),
            ("broken.csv", "unclosed_quote", 60_001, 60_002),
            ("long.csv", "accepted", 3, 3),
        ],
    )
    assert dict(delivery.headers.select("file_name", "record_count").collect()) == {
        "broken.csv": 60_002,
        "long.csv": 3,
    }


def test_reports_files_skipped_by_spark(spark, tmp_path):
    files = {
        "ok.csv": HEADER,
        "_a.csv": HEADER,
        "_old/b.csv": HEADER,
        "empty, too.csv": "",
        "_SUCCESS": "",
    }
    assert dict(
        deliver(spark, tmp_path, files).headers.select("file_name", "unread").collect()
    ) == {
        "ok.csv": None,
        "_a.csv": "hidden_name",
        "_old/b.csv": "hidden_name",
        "empty, too.csv": "empty_file",
    }


def test_assigns_validation_status_to_each_record(spark, tmp_path, layout):
    expected_by_record = {
        " x ,+7,1.5e-1,tRuE": ("accepted", " x ", 7, 0.15, True),
        '"NA","-3",2.,"false"': ("accepted", None, -3, 2.0, False),
        '12" Mix\\,,nan,None': ("accepted", '12" Mix\\', None, None, None),
        "x,1.0,1,true": ("bad_value",),
        "x, 1,1,true": ("bad_value",),
        "x,99999999999999999999,1,true": ("bad_value",),
        "x,1,1d,true": ("bad_value",),
        "x,1,Infinity,true": ("bad_value",),
        "x,1,1,yes": ("bad_value",),
        "x,1,1": ("wrong_field_count",),
        "x,1,1,true,": ("wrong_field_count",),
        "": ("wrong_field_count",),
        '"never closed,1,1,true': ("unclosed_quote",),
    }
    delivery = deliver(
        spark, tmp_path, {"a.csv": "\n".join([HEADER, *expected_by_record])}
    )
    validated_df = csv_delivery.check_records(delivery, layout).orderBy("record_no")
    actual = validated_df.select("text", "verdict", *layout.names).collect()
    assert {
        row[0]: row[1:] if row[1] == "accepted" else row[1:2] for row in actual
    } == expected_by_record


def test_validates_each_file_against_its_own_header(spark, tmp_path, layout):
    files = {
        "indexed +%.csv": f"\ufeff,{HEADER}\r\nanything,x,1,1,true\r\nx,1,1,true\r\n",
        "march/quoted.csv": '"name","count","share","flag"\nx,,1,true\nx,one,1,true\n',
        "header only.csv": HEADER,
        "reordered.csv": "count,name,share,flag\n1,x,1,true\n",
        "large.csv.parts/0": f'{HEADER}\nx,1,1,true\n"two\n',
        "large.csv.parts/1": 'lines",1,1,true\n',
    }
    assert_same_rows(
        csv_delivery.summarize_delivery(
            deliver(spark, tmp_path, files), layout
        ).collect(),
        [
            ("indexed +%.csv", True, 2, 1, 1, 0, 0),
            ("march/quoted.csv", True, 2, 1, 0, 1, 1),
            ("header only.csv", True, 0, 0, 0, 0, 0),
            ("reordered.csv", False, 1, 0, 0, 0, 0),
            ("large.csv", True, 2, 2, 0, 0, 0),
        ],
    )


def test_read_delivery_accepts_single_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text(HEADER)
    headers_df = csv_delivery.read_delivery(spark, str(tmp_path / "one.csv")).headers
    assert headers_df.select("file_name", "header").collect() == [("one.csv", HEADER)]


@pytest.mark.parametrize("read", [csv_delivery.read_delivery, scan_csv])
def test_missing_path_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "absent"))


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f',{HEADER}\n0,"say ""hi""\nagain",NA,1,True\n1,None,2,0.5,n/a\n'
    )
    df = scan_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "double",
        "boolean",
    ]
    assert_same_rows(
        df.collect(), [(0, 'say "hi"\nagain', None, 1.0, True), (1, None, 2, 0.5, None)]
    )


def test_scan_numbers_records_across_splits_in_file_name_order(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    (tmp_path / "B.csv").write_text(
        "n,text\n" + "".join(f'{n},"two\nlines"\n' for n in range(200))
    )
    (tmp_path / "a.csv").write_text("n,text\n")
    (tmp_path / "c.csv").write_text(
        ",n,text\n" + "".join(f"0,{n},x\n" for n in range(200, 300)) + "\n"
    )
    df = scan_csv(
        spark, str(tmp_path), StructType.fromDDL("n bigint"), position="place"
    )
    assert sorted(df.collect()) == [(n, n) for n in range(300)]


@pytest.mark.parametrize(
    "second, error, message",
    [
        ("b,a\n2,1\n", SchemaError, "do not match"),
        ("", SchemaError, "empty_file"),
        ("a,b\n1\n", Exception, "Record 1"),
    ],
)
def test_scan_rejects_mismatched_empty_or_malformed_files(
    spark, tmp_path, second, error, message
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(error, match=message):
        scan_csv(
            spark, str(tmp_path), StructType.fromDDL("a bigint, b bigint")
        ).collect()


def test_export_round_trips_and_preserves_order(spark, tmp_path, many_partitions):
    rows = [
        (2**62 + i, text, i / 7, True) for i, text in enumerate(EDGE_CASE_VALUES * 5)
    ]
    df = create_df(
        spark, "id bigint, text string, share double, flag boolean", reversed(rows)
    )
    export_csv(df.orderBy("id"), str(tmp_path / "out"))
    assert (
        sorted(
            map(tuple, read_export(spark, str(tmp_path / "out"), df.schema).collect())
        )
        == rows
    )

    files = sorted((tmp_path / "out").glob("*.csv"))
    exported_rows = []
    for file in files:
        header, *records = csv.reader(
            io.StringIO(file.read_bytes().decode(), newline="")
        )
        assert header == df.columns
        exported_rows += [
            (int(id_), text, float(share), flag == "true")
            for id_, text, share, flag in records
        ]
    assert len(files) > 1 and exported_rows == rows


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("precious")
    with pytest.raises(AnalysisException):
        export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()
