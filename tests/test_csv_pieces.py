"""Test that reading a CSV file in byte ranges matches a sequential read, regardless of chunk boundaries."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from nightledger.sources.csv_pieces import (
    split_into_chunks,
    assemble_chunks,
    split_large_content,
)
from nightledger.sources.yearly_csv import read_records, read_yearly_csv
from tests.support import rows_of

# Synthetic field values. Some contain text that would parse as complete records if quoting were ignored.
FIELDS = [
    "plain",
    "Café",
    "a,b",
    '"',
    '""',
    "two\nlines",
    "\r\n\r\n",
    '\n9,"x",y\n',
    "long\n" * 40,
    " padded ",
    "",
]


def to_csv_text(records: list[list[str]], line_terminator: str = "\n") -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def make_random_records(seed: int, n_records: int) -> list[list[str]]:
    rng = random.Random(seed)
    records = [[str(index), *rng.choices(FIELDS, k=2)] for index in range(n_records)]
    return [["No", "Two\nlines", "Last"], *records, ["Total"]]


@pytest.mark.parametrize("piece_bytes", [2, 37, 400])
def test_records_and_record_numbers_are_independent_of_chunk_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr("nightledger.sources.csv_pieces._MOST_TASKS", 4)
    file_contents = {
        "unix 100%.csv": to_csv_text(make_random_records(1, 40)),
        "windows.csv": "\N{BYTE ORDER MARK}"
        + to_csv_text(make_random_records(2, 40), "\r\n").rstrip(),
        "blank lines.csv": "\N{BYTE ORDER MARK}"
        + "\n" * 50
        + to_csv_text(make_random_records(3, 9), "\n\n\n")
        + "\n" * 500,
        "header.csv": "only,a,header\n",
        "nothing.csv": "\n" * 60,
    }
    expected = []
    for name, text in sorted(file_contents.items()):
        (tmp_path / name).write_bytes(text.encode())
        records = list(
            filter(
                None,
                csv.reader(io.StringIO(text.lstrip("\N{BYTE ORDER MARK}"), newline="")),
            )
        )
        expected += [
            (index, 0 < index == len(records) - 1, fields)
            for index, fields in enumerate(records)
        ]
    actual = rows_of(read_records(spark, str(tmp_path), 2016, piece_bytes).distinct())
    assert [
        (index, is_footer, *csv.reader([record]))
        for _, index, is_footer, record in actual
    ] == expected


def test_single_file_is_read_in_parallel_and_only_footer_is_dropped(spark, tmp_path):
    header, *records, footer = make_random_records(4, 300)
    (tmp_path / "17.csv").write_bytes(
        to_csv_text([header, *records, footer]).encode("latin-1")
    )
    df = read_yearly_csv(spark, f"{tmp_path}/17.csv", 2017, piece_bytes=2000)
    assert df.columns == header
    assert rows_of(df) == sorted(
        tuple(field or None for field in record) for record in records
    )
    assert df.select(spark_partition_id()).distinct().count() >= 5
    chunks_df = split_into_chunks(spark.read.load(str(tmp_path), "binaryFile"), 2000)
    assert chunks_df.agg(F.max(length("content"))).first()[0] < 2500


@pytest.mark.parametrize("piece_bytes", [2, 61])
def test_content_chunks_are_valid_csv_and_contain_each_record_once(spark, piece_bytes):
    header, *records = make_random_records(5, 30)
    text = to_csv_text([header, *records], "\r\n")
    splittable_rows = [
        (encoding, text.encode(encoding)) for encoding in ("latin-1", "utf-8-sig")
    ]
    unsplit_rows = [
        ("null", None),
        ("short", b"a"),
        ("unclosed", b'a\n"' + b"x\n" * 99),
    ]
    ranges_df = split_large_content(
        spark.createDataFrame(
            splittable_rows + unsplit_rows, "name string, content binary"
        ),
        piece_bytes,
    )
    assert rows_of(ranges_df.filter("range IS NULL"), "name", "content") == unsplit_rows

    chunks = assemble_chunks(
        ranges_df.filter("range IS NOT NULL").select("name", "range"),
        "name",
        piece_bytes,
        4,
    ).collect()

    actual = []
    for chunk in chunks:
        chunk_header, *chunk_records = csv.reader(
            io.StringIO(chunk.content.decode(chunk.name), newline="")
        )
        assert (chunk_header, chunk.is_last) == (
            header,
            chunk_records[-1:] == records[-1:],
        )
        actual += [
            (chunk.name, *indexed_record)
            for indexed_record in enumerate(chunk_records, chunk.records_before)
        ]
    assert sorted(actual) == [
        (name, *indexed_record)
        for name, _ in splittable_rows
        for indexed_record in enumerate(records)
    ]
    assert len(chunks) > 10


def test_rejects_large_file_with_unclosed_quote(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('a,b\n1,"open\n' + "2,x\n" * 50)
    with pytest.raises(Exception, match="never closed in .*broken.csv"):
        read_yearly_csv(spark, str(tmp_path), 2016, piece_bytes=100).collect()


def test_rejects_mismatched_headers_within_a_year(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\nTotal\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\nTotal\n")
    with pytest.raises(Exception, match="header differs"):
        read_yearly_csv(spark, str(tmp_path), 2016).collect()


def test_bom_and_ragged_rows_do_not_affect_columns(spark, tmp_path):
    (tmp_path / "16.csv").write_bytes(
        '\N{BYTE ORDER MARK}"a",b\r\n1\r\n\r\n2,é,surplus\r\nTotal'.encode()
    )
    df = read_yearly_csv(spark, str(tmp_path), 2016, piece_bytes=12)
    assert (df.columns, rows_of(df)) == (["a", "b"], [("1", None), ("2", "é")])
