"""Tests for WARC reads and writes on synthetic pages, including record-like payloads and corrupt files."""

import gzip
import hashlib
from itertools import accumulate

import pytest

from nightledger.llm import jobs, warc
from nightledger.llm.warc_records import serialize
from tests.llm.corpus import table
from tests.support import rows_of

SCHEMA = "page_id long, url string, html string"


def record(block, record_type="resource"):
    return serialize({"WARC-Type": record_type}, block, compressed=False)


@pytest.mark.parametrize("compressed", [False, True])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, compressed
):
    embedded_records = record(b"decoy", "response").decode() * 3
    texts = {9: "é" * 50, 4: "é" * 50, 7: "é" * 50, 1: "a" * 99, 2: "a" * 99}
    texts |= {3: None, 5: "", 6: embedded_records, 8: "z" * 300_000}
    rows = [
        (page_id, "http://example.com/a b\r\n\r\nWARC/1.1", html)
        for page_id, html in texts.items()
    ]
    archive_dir = f"{tmp_path}/an archive"
    warc.write_archives(
        table(spark, SCHEMA, [*rows, (3, None, None), (None, "", "lost")]),
        archive_dir,
        compressed,
    )

    index_df = warc.index_pages(
        warc.read_archives(spark, archive_dir, split_bytes=100_000)
    )

    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(texts.items())
    }
    record_info = dict.fromkeys(texts, ("response", None)) | dict.fromkeys(
        [7, 9], ("revisit", 4)
    )
    expected = [
        (n, len(payload), hashlib.sha256(payload).hexdigest(), *record_info[n])
        for n, payload in payloads.items()
    ]
    assert rows_of(index_df.drop("path", "offset")) == expected
    content = b"".join(file.read_bytes() for file in tmp_path.glob("*/*"))
    assert (gzip.decompress(content) if compressed else content).count(payloads[4]) == 1


def test_ignores_records_embedded_in_payloads(spark, tmp_path):
    def gzip_uncompressed(data):
        return gzip.compress(data, compresslevel=0)

    files = {}
    for name, encode in (("plain.warc", bytes), ("packed.warc.gz", gzip_uncompressed)):
        embedded_record = encode(record(b"decoy"))
        # The second payload ends with an embedded record that is immediately followed by a real one.
        blocks = [
            embedded_record * 12,
            embedded_record.removesuffix(b"\r\n\r\n"),
            b"",
            b"WARC/1.1\r\n",
            *[b"x" * 150] * 5,
        ]
        files[name] = [(block, encode(record(block))) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(data for _, data in files[name]))

    actual = rows_of(
        warc.read_archives(spark, str(tmp_path), split_bytes=350),
        "path",
        "offset",
        "payload",
    )

    for name, records in files.items():
        offsets = accumulate((len(data) for _, data in records), initial=0)
        expected = [(offset, block) for offset, (block, _) in zip(offsets, records)]
        assert [row[1:] for row in actual if row[0].endswith(name)] == expected


def test_reports_corruption_after_last_valid_record(spark, tmp_path):
    valid = record(b"good")
    (tmp_path / "cut.warc").write_bytes(valid + record(b"x" * 200)[:150])
    (tmp_path / "other.warc").write_bytes(b"no archive" + valid)
    (tmp_path / "empty.warc").touch()
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=len(valid))
    expected = [
        (0, "resource", len(valid)),
        (0, "unreadable", 10 + len(valid)),
        (len(valid), "unreadable", 150),
    ]
    assert rows_of(records_df, "offset", "record_type", "length") == expected
    with pytest.raises(
        Exception, match=f"cut.warc has 150 unreadable bytes from offset {len(valid)}"
    ):
        warc.index_pages(records_df.filter("endswith(path, 'cut.warc')"))


def test_archive_job_fails_on_data_loss_before_read_back(
    spark, sample, tmp_path, monkeypatch
):
    read_archives = warc.read_archives

    def truncate_file_and_read(*args):
        next(tmp_path.glob("out/*.gz")).write_bytes(b"")
        return read_archives(*args)

    monkeypatch.setattr(warc, "read_archives", truncate_file_and_read)
    with pytest.raises(OSError, match="were read back"):
        jobs.archived_pages(spark, sample, tmp_path / "out")


def test_parallel_read_matches_sequential_read(spark, sample, tmp_path):
    warc.write_archives(
        jobs.read_corpus(spark, sample, "pages"), f"{tmp_path}/out", compressed=False
    )
    expected = []
    for file in tmp_path.glob("out/*.warc"):
        with file.open("rb") as stream:
            while (offset := stream.tell()) < file.stat().st_size:
                header = dict(
                    line.rstrip().partition(b": ")[::2]
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(header[b"Content-Length"]) + 4)[:-4]
                expected.append((offset, block.partition(b"\r\n\r\n")[2]))
    records_df = warc.read_archives(spark, f"{tmp_path}/out", split_bytes=9000)
    assert rows_of(records_df, "offset", "payload") == sorted(expected)


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert (
        warc.write_archives(table(spark, SCHEMA, []), f"{tmp_path}/none").count() == 0
    )
    assert warc.index_pages(warc.read_archives(spark, f"{tmp_path}/none")).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, SCHEMA, []), f"{tmp_path}/none")
