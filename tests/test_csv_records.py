"""Tests for reading multiline CSV across input splits, using Python's csv module as the reference.

All test files, including the malformed ones, are synthetic.
"""

import csv
import random

import pytest

from sessionlens.cli import main
from sessionlens.runtime import session_settings
from sessionlens.schemas import TEXT_COLUMNS
from sessionlens.sources import csv_records
from sessionlens.sources.tables import read_input, read_numbered_sessions, read_output
from tests import made_up
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.work import capture_job_metrics

HEADER = ["Segment", *TEXT_COLUMNS]
EDGE_CASE_FRAGMENTS = [
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    '"',
    '""',
    ",",
    " ",
    "ёж",
    "a" * 40,
    '"\n"',
    "\\",
    "￿",
]


@pytest.fixture(autouse=True)
def small_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        yield


def write_log(path, n_rows: int, **dialect) -> list[list[str]]:
    """Write edge-case records, one spanning several splits, and return them as parsed by csv.reader."""
    rng = random.Random(n_rows)

    def make_text_fields() -> list[str]:
        return [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(3)))
            for _ in TEXT_COLUMNS
        ]

    rows = [[i % 7, *make_text_fields()] for i in range(n_rows)]
    rows[n_rows // 2][3] = "many\nlines," * 1000
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, **dialect).writerows([HEADER, *rows])
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))[1:]


def test_file_read_in_many_splits_matches_python_csv_reader(spark, tmp_path):
    records = write_log(path := tmp_path / "log.csv", 300, lineterminator="\n")
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 8
    expected = [
        (record_no, int(segment), *(field or None for field in fields))
        for record_no, (segment, *fields) in enumerate(records, 1)
    ]
    assert_rows_equal(read_numbered_sessions(spark, str(path)), expected)


def test_row_numbers_are_consecutive_across_fully_quoted_crlf_files(spark, tmp_path):
    (export_dir := tmp_path / "test_sessions.csv").mkdir()
    records = write_log(export_dir / "a.csv", 40, quoting=csv.QUOTE_ALL)
    (export_dir / "b.csv").write_text(",".join(HEADER) + "\n\n", encoding="utf-8-sig")
    records += write_log(export_dir / "c.csv", 9, quoting=csv.QUOTE_ALL)
    expected = [(position, *fields) for position, (_, *fields) in enumerate(records)]
    assert_rows_equal(read_input(spark, str(tmp_path), "test_sessions"), expected)


def test_multiline_csv_export_matches_source_table(spark, odd_dir, tmp_path):
    csv_dir = made_up.export_as_csv(odd_dir, tmp_path / "csv")
    results = [
        to_sorted_rows(read_input(spark, data_dir, "test_sessions"))
        for data_dir in (csv_dir, odd_dir)
    ]
    assert results[0] == results[1] and any("a\nb" in row for row in results[0])


@pytest.mark.parametrize(
    ("last_record", "complaint"),
    [
        ('a,"never closed,,,,,\n', "unmatched quote in record 3"),
        ('a,"' + "far\n" * 50 + 'apart",,,,,\n', "unmatched quote in record 3"),
        ('a,"too\nfew"\n', "MALFORMED record 3"),
    ],
)
def test_rejects_malformed_quoted_records(
    spark, tmp_path, monkeypatch, last_record, complaint
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    header = "region,settlement,type,population,children,latitude_dd,longitude_dd\n"
    (tmp_path / "settlements.csv").write_text(f'{header}a,"b\nc",,,,,\n{last_record}')
    with pytest.raises(Exception, match=complaint):
        read_input(spark, str(tmp_path), "settlements").select("region").collect()


def test_quote_inside_unquoted_value_does_not_start_quoted_field(spark, tmp_path):
    (tmp_path / "log.csv").write_text('a,b\n5" screen,"x,""y"""\n')
    assert not csv_records.has_quoted_line_breaks(spark, str(tmp_path))


def test_ingest_with_multiline_flag_reads_quoted_line_breaks(spark, tmp_path):
    (landing_dir := tmp_path / "in").mkdir()
    (landing_dir / "a.csv").write_text('Segment,city\n1,"Two\nlines"\n9,"bad\nlabel"\n')
    main(
        [
            "ingest",
            "--multiline",
            "--input",
            str(landing_dir),
            "--output",
            str(tmp_path),
        ]
    )
    ingested_df = read_output(spark, str(tmp_path), "sessions")
    assert_rows_equal(
        ingested_df.filter("status = 'accepted'").select("city"), [("Two\nlines",)]
    )
    assert ingested_df.filter("status = 'quarantined'").count() == 1


@pytest.mark.parametrize("batch_size", ["97", "10000"])
def test_only_records_crossing_batch_boundaries_are_shuffled(
    spark, tmp_path, batch_size
):
    records = [f'{i},"a\n\nb\r\nc"' for i in range(3000)]
    (path := tmp_path / "log.csv").write_text("\n\n".join(records), newline="")
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    with session_settings(spark, arrow_conf), capture_job_metrics(spark) as metrics:
        actual = to_sorted_rows(
            csv_records.read_records(spark, str(path)).select("line_no", "line")
        )
    assert sorted(actual) == list(enumerate(records, 1))
    assert metrics["shuffleWriteRecords"] < len(records) / 4
