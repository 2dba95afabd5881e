import csv
import io
from datetime import date
from types import SimpleNamespace

import pytest

from lossledger.plans import evidence, pictures
from lossledger.sources.files import REPORT_SCHEMA, read_reports, write_reports
from lossledger.sources.folders import Folder
from lossledger.storage import FileSystem, Scratch
from tests.support import (
    IMAGE_URL,
    SAMPLE_TABLES,
    at,
    to_multiset,
    item,
    listing,
    collect_multiset,
)


def test_sample_report(spark, archive):
    report_df = evidence.loss_report(
        spark, archive(**SAMPLE_TABLES), as_of=date(2022, 5, 25)
    )
    assert sorted(
        report_df.select(
            "row_index", "model", "date_source", "attempt", "event_date"
        ).collect()
    ) == [
        (0, "Xr-1 Owl", "picture", 2, date(2022, 4, 3)),
        (1, "T-64Bv", "picture", 2, date(2022, 4, 3)),
        *((index, "T-64Bv", "metadata", 6, date(2022, 3, 15)) for index in (2, 3, 4)),
        (5, "T-90A", "post", 2, date(2022, 3, 8)),
    ]


def test_report_files_are_overwritten_by_latest_run(spark, archive, tmp_path):
    labels = ["2, sunk", "10, sunk", "", 'a;b "c" \\ ж', "two\nlines\r\nor three"]
    page = listing(
        item(" T-1 ", *(("no-landing-page", label) for label in labels), flag="none")
    )
    evidence.loss_report(spark, archive(**SAMPLE_TABLES), output=str(tmp_path))
    source = archive(listing_pages=[(7, "u", at(0), page), (8, "u", at(1), page)])
    report_df = evidence.loss_report(spark, source, output=str(tmp_path))

    assert collect_multiset(
        read_reports(spark, f"{tmp_path}/reports")
    ) == collect_multiset(report_df)
    files = sorted(tmp_path.glob("reports/*/*.csv"))
    assert [file.parent.name for file in files] == ["page_id=7", "page_id=8"]
    with files[0].open(newline="", encoding="utf-8") as file:
        header, *lines = csv.reader(file, delimiter=";")
    assert header == report_df.columns[1:]
    expected = sorted(report_df.filter("page_id = 7").drop("page_id").collect())
    assert lines == [
        ["" if value is None else str(value) for value in row] for row in expected
    ]
    assert [line[header.index("action_label")] for line in lines] == sorted(labels)


def test_published_report_matches_expected_csv(spark, archive, tmp_path):
    newer_page = listing(
        item(
            "T-1",
            (IMAGE_URL, '1 and 2, sunk; "ж"'),
            ("nowhere", "two\nlines"),
            flag="none",
        )
    )
    pages = [
        (1, "https://a.example/x", at(5), newer_page),
        (2, "https://a.example/x", at(0), SAMPLE_TABLES["listing_pages"][0][3]),
    ]
    evidence.publish_reports(spark, archive(**SAMPLE_TABLES), output=str(tmp_path))
    records_df = evidence.publish_reports(
        spark, archive(**SAMPLE_TABLES | {"listing_pages": pages}), output=str(tmp_path)
    )

    unit_row = (
        f'"Battle";"Tanks";"T-1";"1 and 2, sunk; ""ж""";"Sunk";"2";"{IMAGE_URL}";"{IMAGE_URL}";"";"Russian Federation";'
        '"Pic: attempt 2";"x03.04.2022";"2022-04-03"'
    )
    expected = (
        '"";"Equipment Type";"Equipment Category";"Equipment Model";"Action ID & Types";"Action Type";"Number of IDs";'
        '"Source Link Original";"Source Link Final";"Equipment Producer";"Impacted Country";"Attempt";'
        f'"Recognized Text";"Event Date"\n"0";{unit_row}\n"1";{unit_row}\n'
        '"2";"Battle";"Tanks";"T-1";"two\nlines";"two\nlines";"1";"nowhere";"";"";"Russian Federation";"";"";""\n'
    )
    (file,) = tmp_path.glob("[!_]*/listing=*/part-*")
    assert file.read_bytes().decode() == expected
    lines = csv.reader(expected.splitlines(keepends=True), delimiter=";")
    assert collect_multiset(records_df) == to_multiset(
        (pages[0][1], number, fields) for number, fields in enumerate(lines)
    )


@pytest.fixture
def awkward_report(spark):
    # Synthetic strings that cover CSV quoting and encoding edge cases.
    texts = [
        None,
        "",
        " ",
        ' a;"b" ',
        '"',
        "a\rb",
        "a\r\n\nb\n",
        "#\\",
        "\ufeffж😀\uffff",
        "NULL",
        "x" * 70_000,
    ]
    rows = [
        (
            page_id,
            index,
            *[text] * 5,
            index or None,
            *[text] * 5,
            None,
            text,
            date(2022, 4, 3) if index % 2 else None,
        )
        for index, text in enumerate(texts)
        for page_id in (-1, 7, 1 << 40, None)
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_direct_write_matches_spark_writer_without_sidecar_files(
    awkward_report, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    write_reports(awkward_report, f"{tmp_path}/a mount")
    with pytest.raises(FileExistsError):
        write_reports(awkward_report, f"{tmp_path}/a mount")
    monkeypatch.setattr(FileSystem, "is_mounted", lambda self: False)
    write_reports(awkward_report, f"{tmp_path}/store")

    def read_contents(pattern):
        return sorted(
            (file.parent.name, file.read_bytes()) for file in tmp_path.glob(pattern)
        )

    assert len(read_contents("a mount/*/*")) == 4
    assert read_contents("a mount/*/*") == read_contents("store/*/*.csv")


def test_write_files_is_idempotent(spark, tmp_path):
    lines_df = spark.createDataFrame(
        [("a/b.csv", "1\n"), ("a/b.csv", "2\n")], "name string, line string"
    ).coalesce(1)
    for _ in range(2):
        Folder.at(spark, str(tmp_path)).write_files(lines_df, b"n\n")
    assert [(file.name, file.read_text()) for file in tmp_path.glob("a/*")] == [
        ("b.csv", "n\n1\n2\n")
    ]


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_write_files_issues_one_write_per_file_per_batch(
    spark, tmp_path, configure, large_types
):
    class WriteTrackingFile(io.FileIO):
        def write(self, chunk):
            return super().write(chunk + b"|")

    class WriteTrackingFolder(Folder):
        def open(self):
            filesystem = super().open()
            return SimpleNamespace(
                create_dir=filesystem.create_dir,
                move=filesystem.move,
                open_output_stream=lambda name, buffer_size: WriteTrackingFile(
                    tmp_path / name, "w"
                ),
            )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    configure({"spark.sql.execution.arrow.useLargeVarTypes": large_types})
    rows = [(f"out/{name}", str(number)) for number, name in enumerate("aaabbbbbbc")]
    WriteTrackingFolder.at(spark, str(tmp_path)).write_files(
        spark.createDataFrame(rows, ["name", "line"]).coalesce(1), b"n"
    )
    written = {file.name: file.read_text() for file in tmp_path.glob("out/*")}
    assert written == {"a": "n|012|", "b": "n|3|4567|8|", "c": "n|9|"}


@pytest.mark.parametrize("lot_bytes", [1, 1 << 20])
def test_reports_are_listed_and_read_on_executors(
    spark, awkward_report, tmp_path, monkeypatch, lot_bytes
):
    monkeypatch.setattr("lossledger.sources.files.REPORT_LOT_BYTES", lot_bytes)
    write_reports(awkward_report, f"{tmp_path}/reports")
    loaded_df = read_reports(spark, f"{tmp_path}/reports")
    assert not [file for file in loaded_df.inputFiles() if file.endswith(".csv")]
    assert (loaded_df.dtypes, collect_multiset(loaded_df)) == (
        awkward_report.dtypes,
        collect_multiset(awkward_report),
    )


def test_photo_report_writes_exactly_one_file_per_page(spark, archive, tmp_path):
    report_df = pictures.photo_report(
        spark, archive(**SAMPLE_TABLES), output=str(tmp_path)
    )
    assert [file.parent.name for file in tmp_path.glob("reports/*/*")] == ["page_id=1"]
    assert collect_multiset(
        read_reports(spark, f"{tmp_path}/reports")
    ) == collect_multiset(report_df)


@pytest.mark.parametrize("job", [pictures.photo_report, evidence.loss_report])
def test_report_stages_only_output_and_sort_columns(spark, archive, monkeypatch, job):
    staged_columns = set()
    original_stage = Scratch.stage

    def stage_and_record_columns(scratch_dir, df, name):
        staged_columns.update(df.columns)
        return original_stage(scratch_dir, df, name)

    monkeypatch.setattr(Scratch, "stage", stage_and_record_columns)
    report_df = job(spark, archive(**SAMPLE_TABLES))
    assert staged_columns - set(report_df.columns) == {
        "block_pos",
        "item_pos",
        "link_pos",
    }
