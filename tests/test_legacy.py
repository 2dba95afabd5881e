import gzip
from datetime import date
from pathlib import Path

import pytest

from lossledger.plans import legacy
from lossledger.sources.files import read_csv_lines
from tests.support import COUNTRIES, RUSSIA, to_multiset, make_fact, collect_multiset

HEADER = "Equipment Category,Equipment Type,Equipment Producer,Impacted Country,Action Type,Source Link"


def lines(files):
    return [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content)
    ]


def test_lines_are_parsed_using_per_file_headers(spark, archive, tmp_path):
    files = {
        "plain": [HEADER, '"a, ""b""", m ,"",,x,l', "", "too,few", 'a,b,c,d,e,"open'],
        "reordered": [f"Source Link,Remark,{HEADER}", "first,-,c,m,p,k,x,second"],
        "semicolons": [HEADER.replace(",", ";"), "c;m;p;k;x;l"],
    }
    source = archive(legacy_csv_lines=[*lines(files), ("headless", 1, "c,m,p,k,x,l")])
    null_fields = [None] * 6
    assert collect_multiset(
        legacy.scan_entries_csv(spark, source, output=str(tmp_path))
    ) == to_multiset(
        [
            ("plain", 1, "ok", 'a, "b"', " m ", None, None, "x", "l"),
            ("plain", 3, "malformed", *null_fields),
            ("plain", 4, "malformed", *null_fields),
            ("reordered", 1, "ok", "c", "m", "p", "k", "x", "first"),
            ("semicolons", 1, "bad_header", *null_fields),
            ("headless", 1, "bad_header", *null_fields),
        ]
    )
    assert ("plain", 3, "malformed", "too,few") in collect_multiset(
        spark.read.parquet(f"{tmp_path}/rejected_lines.parquet")
    )


@pytest.mark.parametrize(
    ("line_end", "split_bytes"), [("\r\n", 2048), ("\r\n", 3), ("\n", 5), ("\r", 100)]
)
def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, line_end, split_bytes
):
    files = {
        "long file+1.csv": [f"line {n}" if n % 7 else "" for n in range(3_000)],
        "short.csv": ["é", "b"],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(line_end.join(content).encode("utf-8-sig"))
    assert collect_multiset(
        read_csv_lines(spark, str(tmp_path), split_bytes)
    ) == to_multiset(lines(files))


def test_folder_load_is_idempotent_and_deduplication_ignores_outcome(
    spark, archive, tmp_path
):
    files = {
        "1.csv": [
            "tanks,t 1,Soviet Union,Russia,Captured,a.jpg",
            *['TANKS,T-1,soviet union,Russia,"1, stripped",b.jpg'] * 2,
            "radars,crew's owl,,Russia,Sunk,c.jpg",
            "tanks,T-1,Soviet Union,Russia,,d.jpg",
            "tanks,T-1,Soviet Union,Atlantis,Sunk,e.jpg",
            "tanks,T-2,Atlantis,Russia,Sunk,f.jpg",
        ],
        "2.csv": [
            "tanks,T-1,Soviet Union,Russia,Sunk,b.jpg",
            "tanks,T-1,Soviet Union,Russia,Sunk,d.jpg",
        ],
    }
    for name, records in files.items():
        (tmp_path / name).write_text("\n".join([HEADER, *records]))
    source = archive(
        countries_orgs=COUNTRIES,
        equipment_categories=[(1, "Battle", "Tanks")],
        equipment_types=[(1, 1, "T-1", 3)],
        daily_losses_log=[make_fact()],
    )
    options = {
        "folder": str(tmp_path),
        "warehouse": source,
        "output": f"{source}/out",
        "event_date": date(2022, 3, 1),
    }

    facts_df = legacy.incremental_load_csv(spark, source, **options)
    assert collect_multiset(facts_df, "country", "event_date") == {
        (RUSSIA, date(2022, 3, 1)): 4
    }
    assert collect_multiset(
        facts_df, "category", "model", "impact_type", "source_link_final"
    ) == {
        ("Tanks", "T-1", "1 stripped", "b.jpg"): 2,
        ("Radars", "CrewS Owl", "Sunk", "c.jpg"): 1,
        ("Tanks", "T-1", "Sunk", "d.jpg"): 1,
    }
    assert collect_multiset(
        spark.read.parquet(f"{source}/out/rejected_records.parquet"),
        "line_no",
        "reason",
    ) == to_multiset(
        [(5, "missing_outcome"), (6, "unknown_country"), (7, "unknown_producer")]
    )
    assert legacy.incremental_load_csv(spark, source, **options).isEmpty()


def test_folder_scan_is_recursive_and_case_insensitive(spark, tmp_path):
    names = ["a.csv", "B.CSV", "sub é/a.csv"]
    for name in (*names, "notes.txt"):
        (file := tmp_path / "old files" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        file.write_text(f"{HEADER}\nc,m,p,k,x,{name}\n")
    scanned_df = legacy.scan_entries_csv(
        spark, str(tmp_path), folder=f"{tmp_path}/old files/"
    )
    assert collect_multiset(scanned_df, "file_name", "line_no", "link") == to_multiset(
        (name, 1, name) for name in names
    )


def test_record_already_loaded_under_resolved_model_is_quarantined(
    spark, archive, tmp_path
):
    source = archive(
        legacy_csv_lines=lines({"f": [HEADER, "Tanks,T-1 Ukraine,,Russia,Sunk,a.jpg"]}),
        countries_orgs=COUNTRIES,
        equipment_categories=[(1, "Battle", "Tanks")],
        equipment_types=[(1, 1, "T-1", 2)],
        daily_losses_log=[make_fact()],
    )
    assert legacy.incremental_load_csv(spark, source, output=str(tmp_path)).isEmpty()
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/rejected_records.parquet"), "reason"
    ) == {("already_logged",): 1}


def test_every_file_is_reconciled_and_loaded_or_quarantined(spark, archive, tmp_path):
    new_record = "Tanks,T-1,Ukraine,Russia,Sunk,b.jpg"
    aliased_record = "Tanks,T-1 Ukraine,,Russia,Sunk,a.jpg"
    files = {
        ".hidden/a%20b.csv": [
            HEADER,
            "Tanks,T-1,Ukraine,Russia,,b.jpg",
            aliased_record,
        ],
        "_old.csv": [
            HEADER,
            new_record,
            new_record,
            "",
            "cut,off",
            "Tanks,T-1,Ukraine,Russia,Sunk,a.jpg",
        ],
        "z[1].CSV": [
            HEADER,
            new_record,
            aliased_record,
            "Tanks,T-9,Atlantis,Russia,Sunk,c.jpg",
        ],
        "header only.csv": [HEADER],
        "semicolons.csv": [HEADER.replace(",", ";"), "a;b"],
        "empty.csv": [],
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(content))
    source = archive(
        countries_orgs=COUNTRIES,
        equipment_categories=[(1, "Battle", "Tanks")],
        equipment_types=[(1, 1, "T-1", 2)],
        daily_losses_log=[make_fact()],
    )
    original_contents = {file: file.read_bytes() for file in Path(source).iterdir()}
    expected_reconciliation = [
        (".hidden/a%20b.csv", True, 2, 0, 1, 1, 0, 0),
        ("_old.csv", True, 4, 1, 0, 1, 0, 2),
        ("z[1].CSV", True, 3, 0, 1, 1, 1, 0),
        ("header only.csv", True, 0, 0, 0, 0, 0, 0),
        ("semicolons.csv", False, 1, 1, 0, 0, 0, 0),
        ("empty.csv", False, 0, 0, 0, 0, 0, 0),
    ]
    assert collect_multiset(
        legacy.reconcile_legacy_files(spark, source, folder=str(tmp_path))
    ) == to_multiset(expected_reconciliation)
    assert {
        file: file.read_bytes() for file in Path(source).iterdir()
    } == original_contents

    facts_df = legacy.incremental_load_csv(
        spark, source, folder=str(tmp_path), output=f"{source}/out"
    )
    assert collect_multiset(facts_df, "source_link_original") == {("b.jpg",): 2}
    assert collect_multiset(
        spark.read.parquet(f"{source}/out/file_accounts.parquet").drop("problem")
    ) == to_multiset(expected_reconciliation)
    assert collect_multiset(
        spark.read.parquet(f"{source}/out/rejected_files.parquet")
    ) == to_multiset([("semicolons.csv", "bad_header"), ("empty.csv", "empty_file")])


def test_gzip_matches_uncompressed_and_corrupt_gzip_yields_null_line(spark, tmp_path):
    # The invalid UTF-8 byte and the gzip corruption are synthetic test data.
    content = (
        f"\ufeff{HEADER}\r\nж,b\rc\n\n".encode()
        + b"d\xff\n"
        + b"".join(b"%d\n" % n for n in range(99))
    )
    compressed = gzip.compress(content)
    corrupt_files = {
        "cut.csv.gz": compressed[:-20],
        "wrong.csv.gz": compressed[:-8] + bytes(8),
        "plain.csv.gz": content,
    }
    for name, file_bytes in {
        "a.csv": content,
        "_A.CSV.GZ": compressed,
        "empty.csv.gz": b"",
        **corrupt_files,
    }.items():
        (tmp_path / name).write_bytes(file_bytes)
    expected = [HEADER, "ж,b", "c", "", "d\ufffd", *map(str, range(99))]
    files = {
        "a.csv": expected,
        "_A.CSV.GZ": expected,
        "empty.csv.gz": [""],
        **dict.fromkeys(corrupt_files, [None]),
    }
    assert collect_multiset(
        read_csv_lines(spark, str(tmp_path), split_bytes=50)
    ) == to_multiset(lines(files))


def test_empty_folder_returns_no_lines_and_missing_folder_raises(spark, tmp_path):
    assert read_csv_lines(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileNotFoundError):
        read_csv_lines(spark, f"{tmp_path}/missing")
