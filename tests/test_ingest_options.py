"""Test unusual file names, multiline records, CSV tables, sample sheets and corrupt API responses.

All input files are synthetic, including the deliberately malformed ones.
"""

import csv
import io
import json
import random
from dataclasses import replace
from pathlib import Path

import pytest

from genestrata import EmptyResultError, MissingInputError, cli
from genestrata.catalog import QUERIES
from genestrata.network import jobs as network_jobs
from genestrata.operators import ordered
from genestrata.operators.multiline import join_records
from genestrata.plans import medallion
from genestrata.plans.context import Run
from genestrata.samples.sheets import clean_sheets
from genestrata.settings import QUERY_SETTINGS
from genestrata.sources.files import open_raw
from genestrata.sources.schemas import GEO_CSV_LINES
from genestrata.studies import csv_tables, jobs
from tests.examples import INGESTED_AT
from tests.support import (
    get_final_plan,
    create_df,
    to_line_rows,
    create_raw_df,
    collect_rows,
    write_files,
    write_tables,
)


def export(run: Run) -> list[tuple]:
    for task in (jobs.BRONZE, jobs.CSV_EXPORT_TABLE):
        medallion.run_task(run, task)
    folder = run.lake.path(jobs.CSV_EXPORT_TABLE)
    multiline = run.settings.multiline_csv
    return collect_rows(csv_tables.read_rows(run.lake.spark, folder, multiline))


def test_multiline_records_match_sequential_csv_reader(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SPAN_BITS", 2)
    fields = [
        "plain",
        'a"b',
        '""',
        '"x\n"',
        '"\n\n"',
        '"""\n"""',
        '"a,\n"",b"',
        '",\n,"',
        "",
    ]
    rng = random.Random(1)
    records = [",".join(rng.choices(fields, k=3)) for _ in range(150)]
    assert len(list(csv.reader(io.StringIO("\n".join(records))))) == len(records)
    files = {
        "a.csv": "\n".join(records).split("\n"),
        "open.csv": ["h", '"never', "closed"],
    }
    joined = collect_rows(
        join_records(create_raw_df(spark, GEO_CSV_LINES, to_line_rows(files)))
    )
    assert [line for *_, line in joined] == [*records, *files["open.csv"]]
    assert all(
        files[name][line_no - 1] == line.split("\n")[0]
        for name, line_no, line in joined
    )


def test_partial_ingest_preserves_other_bronze_outputs(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    lake_dir = str(tmp_path / "lake")
    command = ["run", "--data", data_dir, "--lake", lake_dir, "--tasks", jobs.BRONZE]
    for cell, options in (("old", []), ("new", ["--csv-files", "NOS*.csv"])):
        write_files(
            Path(data_dir),
            {f"geo/{stem}.csv": f"h\n{cell}" for stem in ("GSE1", "NOS1")},
        )
        assert cli.main([*command, *options]) == 0
    run = Run.open(
        spark, data_dir, lake_dir, replace(QUERY_SETTINGS, csv_files="GPL*.csv")
    )
    bronze_df = run.lake.read(jobs.BRONZE).filter("status = 'data'")
    assert collect_rows(bronze_df, "bronze_source_file", "cells") == [
        ("bronze_GSE1.csv", ["old"]),
        ("bronze_NOS1.csv", ["new"]),
    ]
    with pytest.raises(MissingInputError, match="named GPL"):
        jobs.ingest_csv_files(run)


def test_asterisk_is_the_only_glob_wildcard_for_files_and_tables(spark, tmp_path):
    expected_matches = ["_[1]% a?.csv", "_[1]x% a?.csv"], ["a_b c.csv"]
    names = [
        *expected_matches[0],
        *expected_matches[1],
        "_1% ab.csv",
        "x[1]% a?.csv",
        "aab c.csv",
        "xa_b c.csv",
    ]
    files_dir = write_files(tmp_path / "files", {f"geo/{name}": "h" for name in names})
    tables_dir = write_tables(
        tmp_path, geo_csv_lines=to_line_rows(dict.fromkeys(names, ["h"]))
    )
    for folder in (files_dir, tables_dir):
        for glob, matches in zip(("_[1]*% a?.csv", "a_b c.csv"), expected_matches):
            lines = open_raw(spark, folder).read_csv_files(glob)
            assert collect_rows(lines, "file_name", "line") == [
                (name, "h") for name in matches
            ]


def test_file_name_filter_is_pushed_down_to_the_scan(spark, set_conf, example_dir):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    lines = open_raw(spark, example_dir).read_csv_files("NOS*.csv")
    assert "StringStartsWith(file_name,NOS)" in get_final_plan(lines)


def test_quoted_line_breaks_are_preserved_in_bronze_silver_and_csv_export(
    spark, tmp_path
):
    text = 'GeneID,Description,ingested_at\n1,"two\n\nlines",old\n2,NA\n'
    folder = write_files(tmp_path, {"geo/GSE1.csv": text})
    assert collect_rows(QUERIES["bronze_multiline_records"](spark, folder)) == [
        ("bronze_GSE1.csv", 2, 3, ["1", "two\n\nlines"], INGESTED_AT),
        ("bronze_GSE1.csv", 5, 1, ["2", None], INGESTED_AT),
    ]
    run = Run.temporary(spark, folder, replace(QUERY_SETTINGS, multiline_csv=True))
    rows = [row[1:] for row in export(run)[1:]]
    assert rows == [
        (1, ["1", "two\n\nlines", INGESTED_AT]),
        (2, ["2", None, INGESTED_AT]),
    ]
    studies = medallion.build_table(run, jobs.STUDIES_TABLE)
    assert collect_rows(studies, "geneid", "description") == [
        ("1", "two\n\nlines"),
        ("2", None),
    ]


def test_expression_ingest_supports_quoted_line_breaks_when_enabled(spark, tmp_path):
    matrix = '#c\nid\tname\t"a\n\n# dropped "\nb"\tc\ng1\t5"\t1\t"x\t\n""y"""\ng2\t\t2'
    metadata = {"experiment": {"species": "Homo sapiens", "urls": {"download": "x"}}}
    files = {
        "atlas/search/0.json": '{"entries": [{"id": "E"}]}',
        "atlas/meta/E.json": json.dumps(metadata),
        "atlas/matrix/E.tsv": matrix,
    }
    folder = write_files(tmp_path, files)
    settings = replace(QUERY_SETTINGS, multiline_matrices=True)
    columns = "line_no", "gene_name", "comparison_label", "expression_value"
    expected = [
        (6, '5"', "a\nb", "1"),
        (6, '5"', "c", 'x\t\n"y"'),
        (8, "", "a\nb", "2"),
    ]
    assert (
        collect_rows(QUERIES["bronze_expression"](spark, folder, settings), *columns)
        == expected
    )
    assert (
        collect_rows(QUERIES["matrix_multiline_cells"](spark, folder), *columns)
        == expected
    )


def test_explicit_column_names_take_precedence_over_generated_names(spark, tmp_path):
    text = ",Unnamed: 0,Unnamed: 0,ingested_at,ingested_at\n1,2,3,4,5"
    header, row = export(
        Run.temporary(spark, write_files(tmp_path, {"geo/a.csv": text}))
    )
    assert header[2][:3] == ["Unnamed: 0.2", "Unnamed: 0", "Unnamed: 0.1"]
    assert (header[2][3:], row[2][3:]) == (
        ["ingested_at", "ingested_at.1"],
        [INGESTED_AT, "5"],
    )


def test_each_file_is_exported_as_a_table_with_its_own_schema(
    spark, many_partitions, tmp_path
):
    files = {
        "geo/_a@1.csv": ',x,X,x,x.1, y\n1,"a,""b""",NA, é ,\r.\n\n,,\n1,2,3,4,5,6,7\n',
        "geo/.b 12:30.csv": "ingested_at,z",
        "geo/empty.csv": "",
    }
    run = Run.open(
        spark, write_files(tmp_path / "raw", files), tmp_path / "lake", QUERY_SETTINGS
    )
    header = ["Unnamed: 0", "x", "X", "x.2", "x.1", " y", "ingested_at"]
    expected = [
        ("bronze_.b 12:30.csv", 0, ["ingested_at", "z"]),
        ("bronze__a@1.csv", 0, header),
        ("bronze__a@1.csv", 1, ["1", 'a,"b"', None, " é ", "\r.", None, INGESTED_AT]),
        ("bronze__a@1.csv", 2, [*[None] * 6, INGESTED_AT]),
    ]
    assert export(run) == expected
    table = csv_tables.read_table(
        spark, run.lake.path(jobs.CSV_EXPORT_TABLE), "_a@1.csv"
    )
    assert (table.columns, list(table.first())) == (header, expected[2][2])
    assert collect_rows(
        run.lake.read(f"quarantine_absent_from_{jobs.CSV_EXPORT_TABLE}")
    ) == [("empty.csv",)]
    strict_run = replace(run, settings=replace(run.settings, strict=True))
    with pytest.raises(EmptyResultError, match=r"empty\.csv"):
        medallion.run_task(strict_run, jobs.CSV_EXPORT_TABLE)

    updated_dir = write_files(tmp_path / "later", {"geo/_a@1.csv": "new"})
    rerun = Run.open(
        spark,
        updated_dir,
        run.lake.folder,
        replace(QUERY_SETTINGS, ingested_at="later"),
    )
    assert export(rerun) == [
        expected[0],
        ("bronze__a@1.csv", 0, ["new", "ingested_at"]),
    ]


def test_empty_study_fails_strict_run_but_bronze_files_remain_exportable(
    spark, tmp_path
):
    folder = write_files(
        tmp_path / "raw", {"geo/GSE1.csv": "GeneID,x\n7,NA", "geo/GSE2.csv": ""}
    )
    run = Run.temporary(spark, folder, replace(QUERY_SETTINGS, strict=True))
    with pytest.raises(medallion.RunFailedError, match=r"GSE2\.csv"):
        medallion.build_table(run, jobs.STUDIES_TABLE)
    command = ["table", "GSE1.csv", "--lake", run.lake.folder, "--drop-empty-columns"]
    assert cli.main([*command, "--csv", str(tmp_path / "table")]) == 0
    [part_file] = Path(tmp_path / "table").glob("*.csv")
    assert part_file.read_text() == f"GeneID,ingested_at\n7,{INGESTED_AT}\n"


def test_gene_panel_parses_volcano_plot_export(spark, tmp_path):
    lines = [
        "Symbol,Description,GeneID,log2(fold change),-log10(Pvalue)",
        "LOC1,uncharacterized LOC1,100001,2.5,4.1",
        "LOC2,,100002,1.5,3.0",
        'ABC1,"ATP binding cassette, member 1",19,-0.75,2.25',
        "TRX-1,tRNA-Xaa (anticodon NNN) 1,100003,3,2",
    ]
    folder = write_tables(tmp_path, geo_csv_lines=to_line_rows({"NOS7.csv": lines}))
    assert [
        row[:7] for row in collect_rows(QUERIES["silver_gene_panel"](spark, folder))
    ] == [("NOS7", 4, "ABC1", "ATP binding cassette, member 1", 19, -0.75, 2.25)]


def test_corrupt_responses_are_quarantined_in_full(spark, tmp_path):
    link = {"ncbiTaxonId": 9606, "stringId_A": "a", "stringId_B": "b"}
    valid_json = json.dumps([link, link, link | {"stringId_B": " "}])
    responses = {
        "1": (valid_json + "\n", "ok", 3, 2),
        "2": (valid_json[:-1], "not_json", 0, 0),
        "3": (valid_json + "]", "not_json", 0, 0),
        "4": (f"{valid_json},{valid_json}", "not_json", 0, 0),
        "5": ("", "not_json", 0, 0),
        "6": ("['a']", "not_json", 0, 0),
        "7": (f'{{"error": {valid_json}}}', "not_list", 0, 0),
        "8": ("null", "not_list", 0, 0),
        "9": (" []", "ok", 0, 0),
        "_10:00": (json.dumps([1, link], indent=1), "ok", 2, 1),
    }
    files = {
        f"proteins/links/{name}.json": text for name, (text, *_) in responses.items()
    }
    files["proteins/hits/1.json"] = (
        '[{"queryItem": "7", "stringId": "a"}, {"queryItem": "8"}]'
    )
    run = Run.temporary(spark, write_files(tmp_path, files))
    assert collect_rows(network_jobs.validate_responses(run)) == [
        *(
            ("links", f"{name}.json", *summary)
            for name, (_, *summary) in responses.items()
        ),
        ("lookup", "1.json", "ok", 2, 1),
    ]
    quarantined = collect_rows(
        run.lake.read(network_jobs.QUARANTINE_TABLE), "file_name", "text", "reason"
    )
    assert quarantined == [
        (f"{n}.json", *row[:2]) for n, row in responses.items() if row[1] != "ok"
    ]


def test_sample_sheets_are_cleaned_independently(spark, tmp_path):
    files = {
        "A_family.csv": [
            "sample_id,series_id,characteristics_ch1,sample_id",
            "s1,,pasc status: yes,x",
            "s1,GSE1,,y",
            " s2 ,GSE1,clinical status: ill || tissue: Plasma",
            "NA,GSE1",
        ],
        "B_family.csv": [
            "characteristics_ch1,note",
            "clinical status: ill,",
            "clinical status: ill, n/a",
            ",x",
        ],
        "GSE1.csv": ["sample_id", "s9"],
    }
    folder = write_tables(tmp_path, geo_csv_lines=to_line_rows(files))
    result = QUERIES["silver_sample_sheets"](spark, folder)
    assert collect_rows(
        result, *result.columns[:3], "is_blood_sample", "char_clinical_status"
    ) == [
        ("bronze_A_family.csv", 4, "s2", True, None),
        ("bronze_B_family.csv", 2, None, False, "ill"),
        ("bronze_B_family.csv", 4, None, False, None),
    ]
    wide_df = create_df(
        spark, [("x", 2, 7), ("x", 1, 7)], "site string, row int, sample_id int"
    )
    assert collect_rows(
        clean_sheets(wide_df, INGESTED_AT, "site", "row"), "row", "sample_id"
    ) == [(1, "7")]


def test_each_sample_data_table_uses_its_own_header(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordered, "SPAN_BITS", 1)
    begin = "!sample_table_begin"
    end = "!sample_table_end"
    lines = [
        "^SAMPLE = s1",
        begin,
        "#note",
        "VALUE\tID_REF \tVALUE",
        '1.5\t"p"\t9',
        "",
        "NA\tq",
    ]
    lines += [
        end,
        "outside\t1",
        f" {begin}",
        "ID_REF",
        "r\t2",
        begin,
        "^SAMPLE =",
        "x\t3",
        begin,
    ]
    lines += ["ID_REF\tVALUE", "s\t7,9", "t", "^PLATFORM = p", begin, "ID_REF", "u"]
    folder = write_tables(tmp_path, soft_lines=to_line_rows({"a.gz": lines}))
    assert [
        row[1:]
        for row in collect_rows(QUERIES["soft_sample_measurements"](spark, folder))
    ] == [
        (5, 1, "s1", '"p"', "1.5", 1.5),
        (7, 1, "s1", "q", None, None),
        (12, 1, "s1", "r", None, None),
        (18, 14, "", "s", "7,9", None),
        (19, 14, "", "t", None, None),
    ]


def test_gene_ids_are_recovered_only_from_unambiguous_identifiers(spark, tmp_path):
    expected_by_line = {
        "1.0,X1,one": (1, "geneid"),
        "1,x1,both": (1, "geneid"),
        "2,X23,BOTH": (2, "geneid"),
        "3,X23,three": (3, "geneid"),
        ",x1,three": (1, "gb_acc"),
        "4///5,X23,Three": (3, "symbol"),
        ",new,one": (1, "symbol"),
        ",new,both": (None, "ambiguous"),
        ",new,": (None, "unknown"),
        ",,": (None, "unknown"),
    }
    lines = to_line_rows({"GSE1.csv": ["GeneID,GB_ACC,Symbol", *expected_by_line]})
    result = QUERIES["study_gene_id_recovery"](
        spark, write_tables(tmp_path, geo_csv_lines=lines)
    )
    assert [row[-2:] for row in collect_rows(result)] == list(expected_by_line.values())


def test_records_are_joined_across_spans_without_materializing_line_text(
    spark, monkeypatch, written
):
    monkeypatch.setattr(ordered, "SPAN_BITS", 2)
    closed = ['"a', *"bcdefghijk", 'l","m', 'n"']
    unclosed = ['"never', *"opqrstuvw", '""', "x"]
    lines = create_raw_df(
        spark, GEO_CSV_LINES, to_line_rows({"a.csv": ["h", *closed, *unclosed]})
    )
    expected = [(1, "h"), (2, "\n".join(closed)), *enumerate(unclosed, len(closed) + 2)]
    assert collect_rows(join_records(lines), "line_no", "line") == expected
    assert not any("line" in table.columns for table in written)
