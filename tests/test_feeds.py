"""Tests for reading, parsing and writing text files. The malformed lines are synthetic."""

import gzip

import pytest

from fourfold.jobs.ingest import export_corpus, load_feed, validate_feeds
from fourfold.sources.feeds import (
    BadLinesError,
    parse_observations,
    parse_ratings,
    parse_sensor_logs,
)
from fourfold.sources.sensor_layout import FEATURES, FIELDS
from fourfold.sources.text_files import read_corpus, read_lines
from tests.support import collect_sorted_rows, make_sensor_line, write_files


def get_parse_results(spark, parser, lines, *columns, file_name="subject101.dat"):
    df = spark.createDataFrame(
        [(file_name, line) for line in lines], ["file_name", "line"]
    )
    parsed = parser(df).select("line", "reason", *columns).collect()
    return {line: reason or tuple(values) for line, reason, *values in parsed}


def test_parses_observation_lines(spark):
    expected = {
        " a ,1.5,note": (" a ", 1.5),
        ", +5. ": ("", 5.0),
        "a,.5E1": ("a", 5.0),
        "": "width",
        "a;1": "width",
        **{
            f"a,{value}": "number"
            for value in ("", "NaN", "inf", "1e999", "2.5f", "1\x85")
        },
    }
    assert (
        get_parse_results(spark, parse_observations, expected, "grp", "value")
        == expected
    )


def test_parses_rating_lines_without_precision_loss(spark):
    expected = {
        "9007199254740993::007::2.5::99": (9007199254740993, 7, 2.5),
        " -1 :: +2 :: 3 ": (-1, 2, 3.0),
        "1::2": "width",
        "7.0::1::1": "number",
        "9223372036854775808::1::1": "number",
    }
    assert (
        get_parse_results(spark, parse_ratings, expected, "user_id", "item_id", "score")
        == expected
    )


def test_separator_is_literal_not_regex(spark):
    parsed = get_parse_results(
        spark, lambda lines: parse_ratings(lines, "|"), ["10|2|3"], "user_id"
    )
    assert parsed == {"10|2|3": (10,)}


def test_sensor_layout():
    feature_indices = [FIELDS.index(name) for name in FEATURES]
    assert len(FIELDS) == 54
    assert feature_indices == [2] + [
        start + i for start in (3, 20, 37) for i in (0, 1, 2, 3, *range(7, 13))
    ]


def test_parses_sensor_lines(spark):
    expected = {
        make_sensor_line(24): (101, 24, 0.0, 30.0),
        make_sensor_line(0, heart_rate="NaN"): (101, 0, None, 30.0),
        make_sensor_line(1) + " ": "width",
        make_sensor_line("1.0"): "number",
        make_sensor_line(1, heart_rate="NaN", hand_temp="-1e999"): "number",
    }
    columns = "subject", "activity", "heart_rate", "ankle_mag_z"
    assert get_parse_results(spark, parse_sensor_logs, expected, *columns) == expected
    assert get_parse_results(spark, parse_sensor_logs, [""], file_name="notes.dat") == {
        "": "name"
    }


def test_file_names_are_relative_to_input_root(spark, tmp_path):
    root = write_files(
        tmp_path / "in box", {"a+b %.txt": "x\r\n\ny\rz", "deep/er/c.txt": "w\n"}
    )
    (tmp_path / "in box" / "d.txt.gz").write_bytes(gzip.compress(b"zipped\n"))
    assert collect_sorted_rows(read_lines(spark, root)) == [
        *(("a+b %.txt", line) for line in ("", "x", "y", "z")),
        ("d.txt.gz", "zipped"),
        ("deep/er/c.txt", "w"),
    ]
    assert collect_sorted_rows(read_lines(spark, f"{root}/deep/er/c.txt")) == [
        ("c.txt", "w")
    ]
    assert collect_sorted_rows(read_lines(spark, f"file://{root}/deep/*/c.txt")) == [
        ("er/c.txt", "w")
    ]
    multi_path_lines = read_lines(spark, [f"{root}/deep/er", f"{root}/d.txt.gz"])
    assert collect_sorted_rows(multi_path_lines, "file_name") == [
        ("d.txt.gz",),
        ("deep/er/c.txt",),
    ]


def test_duplicate_corpus_lines_get_distinct_ids(spark, tmp_path):
    root = write_files(tmp_path, {"a.txt": "same\nsame\n", "b.txt": "same\n"})
    assert len(set(collect_sorted_rows(read_corpus(spark, root), "line_id"))) == 3


def test_every_input_line_is_loaded_or_quarantined(spark, tmp_path):
    valid_line = make_sensor_line(3)
    root = write_files(
        tmp_path / "in",
        {"s/subject7.dat": f"{valid_line}\n{valid_line}\ncut", "x.dat": valid_line},
    )
    records = load_feed(spark, "sensor", root, f"{tmp_path}/out")
    assert (
        collect_sorted_rows(records, "file_name", "subject", "activity")
        == [("s/subject7.dat", 7, 3)] * 2
    )
    assert (tmp_path / "out/records/subject=7").is_dir()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("s/subject7.dat", "cut", "width"),
        ("x.dat", valid_line, "name"),
    ]


def test_strict_load_fails_before_writing_records(spark, tmp_path):
    root = write_files(
        tmp_path / "in", {"bad.txt": "a,1\na,oops\n", "good.txt": "a,1\n"}
    )
    with pytest.raises(BadLinesError, match="1 bad line.*number in bad.txt"):
        load_feed(spark, "observation", root, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out/records").exists()
    records = load_feed(
        spark, "observation", f"{root}/good.txt", f"{tmp_path}/clean", strict=True
    )
    assert records.count() == 1


def test_quarantine_is_not_reused_after_input_changes(spark, tmp_path):
    root = write_files(tmp_path / "in", {"values.txt": "a,oops\n"})
    with pytest.raises(BadLinesError):
        load_feed(spark, "observation", root, f"{tmp_path}/out", strict=True)
    write_files(tmp_path / "in", {"values.txt": "a,1\n"})
    with pytest.raises(ValueError, match="Choose a new folder"):
        load_feed(spark, "observation", root, f"{tmp_path}/out")


def test_validate_feeds_reports_each_bad_line(spark, tmp_path):
    lines = read_lines(spark, write_files(tmp_path / "in", {"f": "1::2::3\n1,2\n"}))
    validate_feeds({"rating": lines, "observation": lines}, f"{tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/bad_lines")) == [
        ("observation", "f", "width", "1::2::3"),
        ("rating", "f", "width", "1,2"),
    ]


def test_corpus_export_round_trips(spark, tmp_path):
    texts = ["\N{BYTE ORDER MARK}a\r\n\nb\r", "a\n", "", None, "é \t"]
    documents = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
    lines = export_corpus(documents, f"{tmp_path}/corpus")
    expected = sorted([("\N{BYTE ORDER MARK}a",), ("",), ("b",), ("a",), ("é \t",)])
    assert collect_sorted_rows(lines, "line") == expected
    assert (
        collect_sorted_rows(read_lines(spark, f"{tmp_path}/corpus"), "line") == expected
    )
