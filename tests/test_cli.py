import pytest

from fourfold.cli import main
from tests.support import collect_sorted_rows, make_sensor_line, write_files

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path, capsys):
    """Run a CLI command, expanding @ to the test's temp directory, and return its stdout."""

    def run_command(command: str) -> str:
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run_command


def test_observation_commands(run, tmp_path):
    write_files(tmp_path / "in", {"values.txt": "a,1\na,2\na,3\nb,4\nb,6\nc,8\n"})
    assert "11.25" in run("anova --input @in --output @batch --strict")
    assert "11.25" in run("stream-anova --inbox @in --output @stream")
    assert "n_files" in run("merge-groups --input @in --output @store")
    assert "values.txt" in run("check --feed observation --input @in --output @check")


def test_rating_commands(spark, run, tmp_path):
    write_files(tmp_path / "in", {"scores.txt": "1::10::5\n2::10::4\n2::20::3\n"})
    run(
        "cocluster --input @in --output @model --user-clusters 1 --item-clusters 1 --iterations 1"
    )
    run("load --feed rating --input @in --output @typed")
    run("recommend --input @typed/records --model @model --output @picks")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/picks")) == [
        (1, 1, 20, 4.0)
    ]
    assert "4.0" in run(
        "stream-block-means --inbox @typed/records --model @model --output @stream"
    )


def test_text_commands(spark, run, tmp_path):
    write_files(tmp_path / "in", {"text.txt": "to be or not to be\n"})
    options = "--freq-above 1 --dimensions 2 --epochs 1 --symmetric"
    run(f"word-vectors --input @in --output @out {options}")
    vectors = spark.read.parquet(f"{tmp_path}/out/vectors")
    assert collect_sorted_rows(vectors.selectExpr("word", "size(main_vec)")) == [
        ("be", 2),
        ("to", 2),
    ]
    assert "word_a" in run("merge-cooccurrence --input @in --output @store --window 2")
    assert "is_kept" in run("stream-word-counts --inbox @in --output @stream")


def test_sensor_commands(run, tmp_path):
    log = "\n".join(
        [make_sensor_line(1, heart_rate=60), make_sensor_line(5, heart_rate=160)] * 3
    )
    write_files(tmp_path / "in", {"subject1.dat": log, "subject2.dat": log})
    assert "mean_error" in run(
        "validate-activity --input @in --output @folds --classifier bayes"
    )
    run("load --feed sensor --input @in --output @typed")
    assert "is_best" in run(
        "select-activity-model --input @typed/records --output @best"
    )
    stdout = run(
        "predict-activity --input @typed/records --model @best/model --output @scored"
    )
    assert "predicted_activity" in stdout
    assert "n_wrong" in run(
        "stream-activity --inbox @in --model @best/model --output @stream"
    )
