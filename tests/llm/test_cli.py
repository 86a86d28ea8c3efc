from fourfold.llm.cli import main
from tests.llm.support import make_documents
from tests.support import collect_sorted_rows


def test_command_writes_and_prints_result(spark, tmp_path, capsys):
    # The email address is synthetic test data.
    make_documents(spark, [(1, "mail a@b.example")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["personal-data", "--tables", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert "n_email" in capsys.readouterr().out
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "spans") == [
        ("email:5:16",)
    ]
