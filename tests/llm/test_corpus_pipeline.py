import functools

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from fourfold.execution import create_small_df
from fourfold.llm import queries
from fourfold.llm.arrays import MAX_SLICE_BYTES
from fourfold.llm.sentence_pieces import decode_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_nulls_first,
    generate_text,
)
from tests.support import collect_sorted_rows


def write_tables(spark, data_dir, docs, labels, benchmark_items) -> str:
    make_documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = create_small_df(spark, benchmark_items, "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    # The toxic text, benchmark item and password are synthetic test data.
    clean = [(doc_id, generate_text(60, doc_id)) for doc_id in range(60)] + list(
        enumerate(EDGE_CASE_TEXTS, 60)
    )
    clean += [
        (None, generate_text(60, 70)),
        (0, generate_text(60, 71)),
        (72, generate_text(50_000, 72)),
    ]
    toxic = [
        (
            doc_id,
            f"gnarf {generate_text(30, doc_id)} gnarf {generate_text(30, -doc_id)} gnarf",
        )
        for doc_id in range(100, 120)
    ]
    duplicates = [
        clean[1],
        (200, clean[2][1]),
        (201, f"{clean[3][1]} more"),
        (None, clean[4][1]),
    ]
    contaminated = [(300, f"{generate_text(40, 300)} {generate_text(15, 301)}")]
    docs = [
        *clean,
        *toxic,
        *duplicates,
        *contaminated,
        (400, "my password: hunter22 is safe"),
    ]
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id in [*range(1, 50), *range(100, 115)]
    ]
    data_dir = write_tables(
        spark, tmp_path, docs, labels, [(1, generate_text(20, 301))]
    )

    encoded = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    final_rows = [*clean, (400, "my <SECRET> is safe")]
    expected_by_stage = {
        "toxicity": [*clean, *duplicates, *contaminated, docs[-1]],
        "near_duplicates": [*clean, *contaminated, docs[-1]],
        "decontamination": [*clean, docs[-1]],
        "secrets": final_rows,
    }
    for stage, rows in expected_by_stage.items():
        actual = spark.read.parquet(f"{tmp_path}/out/{stage}")
        expected = make_documents(spark, rows)
        assert actual.dtypes == expected.dtypes and collect_sorted_rows(
            actual
        ) == collect_sorted_rows(expected), stage
    decoded = decode_documents(encoded, queries.tokenizer_file(queries.PIECE_MODEL))
    assert collect_sorted_rows(decoded) == sort_nulls_first(
        (doc_id, text or "") for doc_id, text in final_rows
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_tables(
        spark, tmp_path, [(doc_id, "text") for doc_id in range(5)], [], []
    )
    output, calls = f"{tmp_path}/out", []

    def patch_stages(**conditions: str) -> None:
        def filter_docs(name, spark, docs, sf_dir):
            calls.append(name)
            return docs.filter(conditions[name])

        stages = [(name, functools.partial(filter_docs, name)) for name in conditions]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    patch_stages(
        first="doc_id > 0", second="assert_true(doc_id < 4, 'stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output)
    patch_stages(first="doc_id > 0", second="doc_id > 2")
    corpus_pipeline.main(["--tables", data_dir, "--output", output])
    assert (
        calls == ["first", "second", "second"] and "n_kept" in capsys.readouterr().out
    )
    counts = corpus_pipeline.get_stage_counts(spark, data_dir, output)
    assert collect_sorted_rows(counts) == [("first", 5, 4), ("second", 4, 2)]

    make_documents(spark, [(9, "new")]).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    with pytest.raises(ValueError, match="Choose a new folder"):
        corpus_pipeline.run(spark, data_dir, output)


@pytest.mark.parametrize("docs", [[], [(None, None)]])
def test_handles_empty_or_null_input(spark, tmp_path, docs):
    data_dir = write_tables(spark, tmp_path, docs, [], [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == [
        (None, [], 0)
    ] * len(docs)


def test_arrow_batches_of_long_texts_stay_within_size_limit(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    session = spark.newSession()
    docs = session.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat(id || ' ', 2000) text"
    )
    corpus_pipeline.encode(session, docs, "")
    batch_sizes = docs.select(arrow_udf(get_batch_bytes, "long")("text"))
    assert max(size for (size,) in batch_sizes.collect()) <= MAX_SLICE_BYTES
