"""End-to-end tests for the corpus pipeline on sample documents with injected test cases."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crewlens.llm.bpe import DEFAULT_TOKENIZER
from tests.support import Stopped, stop


def write_data_dir(data_dir, documents, benchmark):
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, small_data, tmp_path):
    sample_docs = pq.read_table(f"{small_data}/documents.parquet")
    benchmark = pq.read_table(f"{small_data}/benchmark.parquet")
    english_text = " ".join(
        row["text"] for row in sample_docs.to_pylist() if row["lang"] == "en"
    )
    words = [word for word in english_text.split() if word.isalpha()]
    rng = random.Random(1)
    text_a, text_b, text_c = (" ".join(rng.choices(words, k=300)) for _ in range(3))
    # The email address is synthetic.
    injected_docs = [
        (-9, text_a),
        (-9, text_a),
        (-8, f"{text_a} the"),
        (-7, f"{text_b} {benchmark['text'][0]}"),
        (-6, f"{text_c} kim@mail.example"),
        (-5, None),
        (-4, ""),
        (-3, text_a.replace(" ", "$$$ ")),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in injected_docs
    ]
    docs = pa.concat_tables(
        [sample_docs, pa.Table.from_pylist(rows, sample_docs.schema)]
    )
    for column in ("fingerprint", "row", "spans", "n_tokens"):
        docs = docs.append_column(column, pa.repeat("extra", len(docs)))

    result = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, docs, benchmark)
    ).collect()
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)
    assert {(row.fingerprint, row.row, row.spans) for row in result} == {("extra",) * 3}
    assert 0.6 * len(sample_docs) < len(result) < 0.9 * len(sample_docs)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    retained_docs = sorted(
        (row.doc_id, tokenizer.decode(row.token_ids))
        for row in result
        if row.doc_id < 0
    )
    assert retained_docs == [(-9, text_a), (-6, f"{text_c} [EMAIL]")]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, output_dir, monkeypatch
):
    pq.write_table(pa.table({"doc_id": range(12)}), tmp_path / "documents.parquet")

    def make_filter_stage(divisor):
        return lambda spark, docs_df, data_dir: docs_df.where(
            docs_df.doc_id % divisor == 0
        )

    def publish(run_id, first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.publish(
            spark, str(tmp_path), output_dir, run_id
        ).collect()

    with pytest.raises(Stopped):
        publish("monday", make_filter_stage(2), stop)
    report = publish("monday", stop, make_filter_stage(3))
    assert [row[:3] for row in report] == [("first", 12, 6), ("second", 6, 2)]
    assert sorted(spark.read.parquet(report[-1].location).collect()) == [(0,), (6,)]
    assert [
        row.rows_out
        for row in publish("tuesday", make_filter_stage(1), make_filter_stage(4))
    ] == [12, 3]


def test_empty_input_returns_no_rows(spark, small_data, tmp_path):
    table_names = ("documents", "benchmark")
    empty_tables = (
        pq.read_table(f"{small_data}/{name}.parquet")[:0] for name in table_names
    )
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, *empty_tables)).isEmpty()
