import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from claimwright.llm import jobs
from claimwright.llm.__main__ import main
from claimwright.llm.byte_bpe import ByteBpe, decode_ids
from claimwright.operators.execution import materialize
from tests.llm import corpus
from tests.support import load, write_tables


def test_removes_injected_bad_content_and_keeps_clean_documents(
    spark, medium_dir, tmp_path
):
    docs, labels, benchmark = (
        load(medium_dir, t) for t in ("documents", "labels", "benchmark")
    )
    clean_text = corpus.prose("clean", 200)
    benchmark_text = benchmark["text"][0].as_py()
    injected = {
        9001: clean_text,
        9002: clean_text,
        9003: corpus.mutate_text(clean_text, "near", 2),
        # Synthetic toxic text, written for this test.
        9004: "You stupid idiot, you pathetic worthless clown. "
        + corpus.prose("toxic"),
        9005: f"Before it: {benchmark_text.rstrip('.')} and after.",
        9006: benchmark_text + "\n",
        9007: corpus.prose("untouched"),
    }
    injected_table = pa.table(
        {"doc_id": list(injected), "text": list(injected.values())}
    )
    docs = pa.concat_tables([docs, injected_table], promote_options="default")
    data_dir = write_tables(
        tmp_path, documents=docs, labels=labels, benchmark=benchmark
    )
    vocabulary = ByteBpe.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_FILE))
    result_df = corpus_pipeline.run(spark, data_dir).withColumn(
        "text", decode_ids("ids", vocabulary)
    )
    assert result_df.where("NOT round_trip_ok").isEmpty()
    texts = dict(result_df.select("doc_id", F.col("text").cast("string")).collect())
    retained = {doc_id: texts[doc_id] for doc_id in injected if doc_id in texts}
    assert retained == {
        9002: clean_text,
        9005: "Before it:  and after.",
        9007: injected[9007],
    }
    assert len(set(texts.values())) == len(texts) > 0.7 * len(docs)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, small_dir):
    docs = original = corpus.make_edge_case_corpus(spark)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.dtypes == original.dtypes
    assert docs.exceptAll(original).isEmpty()
    assert encode(spark, docs, small_dir).where("round_trip_ok").count() == 10


def test_empty_input_returns_no_rows(spark, small_dir, tmp_path):
    tables = {
        name: load(small_dir, name)[:0] for name in ("documents", "labels", "benchmark")
    }
    assert corpus_pipeline.run(spark, write_tables(tmp_path, **tables)).collect() == []


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(["document_licenses", "--data", small_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        load(small_dir, "documents")
    )
