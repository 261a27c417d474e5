"""End-to-end tests of the corpus pipeline on a synthetic corpus with known bad records."""

import pytest

import corpus_pipeline
from foldwise.llm import shingle_blocks, tokens, toxicity, words
from foldwise.llm.worker_memory import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    small_batches,
)
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import from_records
from tests.llm.corpus import documents, generate_text, collect_tuples
from tests.support import settings


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": documents(spark, rows, "lang", "score", "digest", "length"),
        "labels": from_records(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": from_records(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"].columns


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    question = generate_text("question", 30)
    # The insults are made up for the test.
    toxic = {
        doc_id: f"{generate_text(doc_id, 99)} grobnik snarf"
        for doc_id in range(200, 260)
    }
    clean = {doc_id: generate_text(doc_id, 100) for doc_id in range(200)}
    clean |= {
        300: None,
        301: generate_text("long", 20_000) + " " + question,
        None: "nameless",
    }
    duplicates = {310: clean[1].replace(" ", "\n "), 311: ""}
    near_duplicates = {320: clean[2] + " more", 321: clean[2].replace("ka", "KA")}
    contaminated = {330: f"{generate_text('before', 50)} {question}"}
    rows = [
        *(clean | toxic | duplicates | near_duplicates | contaminated).items(),
        (3, clean[3]),
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(20, 250)]
    columns = write_tables(spark, tmp_path, rows, labels, [(1, question)])

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    outputs, remaining = OutputFolder(spark, tmp_path / "out"), dict(rows)
    for (name, _), dropped in zip(
        corpus_pipeline.STAGES, (toxic, duplicates, near_duplicates, contaminated)
    ):
        remaining = {
            doc_id: text for doc_id, text in remaining.items() if doc_id not in dropped
        }
        assert outputs.read(name).columns == columns
        assert dict(collect_tuples(outputs.read(name), "doc_id", "text")) == remaining
    assert collect_tuples(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in clean
    ]


def test_all_stages_handle_empty_tables(spark, tmp_path):
    columns = write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    outputs = OutputFolder(spark, tmp_path / "out")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs.read(name).columns == columns and outputs.read(name).isEmpty()


@pytest.mark.parametrize(
    "stage, module",
    [("toxicity", toxicity), ("jaccard_join", shingle_blocks), ("packing", tokens)],
)
def test_arrow_batch_size_is_bounded_for_long_texts(
    spark, tmp_path, monkeypatch, stage, module
):
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(100)]
    # The insults are made up for the test.
    rows = [
        (n, generate_text(n, 100) + " grobnik snarf" * toxic + " " * 2**16)
        for n, toxic in labels
    ]
    write_tables(spark, tmp_path, rows, labels, [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").coalesce(1)
    rows_seen, oversized_batches = (spark.sparkContext.accumulator(0) for _ in range(2))
    text_chunks = words.text_chunks

    def text_chunks_spy(batches, *args):
        for batch in batches:
            rows_seen.add(len(batch))
            oversized_batches.add(int(batch.nbytes > 2 * BATCH_BYTES))
            yield from text_chunks([batch], *args)

    monkeypatch.setattr("foldwise.runtime.SPREAD_BYTES_PER_CORE", 0)
    monkeypatch.setattr(module, "text_chunks", text_chunks_spy)
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
    assert result.count() == (70 if stage == "toxicity" else 100)
    assert rows_seen.value >= 100 and oversized_batches.value == 0
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None


def test_small_batches_preserves_session_batch_size(spark):
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: "12345"}):
        with small_batches(spark):
            assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
