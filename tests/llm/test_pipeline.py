"""End-to-end tests of the five stages: filters take effect and clean documents pass through unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from claimlake.llm import tables
from claimlake.llm.tables import scratch_tables, stored
from claimlake.sources import files
from tests.llm.brute_force import ids_to_bytes, token_ids
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    replace_random_words,
    generate_text,
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_ITEM = generate_text("made-up benchmark item", 25)


def write_corpus(folder, rows: list[tuple]) -> str:
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (doc_id, text, lang, None, len(text or ""))))
        for doc_id, text, lang in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "fits_broadcast", lambda df: False)
    clean_rows = [
        (n, generate_text(n, 30 * n, lang), lang)
        for n, lang in enumerate(["ka", "жи"] * 8, 1)
    ]
    clean_rows += [
        (17, generate_text("unlabelled", 60), None),
        (None, generate_text("no id", 60), "ka"),
    ]
    passage = generate_text("passage", 51)
    dirty_rows = [
        (20, None, "ka"),
        (21, "404 -- 500", None),
        (30, clean_rows[4][1], "ka"),
        (31, replace_random_words(clean_rows[6][1], 2, 1), "ka"),
        (40, f"{generate_text(40, 80)}<{passage}>", "ka"),
        (41, f"[{passage}]{generate_text(41, 80)}", "ka"),
        (42, "kami " * 200, "ka"),
        (50, f"{generate_text(50, 80)} {BENCHMARK_ITEM}", "ka"),
    ]
    folder = write_corpus(tmp_path, [*clean_rows, *dirty_rows, clean_rows[0]])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs_df = docs_df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})
    expected_dtypes = docs_df.dtypes
    remaining_ids = {row[0] for row in clean_rows + dirty_rows}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{20, 21}, {30, 31}, {42}, {50}], strict=True
    ):
        docs_df, remaining_ids = (
            stored(stage(spark, docs_df, folder)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids

    expected_texts = {row[0]: row[1] for row in clean_rows} | {
        40: f"{generate_text(40, 80)}<>",
        41: f"[]{generate_text(41, 80)}",
    }
    output_rows = docs_df.collect()
    assert len(output_rows) == len(expected_texts)
    assert all(
        row.text == expected_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in output_rows
    )
    pieces = pack_stage(spark, docs_df, folder).orderBy("piece").collect()
    for doc_id, text in expected_texts.items():
        packed_ids = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert packed_ids == ids_to_bytes([*token_ids(text), 2])


def test_drops_only_texts_without_letters_when_language_labels_are_missing(spark):
    docs_df = documents(spark, [(1, "kami"), (2, "42"), (3, None)]).withColumn(
        "lang", lit(None)
    )
    filtered_df = corpus_pipeline.identify_language(spark, docs_df, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_scratch_tables_deletes_files_and_restores_session_config_on_exit(spark):
    original_conf = spark.conf.get(tables._SHUFFLE_CLEANUP_CONF)
    with scratch_tables(spark) as materialize:
        [path] = materialize(spark.range(5).repartition(1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert spark.conf.get(tables._SHUFFLE_CLEANUP_CONF) == original_conf
