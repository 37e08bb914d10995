"""Predefined corpus queries over the documents, labels, benchmark and embeddings tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, crc32, sha2

from claimlake.llm.decontamination import find_contamination
from claimlake.llm.embedding_duplicates import find_embedding_duplicates
from claimlake.llm.language import train_language_model
from claimlake.llm.near_duplicates import find_near_duplicates
from claimlake.llm.packing import pack_documents
from claimlake.llm.pitman_yor import score_documents
from claimlake.llm.quality import train_quality_model
from claimlake.llm.repeated_spans import find_repeated_spans
from claimlake.llm.tables import total_span_length
from claimlake.llm.token_counts import count_tokens
from claimlake.llm.token_files import read_token_files, write_token_files
from claimlake.llm.tokenizer import tokenizer_path
from claimlake.sources.raw import table_path
from claimlake.workspace import scratch_folder

SEQUENCE_TOKENS = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row is in ``fold``, by the CRC-32 of ``doc_id``. Null IDs are in no fold."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    held_out = _in_fold(7, 2)
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~held_out
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents sharing 75% of their five-word shingles and mark one per cluster kept."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "digest"
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.93 and mark one per cluster kept."""
    groups = find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    prediction = train_language_model(docs.filter(~held_out)).predict()
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction.language.alias("lang_pred"),
        prediction.score.alias("score"),
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by dropping all repeated 400-byte substrings."""
    return find_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), 400
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into training sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_path(), end_id=2, capacity=SEQUENCE_TOKENS)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the training sequence length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path()
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as flat token files and read back each document's offset and checksum."""
    folder = output_dir or scratch_folder(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, folder, tokenizer_path(), end_id=0)
    reloaded = read_token_files(spark, folder)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
