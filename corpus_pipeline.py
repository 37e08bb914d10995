"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from claimlake.llm.decontamination import drop_contaminated
from claimlake.llm.language import filter_by_language, train_language_model
from claimlake.llm.near_duplicates import drop_near_duplicates
from claimlake.llm.packing import pack_documents
from claimlake.llm.queries import SEQUENCE_TOKENS, read_corpus_table
from claimlake.llm.repeated_spans import remove_repeated_spans
from claimlake.llm.tables import stored
from claimlake.llm.tokenizer import tokenizer_path

# Low enough to catch a repeated 50-word span, even if the words are short.
MIN_REPEAT_BYTES = 200


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to a language labeled in ``lang``.

    If no row has a language label there is no training data, so all documents with letters are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining repeated spans and drop documents that end up empty."""
    deduped_df = remove_repeated_spans(docs, MIN_REPEAT_BYTES).filter(col("text") != "")
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, their checksum and the assigned sequence for each document chunk."""
    chunks_df = pack_documents(
        docs, tokenizer_path(), end_id=2, capacity=SEQUENCE_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
