"""Benchmark decontamination: detect and drop documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, sort_array

from claimlake.llm.inverted_index import PositionalIndex
from claimlake.llm.tables import (
    join_by_size,
    wrap_row_in_struct,
    total_span_length,
    merge_spans,
    scratch_tables,
    stored,
)
from claimlake.llm.texts import digest, text_bytes

_DOCUMENT_KEYS = ["segment", "ordinal"]


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """For each document, find the words that match an n-gram of a benchmark item's ``text``.

    An n-gram is ``window`` consecutive words, or the whole item if it is shorter. A match may have
    up to ``slop`` intervening words. The result has ``doc_id``, the text's ``digest``, ``n_words``,
    the ``spans`` of matched words, their count ``n_hit``, and the distinct matching ``item_ids``
    as sorted strings.

    Null and empty texts have no words and never match. Rows with a null or duplicate ``doc_id``
    each get their own result row. Items that share an ``item_id`` count as one; an item with a null
    ID still matches but is omitted from ``item_ids``. Other columns are ignored.
    """
    queries_df = benchmark_df.select(col("item_id").alias("query_id"), "text")
    with scratch_tables(docs_df.sparkSession) as materializer:
        index = PositionalIndex.build(docs_df, store=materializer)
        matches_df = index.search(queries_df, window, slop, store=materializer)
        item_ids = sort_array(collect_set("query_id")).alias("item_ids")
        doc_matches_df = merge_spans(matches_df, _DOCUMENT_KEYS).join(
            matches_df.groupBy(*_DOCUMENT_KEYS).agg(item_ids), _DOCUMENT_KEYS
        )
        return stored(
            index.documents()
            .join(doc_matches_df, _DOCUMENT_KEYS, "left")
            .withColumns(
                {name: coalesce(name, array()) for name in ("spans", "item_ids")}
            )
            .withColumn("n_hit", total_span_length("spans"))
            .drop(*_DOCUMENT_KEYS)
        )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return, unchanged, the rows for which ``find_contamination`` finds no match."""
    contamination_df = find_contamination(docs_df, benchmark_df, window, slop)
    contaminated_digests_df = (
        contamination_df.filter(col("n_hit") > 0).select("digest").distinct()
    )
    return join_by_size(
        wrap_row_in_struct(docs_df, digest=digest(text_bytes())),
        contaminated_digests_df,
        "digest",
        "anti",
    ).select("row.*")
