"""Size-bounded sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from claimlake.llm.texts import text_bytes
from claimlake.operators.joins import lookup

_SAMPLE_KEY_COLUMNS = ("draw", "n_bytes")


def build_sample_keys(docs: DataFrame, column: str) -> DataFrame:
    """Project each document to ``column``, its text hash (``draw``) and its size (``n_bytes``)."""
    content = text_bytes()
    return docs.select(column, xxhash64(content), length(content)).toDF(
        column, *_SAMPLE_KEY_COLUMNS
    )


def sample_texts(
    docs: DataFrame,
    labelled_keys: DataFrame,
    max_texts: int,
    max_bytes: int,
    balanced: bool = False,
) -> list[tuple[str, object]]:
    """Sample full texts and labels from ``docs``, given ``build_sample_keys`` rows with a ``label``.

    Duplicates count once, so they cannot dominate the sample, and the result does not depend on
    partitioning. With ``balanced``, every label gets roughly the same share.
    """
    entries = labelled_keys.select(*_SAMPLE_KEY_COLUMNS, "label").filter(
        col("label").isNotNull()
    )
    entries = entries.filter(col("n_bytes") <= max_bytes).distinct()
    quantile = col("draw") / 2.0**64 + 0.5
    rank_in_label = quantile * col("count")
    with_counts = lookup(entries, entries.groupBy("label").count(), ["label"], "inner")
    candidates = with_counts.filter(rank_in_label <= 2 * max_texts)
    sort_key = rank_in_label if balanced else quantile
    selected = []
    remaining_bytes = max_bytes
    for entry in (
        candidates.orderBy(sort_key, "draw", "label").limit(max_texts).collect()
    ):
        if entry.n_bytes <= remaining_bytes:
            selected.append(entry)
            remaining_bytes -= entry.n_bytes
    if not selected:
        return []
    selected_hashes = ", ".join(str(entry.draw) for entry in selected)
    hashed_docs = docs.select(
        xxhash64(text_bytes()).alias("draw"), text_bytes().alias("text")
    )
    texts = dict(
        hashed_docs.filter(f"draw IN ({selected_hashes})")
        .dropDuplicates(["draw"])
        .collect()
    )
    return [
        (texts[entry.draw].decode("utf-8", "replace"), entry.label)
        for entry in selected
    ]
