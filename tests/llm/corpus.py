"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

Row = tuple[int | None, str | None]

SYLLABLES = {
    "ka": ["ka", "mi", "to", "ne", "su", "ro", "ya"],
    "zü": ["zü", "sch", "ber", "ung", "ei", "ßa", "lich"],
    "жи": ["жи", "да", "ко", "ст", "ра", "ни", "ов"],
}

# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "digest row key node spans start end score length ids label count block draw n_bytes _route"
).split()


def generate_text(seed: object, num_words: int, language: str = "ka") -> str:
    """Generate random words in a synthetic language, deterministically for the given arguments."""
    rng = random.Random(f"{seed}{language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` random words in ``text`` with words that occur nowhere else."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return nulls, empty and very long texts, duplicate rows and ids, and special characters."""
    duplicate_text = generate_text("twice", 150)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "x"),
        (-5, generate_text("very long", 220_000)),
        (-6, "a" * 70_000),
        (-7, "be " * 2_000),
        (
            -8,
            "Ünï\x00cödé\xa0wörds  日本語のテキスト 🙂🙂 <|endoftext|> it's  1,234\n\nEND.",
        ),
        (-9, duplicate_text),
        (-9, duplicate_text),
        (-10, generate_text("one id", 30)),
        (-10, generate_text("two texts", 30)),
        (None, generate_text("no id", 30)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned ``doc_id``/``text`` DataFrame, plus columns to test name collisions."""
    docs = table(spark, "doc_id long, text string", list(rows)).repartition(partitions)
    return docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
