"""Tests for token ids, counts, files and packing against the tokenizer library run on unchunked texts."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.errors import PythonException

from claimlake.llm import queries, token_counts, tokenizer
from claimlake.llm.packing import assemble_sequences, pack_documents, plan_slots
from claimlake.llm.token_counts import count_tokens
from claimlake.llm.token_files import read_token_files, write_token_files
from claimlake.llm.tokenizer import CachingEncoder, BroadcastTokenizer, tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.brute_force import encoded, ids_to_bytes, token_ids
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows

# Synthetic fragments whose boundaries exercise error-prone pre-tokenization rules.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　",
    *(
        "  ",
        "the",
        "A",
        "12",
        "'",
        "'s",
        "'ll",
        "s",
        ".",
        "!?",
        "_",
        "é",
        "à",
        "語",
        "🙂",
        "²",
    ),
    *("<|endoftext|>", "<|", "endoftext", "|>"),
]


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def test_encoder_matches_library_under_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 5_000)
    monkeypatch.setattr(tokenizer, "ENCODE_BYTES", 3_000)
    texts = generate_edge_case_texts(8_000, 20)
    encoder = CachingEncoder(Path(tokenizer_path()).read_text("utf-8"))
    ids, offsets = encoder.encode(pa.array(map(encoded, texts), pa.binary()))
    assert list(map(tuple, np.split(ids, offsets[1:-1]))) == list(map(token_ids, texts))


def test_rejects_tokenizer_without_stable_boundaries(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BroadcastTokenizer(spark, tokenizer_path("word_bpe_49k.json"))


def expected_token_counts(docs: list[tuple]) -> list[tuple]:
    return [(doc_id, len(encoded(text)), len(token_ids(text))) for doc_id, text in docs]


def test_token_counts_match_library_on_edge_cases(spark):
    docs = edge_case_rows()
    assert_same_rows(
        count_tokens(documents(spark, docs), tokenizer_path()),
        expected_token_counts(docs),
    )


@pytest.mark.parametrize(("chunk", "overlap"), [(4, 4), (37, 9)])
def test_token_counts_are_exact_with_tiny_chunks_and_overlaps_without_a_boundary(
    spark, chunk, overlap
):
    texts = [
        *generate_edge_case_texts(300, 120),
        "語" * 200,
        " " * 500,
        f"a b {'x' * 300} c d " * 3,
    ]
    docs = list(enumerate(texts))
    counts_df = count_tokens(documents(spark, docs), tokenizer_path(), chunk, overlap)
    assert_same_rows(counts_df, expected_token_counts(docs))


def test_only_ranges_around_failed_overlaps_are_rechunked(spark, monkeypatch):
    ranges_per_call = []
    original_spliced_chunks = token_counts._spliced_chunks

    def spy_spliced_chunks(texts_df, *args):
        ranges_per_call.append(sorted(texts_df.first().stretches))
        return original_spliced_chunks(texts_df, *args)

    monkeypatch.setattr(token_counts, "_spliced_chunks", spy_spliced_chunks)
    docs = [
        (
            1,
            f"{generate_text(1, 900)} {'x' * 400} {generate_text(2, 900)} {'語' * 140} {generate_text(3, 900)}",
        )
    ]
    counts_df = count_tokens(documents(spark, docs), tokenizer_path(), 200, 50)
    assert_same_rows(counts_df, expected_token_counts(docs))
    assert ranges_per_call[0] == [[0, len(encoded(docs[0][1]))]]
    assert len(ranges_per_call[1]) == 2 and all(
        end - start < 900 for start, end in ranges_per_call[1]
    )


def test_token_files_round_trip_all_ids_in_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "token files"
    docs = [*edge_case_rows(), *((n * 7 % 50, generate_text(n, n)) for n in range(50))]
    write_token_files(
        documents(spark, docs), str(output_dir), tokenizer_path(), end_id=0
    )
    shards = sorted(output_dir.glob("*.tokens"))
    (output_dir / "shard-000000-abandoned.tokens").write_bytes(
        b"left by a lost executor"
    )

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [(doc_id, ids_to_bytes([*token_ids(text), 0])) for doc_id, text in docs]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [r.doc_id for r in rows] == [
        None,
        None,
        *sorted(n for n, _ in docs if n is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    all_ids = np.concatenate([np.memmap(path, "<u2", "r") for path in shards])
    assert len(shards) > 3 and ids_to_bytes(all_ids) == b"".join(
        row.ids for row in rows
    )

    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, docs), str(output_dir), tokenizer_path(), end_id=0
        )
    shards[1].write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="manifest"):
        read_token_files(spark, str(output_dir)).collect()


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = documents(spark, [(7, "a")] * 800, partitions=8)
    write_token_files(docs_df, str(tmp_path), tokenizer_path(), end_id=0)
    assert (
        max(len(np.fromfile(path, "<i8")) for path in tmp_path.glob("*.doc_ids")) < 250
    )
    expected = [(7, 2 * n, 2, ids_to_bytes([64, 0])) for n in range(800)]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)


def test_token_files_use_wider_dtype_for_ids_above_uint16(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "a")]), str(tmp_path), tokenizer_path(), 70_000
    )
    assert read_token_files(spark, str(tmp_path)).first().ids == ids_to_bytes(
        [64, 70_000]
    )


def brute_force_pack(lengths: list[int], capacity: int) -> list[int]:
    """Run the bin-packing algorithm one piece at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if sequence_lengths[-1] + n <= capacity),
            default=0,
        ):
            large_lengths.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (n for n in sequence_lengths if n + length <= capacity), default=0
        ):
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


@hypothesis.settings(max_examples=500, deadline=None, database=None)
@hypothesis.given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_packing_plan_from_length_counts_matches_brute_force(counts):
    pieces_by_sequence = defaultdict(list)
    for (
        length,
        first_sequence_id,
        num_sequences,
        offset,
        pieces_per_sequence,
    ) in plan_slots(counts, 30):
        for sequence_id in range(first_sequence_id, first_sequence_id + num_sequences):
            pieces_by_sequence[sequence_id] += [
                (offset + n * length, length) for n in range(pieces_per_sequence)
            ]
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    for offsets, lengths in (
        zip(*sorted(pieces)) for pieces in pieces_by_sequence.values()
    ):
        assert offsets == (0, *accumulate(lengths))[:-1]
    assert (
        Counter(
            length for pieces in pieces_by_sequence.values() for _, length in pieces
        )
        == counts
    )
    sequence_lengths = sorted(
        sum(length for _, length in pieces) for pieces in pieces_by_sequence.values()
    )
    assert sequence_lengths == brute_force_pack(list(Counter(counts).elements()), 30)


def test_packing_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(1)
    counts = {length: rng.randrange(1, 10**10) for length in range(1, 1025)}
    assert len(plan_slots(counts, 1024)) < 10_000


def test_packed_sequences_contain_all_tokens_of_every_document(spark):
    docs = [
        *edge_case_rows(),
        *((n, generate_text(n, n % 40)) for n in range(200)),
        (200, " a" * 63),
    ]
    expected = []
    for doc_id, text in docs:
        ids = [*token_ids(text), 2]
        boundaries = sorted({0, *range(len(ids), 0, -64)})
        expected += [
            (doc_id, piece, start, end - start, ids_to_bytes(ids[start:end]))
            for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    pieces_df = pack_documents(
        documents(spark, docs), tokenizer_path(), end_id=2, capacity=64
    )
    assert_same_rows(pieces_df.drop("sequence_id", "offset"), expected)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    for piece in pieces_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.offsets.count(piece.offset) == 1
    sequence_lengths = sorted(len(row.ids) // 4 for row in sequences.values())
    packed_remainder_lengths = brute_force_pack(
        [row[3] for row in expected if row[3] < 64], 64
    )
    assert sequence_lengths == packed_remainder_lengths + [64] * sum(
        row[3] == 64 for row in expected
    )


def test_handles_empty_input(spark, tmp_path):
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, tokenizer_path()).collect() == []
    assert pack_documents(empty_df, tokenizer_path(), 2, 64).collect() == []
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(empty_df, str(tmp_path), tokenizer_path(), 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_queries_match_library_on_sample_data(spark, small_dir):
    docs = sorted(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    expected_counts = [(*row, row[2] > 1024) for row in expected_token_counts(docs)]
    assert_same_rows(queries.document_token_counts(spark, small_dir), expected_counts)

    ids_per_doc = [[*token_ids(text), 0] for _, text in docs]
    starts = [0, *accumulate(map(len, ids_per_doc))]
    expected_rows = [
        (doc[0], start, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for doc, start, ids in zip(docs, starts, ids_per_doc)
    ]
    assert_same_rows(queries.token_file_round_trip(spark, small_dir), expected_rows)

    pieces = queries.packed_pieces(spark, small_dir).collect()
    texts = dict(docs)
    for piece in pieces:
        expected_ids = [*token_ids(texts[piece.doc_id]), 2][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(ids_to_bytes(expected_ids))
    assert sum(piece.length for piece in pieces) == starts[-1]
    assert len({piece.sequence_id for piece in pieces}) < 1.08 * starts[-1] / 1024
