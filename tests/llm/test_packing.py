"""Test tokenization against direct tokenizer calls, and packing against naive best-fit decreasing."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from squadledger.llm.packing import assemble_sequences, pack_best_fit, plan_slots
from squadledger.llm.tokens import TokenizerFile, tokenize_documents, word_bpe
from tests.helpers import row_multiset, largest_task_share
from tests.llm.corpora import documents, random_text, collect_records

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"

TEXTS = [
    None,
    "",
    " \n",
    "It's 2024: ΟΔΟΣ İstanbul's café, cafe\u0301 \u0301x",
    "a<|endoftext|>b <|startoftext|>",
    "日本語\u3000の\u00a0文章 😀 \u2003 \x1c\x85",
    "z" * 5_000,
    "a " * 63,
    "a " * 64,
    random_text(random.Random(1), 20_000),
]


def compute_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(slots) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_naive_best_fit(lengths):
    slots = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.slot_length,
            run.slot_length,
        )
        for run in plan_slots(Counter(lengths), 24)
        for i in range(run.end_rank - run.first_rank)
    ]
    assert Counter(length for *_, length in slots) == Counter(lengths)
    assert get_contiguous_loads(slots) == compute_best_fit_loads(lengths, 24)


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(2)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2_049)}
    assert len(plan_slots(histogram, 2_048)) < 20_000


@pytest.mark.parametrize("drops_spaces", [True, False])
def test_pieces_match_tokenizer_output(spark, drops_spaces):
    byte_bpe_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer_file = (
        word_bpe() if drops_spaces else TokenizerFile(byte_bpe_path, end_id=50_256)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file.path)
    expected = Counter()
    rows = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            tokenizer_file.end_id,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece_tokens = np.array(token_ids[start : start + 64], "<u4")
            expected[
                doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    assert (
        row_multiset(tokenize_documents(documents(spark, rows), tokenizer_file, 64))
        == expected
    )


@pytest.mark.usefixtures("wide_shuffles", "as_if_large")
def test_packing_matches_best_fit_and_balances_skewed_lengths(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, 0, 37 if doc_id % 3 == 0 else rng.randint(1, 100))
        for doc_id in range(1_500)
    ]
    rows += [rows[1], (None, None, 5)]
    invalid_rows = [(-1, 0, None), (-2, 0, 0), (-3, 0, 101)]
    df = documents(spark, rows + invalid_rows, PIECES_SCHEMA)
    packed_df = pack_best_fit(df, 100)
    assigned_df = packed_df.filter("sequence_id IS NOT NULL")
    assert packed_df.columns == [*df.columns, "sequence_id", "offset"]
    assert row_multiset(packed_df, "doc_id", "piece", "length") == Counter(
        rows + invalid_rows
    )
    loads = get_contiguous_loads(
        row_multiset(assigned_df, "sequence_id", "offset", "length").elements()
    )
    assert loads == compute_best_fit_loads([length for *_, length in rows], 100)
    assert largest_task_share(assigned_df) < 0.15


def test_sequences_split_back_into_original_pieces(spark):
    pieces_df = tokenize_documents(documents(spark, enumerate(TEXTS)), word_bpe(), 64)
    recovered_pieces = Counter()
    for sequence in collect_records(assemble_sequences(pack_best_fit(pieces_df, 64))):
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) <= 64
        pieces = np.split(token_ids, sequence["offsets"][1:])
        recovered_pieces.update(
            zip(sequence["doc_ids"], (piece.tobytes() for piece in pieces))
        )
    assert recovered_pieces == row_multiset(pieces_df, "doc_id", "ids")


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        row_multiset(
            pack_best_fit(tokenize_documents(documents(spark, []), word_bpe(), 64), 64)
        )
        == Counter()
    )
