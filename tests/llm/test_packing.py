"""Test that sequence packing places every token exactly once, with no gaps and little padding."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.packing import assemble_sequences, pack_documents, plan_slots
from reelrank.llm.tokenizer import Tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    pack_token_ids,
    reference_token_ids,
    make_edge_case_documents,
    read_documents,
    table,
    with_conflicting_columns,
)


def expected_chunks(documents, chunk_size):
    for doc_id, text in documents:
        ids = [*reference_token_ids(text), 2]
        for start in range(0, len(ids), chunk_size):
            yield doc_id, start, len(ids[start : start + chunk_size]), pack_token_ids(
                ids[start : start + chunk_size]
            ), len(ids)


def get_sequence_lengths(placements):
    """Return the token count per sequence, asserting that the (sequence, offset, length) placements are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_places_all_chunks_about_as_efficiently_as_worst_fit_decreasing(lengths):
    plan = list(plan_slots(Counter(lengths), 20))
    ranks = [
        (slots.slot_length, slots.first_rank + i)
        for slots in plan
        for i in range(slots.n)
    ]
    assert sorted(ranks) == sorted(
        (length, rank) for length, n in Counter(lengths).items() for rank in range(n)
    )
    sequence_lengths = get_sequence_lengths(
        (s.first_sequence + i, s.offset, s.slot_length)
        for s in plan
        for i in range(s.n)
    )

    bins = []
    for length in sorted(lengths, reverse=True):
        bins.sort()
        bins.append(bins.pop(0) + length if bins and bins[0] + length <= 20 else length)
    assert (
        max(sequence_lengths, default=0) <= 20
        and len(sequence_lengths) <= len(bins) * 1.25 + 1
    )


def test_plan_size_is_independent_of_corpus_size():
    plan = list(plan_slots({4096: 10**12, 100: 10**12}, 4096))
    assert (
        len(plan) == 41
        and max(slots.first_sequence + slots.n for slots in plan)
        == 10**12 + 10**12 // 40
    )


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_packs_and_assembles_edge_cases(spark, documents):
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, documents)), Tokenizer(spark), 128
    )
    chunks = packed_df.collect()
    assert_same_rows(
        [tuple(chunk)[:5] for chunk in chunks], expected_chunks(documents, 128)
    )
    assert all(
        n <= 128
        for n in get_sequence_lengths(
            (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
        )
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 128, pad_id=7).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
            and chunk.offset in sequence.offsets
        )
        assert sequence.ids[4 * sequence.n_tokens :] == pack_token_ids(
            [7] * (128 - sequence.n_tokens)
        )


def test_equal_length_documents_share_sequences(spark):
    chunks = pack_documents(
        table(spark, [(n, "one two three") for n in range(1000)]), Tokenizer(spark), 40
    ).collect()
    assert (
        get_sequence_lengths(
            (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
        )
        == [40] * 100
    )


def test_packing_job_keeps_padding_below_one_percent(spark, medium_dir):
    chunks = jobs.packing_plan(spark, medium_dir).collect()
    expected = expected_chunks(read_documents(medium_dir), 4096)
    assert_same_rows(
        [tuple(chunk)[:5] for chunk in chunks],
        [(*row[:3], zlib.crc32(row[3]), row[4]) for row in expected],
    )
    sequence_lengths = get_sequence_lengths(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )
