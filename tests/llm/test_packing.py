import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from exdate.llm.packing import assemble_sequences, pack_best_two_fit, plan_bins
from exdate.llm.tokens import Encoder, tokenize_and_chunk
from tests.llm.corpora import make_df, make_edge_case_rows, generate_text, sort_rows


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_bins_sequentially(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        bin_items = []
        for length in list(remaining):
            if sum(bin_items) + length <= capacity:
                bin_items.append(length)
                remaining.remove(length)
        available = capacity - sum(bin_items[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= available
        ]
        if pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = Counter([*remaining, bin_items.pop()]) - Counter(pair)
            remaining = sorted(unpacked.elements(), reverse=True)
            bin_items += pair
        yield sorted(bin_items)


def get_planned_bins(lengths, capacity):
    plan = plan_bins(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(bin_items.elements())
        for bin_items, repeats in plan
        for _ in range(repeats)
    ]


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert get_planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.parametrize("seed", range(20))
def test_bin_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 51), rng.randint(2, 12)), k=90)
    assert get_planned_bins(lengths, 50) == list(pack_bins_sequentially(lengths, 50))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_tokenizer_ids(name):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    parts = [*" \n\t\x0b\x1c\x85\u00a0.,!#*'1ÉßÿµİΣJ\u030c\u0301😀"]
    parts += ["'s", "The", "ab", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500)]
    ids, offsets = Encoder(tokenizer).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packs_each_token_exactly_once_without_gaps(spark):
    rng = random.Random(11)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [
        (i, generate_text(rng, rng.randint(1, 40))) for i in range(200)
    ] + make_edge_case_rows(rng)
    rows += [(200, "a " * 63), (201, "a " * 64)]
    chunks_df = tokenize_and_chunk(
        make_df(spark, rows, clashing="length"), tokenizer_path(), 64
    )
    packed_df = pack_best_two_fit(
        chunks_df.selectExpr("*", "'own' AS rank", "map(1, 2) AS `offset`"), 64
    )
    actual = sorted(packed_df.collect(), key=lambda row: row.offset)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 64):
            expected.append(
                (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            )
    assert sort_rows((*row[:3], bytes(row.ids)) for row in actual) == sort_rows(
        expected
    )
    sequences = defaultdict(bytes)
    for row in actual:
        assert (4 * row.offset, row.rank) == (len(sequences[row.sequence_id]), "own")
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.01 * sum(row.length for row in actual) / 64
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack_best_two_fit(
            tokenize_and_chunk(make_df(spark, []), tokenizer_path())
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_best_two_fit(spark.range(1, 6).selectExpr("id AS length"), 4)
