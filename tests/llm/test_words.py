import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallypoint.llm.frames import preaggregate_counts, slice_text_batches
from tallypoint.llm.subwords import JsonEncoder, RankEncoder, get_tokenizer_path
from tallypoint.llm.words import WordIndex, TokenizedTexts, hashes_of, hash_shingles
from tests.llm.corpus import EDGE_CASE_ROWS, split_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\v\f\r\x1c\u00a0é😀", max_size=30), max_size=6
)
EDGE_CASE_TEXTS = [text for _, text in EDGE_CASE_ROWS]
EDGE_CASE_TEXTS += ["It's  12.5%,\n\n\u0301ok ΟΔΟΣ \u3000 'll", "a\0b \0"]


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert tokenized.vocabulary.take(
            tokenized.codes.run(i)
        ).to_pylist() == split_words(text)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, shingle_size):
    shingle_hashes = hash_shingles(
        TokenizedTexts.of(pa.array(texts, pa.string())).hashed(), shingle_size
    )
    expected = [
        (
            [
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, 1))
            ]
            if (words := split_words(text))
            else []
        )
        for text in texts
    ]
    assert shingle_hashes.sizes.tolist() == list(map(len, expected))
    assert shingle_hashes.distinct().sizes.tolist() == [
        len(set(shingles)) for shingles in expected
    ]
    pairs = set(zip(shingle_hashes.values.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )


@given(st.lists(st.text("a\0é", max_size=20), max_size=30))
def test_word_hashes_are_distinct_and_position_independent(words):
    hashes = hashes_of(pa.array(["skipped", *words])[1:]).tolist()
    assert hashes == [hashes_of(pa.array([word]))[0] for word in words]
    assert len(set(hashes)) == len(set(words))


@pytest.mark.parametrize("hash_values", [3, 2**63])
def test_word_index_handles_hash_collisions(monkeypatch, hash_values):
    monkeypatch.setattr(
        "tallypoint.llm.words.hashes_of", lambda array: hashes_of(array) % hash_values
    )
    words = pa.array(map(str, range(40)))
    index = WordIndex(words[:10])
    index.extend(words[10:30])
    assert index.positions(words).tolist() == [*range(30), *[-1] * 10]


def test_batch_slices_cover_every_row_once_without_splitting_texts():
    texts = ["abc", None, "x" * 50, "", "de", "fgh"]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})], size=4))
    assert (
        len(slices) > 1
        and sum((batch["text"].to_pylist() for batch in slices), []) == texts
    )


def test_preaggregation_preserves_total_counts():
    batch = pa.record_batch({"word": ["a", "b", "a"], "n": [1, 2, 3]})
    partial_counts = pa.Table.from_batches(
        preaggregate_counts([batch] * 3, max_rows=6)
    ).to_pylist()
    assert [(row["word"], row["n"]) for row in partial_counts] == [
        ("a", 8),
        ("b", 4),
        ("a", 4),
        ("b", 2),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [0, 2**20])
def test_json_encoder_matches_full_text_tokenization(name, memory, monkeypatch):
    monkeypatch.setattr(JsonEncoder, "memory_bytes", memory)
    encoder = JsonEncoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for texts in (EDGE_CASE_TEXTS[::2], EDGE_CASE_TEXTS):
        token_ids = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert (
                token_ids.run(i).tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            )


def test_rank_encoder_round_trips_words():
    encoder = RankEncoder(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    token_ids = encoder.encode_words(TokenizedTexts.of(pa.array(EDGE_CASE_TEXTS)))
    assert np.all(token_ids.values < encoder.size)
    for i, text in enumerate(EDGE_CASE_TEXTS):
        expected = "".join(f" {word}" for word in split_words(text))
        assert encoder._encoding.decode(token_ids.run(i).tolist()) == expected
