"""Check that the vectorized text routines match processing one text at a time."""

from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderline.llm.arrays import WHITESPACE, build_byte_table, hash_words
from tenderline.llm.tasks import map_slices
from tenderline.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_single_word_texts,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text(" \n\t\x0b\x00aaAb's1.é  漢", max_size=60), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    texts = [*texts, "abcdefgh12345678 12345678abcdefgh abcdefgh abcdefgh\x00"]
    hashed = hash_words(
        pa.array(["sliced off", *texts]).slice(1),
        build_byte_table(WHITESPACE, fold_case=True),
    )
    words = [word.encode().lower() for text in texts for word in split_words(text)]
    assert hashed.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashed.values))
        == len(set(zip(words, hashed.values)))
    )


def test_encoding_word_by_word_equals_encoding_whole_texts(tokenizers):
    encodings = [tokenizer.encoding() for tokenizer in tokenizers]

    @HYPOTHESIS_SETTINGS
    @given(TEXTS | st.just(EDGE_CASE_TEXTS))
    def check(texts):
        for tokenizer, encoding in zip(tokenizers, encodings):
            actual = [
                ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.string()))
            ]
            assert actual == [encoding.encode_ordinary(text or "") for text in texts]

    check()


def test_long_whitespace_runs_match_whole_text_encoding(tokenizers):
    runs = [
        whitespace * 700 for whitespace in (" ", "\n", " \t", "\u3000\u0085", "\x1c ")
    ]
    texts = [
        "".join(parts) for parts in product(("", "a"), runs, ("", "b", "\x1c", "'s"))
    ]
    for tokenizer in tokenizers:
        actual = [ids.tolist() for ids in tokenizer.encode(pa.array(texts))]
        assert actual == tokenizer.encoding().encode_ordinary_batch(texts)


def test_multi_megabyte_words_round_trip(tokenizers):
    texts = make_single_word_texts(2_000_000)
    encoded = [ids.tolist() for ids in tokenizers[0].encode(pa.array(texts))]
    assert tokenizers[0].encoding().decode_batch(encoded) == texts


def test_full_cache_retains_entries_and_computes_misses():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int8())

    cache = WordCache(compute_lengths, max_bytes=40)
    for words in ([b"a", b"bb", b"a"], [b"c" * 50, b"a"], [b"bb", b"c" * 50]):
        assert cache.get(pa.array(words, pa.large_binary())).to_pylist() == [
            len(word) for word in words
        ]
    assert cache_misses == [b"a", b"bb", b"c" * 50, b"c" * 50]


def test_map_slices_bounds_batch_size_without_splitting_texts(spark):
    docs = (
        documents(spark, ["x" * 400] * 20 + ["y" * 9000] + [None] * 100)
        .select("text")
        .coalesce(1)
    )
    sizes = [
        size
        for (size,) in map_slices(
            docs, lambda batch: [[len(batch)]], "n int", 1000
        ).collect()
    ]
    assert sum(sizes) == 121
    assert max(sizes) <= 16
