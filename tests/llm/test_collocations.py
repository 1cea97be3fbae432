import re
from collections import Counter, defaultdict
from functools import partial
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenderline.llm import phrase_counts
from tenderline.llm.collocations import (
    CollocationConfig,
    find_collocations,
    dice_score,
    build_phrase_tree,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_rare_word,
    with_conflicting_columns,
)
from tests.support import run_concurrently


def make_corpus(seed: int) -> list[tuple[str | None, str | None]]:
    """Generate (lang, text) rows with full and partial collocations, edge cases, ties and duplicates."""
    rng = Random(seed)
    phrases = [
        [generate_rare_word(rng) for _ in range(rng.randint(2, 6))] for _ in range(40)
    ]

    def generate_sentence() -> str:
        phrase = rng.choice(phrases)[
            rng.choice([0, 0, 0, 1]) : rng.choice([2, 3, 9, 9])
        ]
        separator = rng.choice([" ", " ", "\t", "  "])
        terminator = rng.choice(".,;:!?\n\v\f\r  ")
        return f"{generate_text(rng, 6)} {rng.choice([str, str.title])(separator.join(phrase))}{terminator}"

    texts = ["".join(generate_sentence() for _ in range(12)) for _ in range(300)]
    rows = [(rng.choice(["en", "en", "de", None, "und"]), text) for text in texts]
    ties = ".".join(
        f"{prefix}{i} {prefix}x{i}" for prefix in "aÉ漢～🙂" for i in range(9)
    )
    return [
        *rows,
        *(("odd", text) for text in [*EDGE_CASE_TEXTS, ties] * 6),
        ("la", "la " * 50),
        ("rare", "a b"),
    ]


def reference_collocations(rows, search: CollocationConfig) -> list[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, search.max_words + 1):
                counts[lang or "und"].update(
                    zip(*(words[offset:] for offset in range(size)))
                )

    ranked = []
    for lang, freq in sorted(counts.items()):
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= search.min_count
        ]
        covered = {
            candidate[start:end]
            for candidate in candidates
            for start in range(len(candidate))
            for end in range(start + 2, len(candidate) + (start > 0))
            if 100 * freq[candidate]
            >= search.covered_percent * freq[candidate[start:end]]
        }
        total_words, scored = (
            sum(count for phrase, count in freq.items() if len(phrase) == 1),
            [],
        )
        for phrase in set(candidates) - covered:
            splits = [
                (i, freq[phrase[:i]], freq[phrase[i:]]) for i in range(1, len(phrase))
            ]
            score, _, *part_counts = min(
                (2_000_000 * freq[phrase] // sum(split[1:]), *split) for split in splits
            )
            scored.append(
                (" ".join(phrase), freq[phrase], *part_counts, total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[: search.top], 1)
        ]
    return ranked


def table(spark, rows):
    return documents(spark, [text for _, text in rows], lang=[lang for lang, _ in rows])


def mined(spark, rows, search: CollocationConfig) -> list[tuple]:
    collocations_df = find_collocations(
        with_conflicting_columns(table(spark, rows)), search
    )
    return sorted(map(tuple, collocations_df.collect()))


SEARCHES = [
    CollocationConfig(top=1, min_count=3),
    CollocationConfig(top=12, min_count=3),
    CollocationConfig(top=60, min_count=2, covered_percent=50),
    CollocationConfig(top=100_000, min_count=5),
    CollocationConfig(top=15, min_count=4, max_words=6),
    CollocationConfig(top=15, min_count=4, max_words=2),
]


@pytest.fixture(scope="module")
def results(selected_cases, spark):
    searches = [case["search"] for case in selected_cases]
    return run_concurrently(
        {search: partial(mined, spark, make_corpus(0), search) for search in searches}
    )


@pytest.mark.parametrize("search", SEARCHES, ids=str)
def test_collocations_match_brute_force(results, search):
    assert results[search].result() == reference_collocations(make_corpus(0), search)


def test_saturated_filters_and_salted_joins_preserve_results(
    cramped_spark, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "MAX_FILTER_BITS", 256)
    rows = [*make_corpus(1), ("en", generate_text(Random(0), 100_000))]
    search = CollocationConfig(top=30, min_count=8)
    assert mined(cramped_spark, rows, search) == reference_collocations(rows, search)


def test_chunked_counting_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "COUNTING_SLICE_BYTES", 300)
    rows = [*make_corpus(3), ("la", "la " * 2000)]
    search = CollocationConfig(top=30, min_count=4)
    assert mined(spark, rows, search) == reference_collocations(rows, search)


def test_signed_chunk_counts_sum_to_full_counts_for_any_chunk_size():
    def count_phrases(text: str, n_words: int, chunk_size: int) -> Counter:
        counts = Counter()
        batch = pa.record_batch({"lang": ["de", "en"], "text": ["a b c d", text]})
        for chunk, sign in phrase_counts.iter_signed_chunks(batch, n_words, chunk_size):
            encoded = phrase_counts.EncodedWords(chunk)
            if len(starts := encoded.phrase_starts(n_words)):
                for lang, phrase, count in zip(*encoded.tally(starts, n_words)):
                    counts[lang.as_py(), phrase.as_py()] += sign * count
        return counts

    text = f"a b a b a b\t é🙂 漢字.c d,e{' ' * 30}f {'g' * 30} h i j\nk "
    for n_words in (1, 2, 4):
        expected = count_phrases(text, n_words, 1000)
        assert expected and all(
            count_phrases(text, n_words, chunk_size) == expected
            for chunk_size in range(1, 40)
        )


def test_score_bounds_hold_for_all_descendants_and_prune_most_of_the_tree(spark):
    docs = table(spark, make_corpus(2)).where("lang = 'en'").select("lang", "text")
    search = CollocationConfig(5, 3)
    word_counts = phrase_counts.count_words(docs, search.min_count).dropna()
    tree = {
        row.phrase: row
        for row in build_phrase_tree(docs, word_counts, search).collect()
    }
    assert sum(row.is_open for row in tree.values()) > len(tree) / 2
    for phrase, row in tree.items():
        parent = tree.get(phrase.rpartition(" ")[0], row)
        assert row.score <= row.bound <= parent.bound


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left_count = 2**63 - 1
    right_count = 2**63 - 1
    score = (
        spark.range(1)
        .select(dice_score(F.lit(phrase_count), F.lit(left_count), F.lit(right_count)))
        .first()[0]
    )
    assert score == 2_000_000 * phrase_count // (left_count + right_count) == 499_999


def test_tables_without_words(spark):
    assert (
        mined(spark, [], CollocationConfig())
        == mined(spark, [(None, None), ("en", " .")], CollocationConfig())
        == []
    )
