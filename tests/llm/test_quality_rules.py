from collections import Counter
from math import log, log2, sqrt
from random import Random
from statistics import median
from unicodedata import category

import pytest
from pyspark.sql import functions as F

from tenderline.llm.quality_rules import (
    COUNTS,
    QualityRules,
    assess_quality,
    drop_rejected,
    jensen_shannon_distance,
    build_language_references,
)
from tenderline.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    generate_rare_word,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def references(spark):
    rng = Random(0)
    langs = ["en", "de"] * 30
    texts = [generate_text(rng, 200, lang) for lang in langs]
    # Add synthetic noise to the corpus; the language references must be robust to it.
    texts[:10] = [text.upper().replace(" ", "!! ") for text in texts[:10]]
    return build_language_references(documents(spark, texts, lang=langs))


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark, references):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("aab#<é \n\t", k=rng.randrange(300))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c a b c",
        "a a a a",
        generate_text(rng, 60_000),
        "spam and " * 50_000,
    ]
    actual = collect_by_doc_id(assess_quality(documents(spark, texts), references))
    for doc_id, text in enumerate(texts):
        expected = reference_counts(text)
        assert tuple(actual[doc_id][name] for name in COUNTS) == expected
        assert actual[doc_id]["base_failed"] == (
            expected[0] < 50 or 2 * expected[4] > expected[0]
        )
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


@pytest.mark.parametrize(
    "left, right, distance",
    [
        ([1, 3], [10, 30], 0),
        ([5, 0], [0, 2], 1),
        ([1, 0, 0], [1, 1, 0], sqrt(1.5 - 0.75 * log2(3))),
        ([0, 0], [1, 1], None),
    ],
)
def test_jensen_shannon_distance(spark, left, right, distance):
    (actual,) = (
        spark.range(1)
        .select(jensen_shannon_distance(F.lit(left), F.lit(right)))
        .first()
    )
    assert actual == pytest.approx(distance)


def reference_char_class_ratios(text: str) -> list[float]:
    def classify_char(char: str) -> int:
        char_category = category(char)
        is_whitespace = char_category[0] == "Z" or char in "\t\n\v\f\r"
        is_punct = char in ".,;:!?'\"()" or char_category in ("Pd", "Pi", "Pf")
        is_lower = char_category in ("Ll", "Lo", "Lm") or char_category[0] == "M"
        return [
            is_lower,
            is_whitespace,
            is_punct,
            char_category in ("Lu", "Lt"),
            char_category[0] == "N",
            True,
        ].index(True)

    counts = Counter(map(classify_char, text))
    return [counts[class_index] / len(text) for class_index in range(6)]


def reference_js_distance(left: list[float], right: list[float]) -> float:
    prob_pairs = [(p / sum(left), q / sum(right)) for p, q in zip(left, right)]
    return sqrt(
        abs(
            sum(
                prob * log2(2 * prob / sum(pair))
                for pair in prob_pairs
                for prob in pair
                if prob
            )
            / 2
        )
    )


def test_distances_and_verdicts_match_python_reference(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    docs = read_table(spark, input_dir, "documents").collect()
    actual = collect_by_doc_id(quality_verdicts(spark, input_dir))
    for lang in {doc.lang for doc in docs}:
        texts = {doc.doc_id: doc.text for doc in docs if doc.lang == lang}
        word_counts = Counter(
            word for text in texts.values() for word in split_words(text)
        )
        top_words = sorted(
            word_counts, key=lambda word: (-word_counts[word], word.encode())
        )[:16]
        class_ratios = {
            doc_id: reference_char_class_ratios(text) for doc_id, text in texts.items()
        }
        class_medians = [
            median(round(1000 * ratio) for ratio in ratios)
            for ratios in zip(*class_ratios.values())
        ]

        def build_histogram(counts: Counter, top_words=top_words) -> list[int]:
            return [
                *(counts[word] for word in top_words),
                counts.total() - sum(counts[word] for word in top_words),
            ]

        for doc_id, text in texts.items():
            n_words, *_, n_repeated = reference_counts(text)
            class_distance = (
                reference_js_distance(class_ratios[doc_id], class_medians)
                if len(text) >= 200
                else None
            )
            word_distance = reference_js_distance(
                build_histogram(Counter(split_words(text))),
                build_histogram(word_counts),
            )
            within_thresholds = (
                class_distance or 0
            ) <= 0.3 and word_distance**2 <= 0.3**2 + 2 / log(2) / n_words
            expected_kept = (
                n_words >= 50 and 2 * n_repeated <= n_words and within_thresholds
            )
            actual_values = [
                actual[doc_id][name]
                for name in ("class_distance", "word_distance", "kept")
            ]
            assert actual_values == pytest.approx(
                [
                    class_distance,
                    word_distance if n_words >= 50 else None,
                    expected_kept,
                ]
            )


def test_char_class_and_word_histograms_reject_low_quality_texts(spark, references):
    rng = Random(2)
    # Two valid texts, followed by four kinds of synthetic low-quality text.
    texts = [
        generate_text(rng, 300),
        generate_text(rng, 55),
        generate_text(rng, 300).upper(),
        generate_text(rng, 300).replace(" ", " " + "#" * 6, 200),
        " ".join(generate_rare_word(rng) for _ in range(300)),
        generate_text(rng, 300, "de"),
    ]
    actual = collect_by_doc_id(assess_quality(documents(spark, texts), references))
    assert [row["kept"] for _, row in sorted(actual.items())] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert not any(row["base_failed"] for row in actual.values())
    assert actual[3]["class_distance"] > 0.3 > actual[4]["class_distance"]


def test_histogram_checks_skip_short_texts_and_unknown_languages(spark, references):
    text = generate_text(Random(3), 300, "de")
    short_text = "TEN WORDS IN CAPITALS ARE TOO FEW TO TELL BY"
    docs = documents(spark, [short_text, text, text], lang=["en", "xx", None])
    for row in collect_by_doc_id(
        assess_quality(docs, references, QualityRules(min_words=5))
    ).values():
        assert (row["kept"], row["class_distance"], row["word_distance"]) == (
            True,
            None,
            None,
        )


def test_drop_rejected_preserves_duplicate_rows_and_all_columns(spark, references):
    valid_text = generate_text(Random(4), 100)
    docs = with_conflicting_columns(
        documents(
            spark, [valid_text, valid_text, None, valid_text], doc_id=[1, 1, 2, None]
        )
    )
    filtered_df = drop_rejected(docs, references)
    assert filtered_df.collect() == docs.where("text IS NOT NULL").collect()
    assert filtered_df.columns == docs.columns
    assert not uses_python_udf(filtered_df)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert assess_quality(docs, build_language_references(docs)).collect() == []


def test_verdicts_match_sample_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    labeled_df = quality_verdicts(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    pass_rate = F.avg(F.col("kept").cast("int"))
    pass_rate_by_label = dict(
        labeled_df.where("n_words >= 50").groupBy("quality").agg(pass_rate).collect()
    )
    assert pass_rate_by_label[1] > 0.98
    assert pass_rate_by_label[0] < 0.05
