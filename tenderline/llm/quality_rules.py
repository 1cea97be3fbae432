"""Filter out documents that are too short, repetitive, or atypical for their language.

Each document is compared with its language's reference by the Jensen-Shannon distance on two
histograms: character classes, which detects all-caps text and symbol noise, and the language's most
common words, which detects keyword lists and incorrect language labels.

All rules are column expressions, and documents are not shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline.functions.columns import holds, named, zero_if_null, let
from tenderline.llm.frames import WORD_PATTERN, pack_rows, text_or_empty, split_words
from tenderline.operators.skew import salted_lookup_join
from tenderline.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"

# Lowercase and caseless letters, whitespace, prose punctuation, uppercase letters and digits.
# All other characters form one more class.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\s\p{Z}",
    r".,;:!?'\"()\p{Pd}\p{Pi}\p{Pf}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
)

REPEAT_WINDOW = 3
START_BITS = 31
SHARE_QUANTIZATION_STEPS = 1000
MAX_BROADCAST_LANGUAGES = 10_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Distances range from 0 (identical) to 1 (disjoint).

    Attributes:
        min_words: Minimum word count. Shorter documents fail.
        max_repeat_percent: Maximum percentage of words covered by repeated trigrams.
        max_class_distance: Maximum distance for the character class histogram.
        max_word_distance: Maximum distance for the common word histogram of a long document. Shorter
            documents get an additional allowance for sampling noise.
        min_class_chars: Shorter texts skip the character class check.
        min_histogram_words: Shorter texts skip the common word check.
        common_words: Number of most frequent words per language that get their own histogram bin.
        min_reference_words: Minimum word count needed to build a reference for a language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.3
    min_class_chars: int = 200
    min_histogram_words: int = 50
    common_words: int = 16
    min_reference_words: int = 2_000


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build reference histograms for each `lang`: `class_counts`, `common_words` and their `word_counts`.

    The class histogram uses medians across documents, so `docs` can be the same corpus that is being
    filtered. The last word count covers all other words. Documents without a `lang` are grouped under
    the `language` "", which has no common words because it may mix languages.
    """
    texts = docs.select(_language(), text_or_empty().alias("text"))
    counts = (
        texts.select("language", F.explode(split_words(F.col("text"))).alias("word"))
        .groupBy("language", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "word")
    )
    top_words = (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= rules.common_words)
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    references = (
        totals.where(F.col("total") >= rules.min_reference_words)
        .join(top_words, "language")
        .join(_compute_median_class_shares(texts), "language")
        .select(
            "language",
            "class_counts",
            F.when(F.col("language") != "", F.col("common.word")).alias("common_words"),
            _append_remainder(F.col("common.count"), F.col("total")).alias(
                "word_counts"
            ),
        )
    )
    return materialize(references, "references")


def assess_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a `kept` flag for each row of `docs`, including duplicates.

    Reads only `doc_id`, `text` and `lang`, and never truncates texts. A null text is treated as empty, so it
    fails the length check. Empty input produces empty output.

    Returns:
        `n_words`; `word_chars`, the total characters in words; `n_symbols`; `n_dup_lines`, the lines that
        contain a word and duplicate an earlier line; `n_repeat_words`, the words covered by repeated
        trigrams; `base_failed`, true for too few words or too much repetition; `kept`; and
        `class_distance` and `word_distance`. A distance is null, and its check is skipped, if the text is
        too short for it or the language has no reference.
    """
    assessed = _apply_rules(
        docs.select("doc_id", "text", "lang"), "doc_id", references, rules
    )
    return assessed.select(
        "doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance"
    )


def drop_rejected(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, with all their columns."""
    return (
        _apply_rules(pack_rows(docs, "text", "lang"), "row", references, rules)
        .where("kept")
        .select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the distance between two histograms, given as arrays of counts; null if either is empty."""

    def half_kl_term(prob: Column, other: Column) -> Column:
        return F.when(prob == 0, 0.0).otherwise(
            prob * F.log2(2 * prob / (prob + other)) / 2
        )

    terms = F.zip_with(
        _normalize_counts(left),
        _normalize_counts(right),
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms, "double")))


def _apply_rules(
    docs: DataFrame, passthrough_col: str, references: DataFrame, rules: QualityRules
) -> DataFrame:
    texts = docs.select(passthrough_col, _language(), text_or_empty().alias("text"))
    if references.count() <= MAX_BROADCAST_LANGUAGES:
        texts = texts.join(F.broadcast(references), "language", "left")
    else:
        texts = salted_lookup_join(texts, references, "language", "left")
    text, words = F.col("text"), F.col("words")
    tokenized = texts.withColumn("words", split_words(text)).withColumn(
        "window_keys", _window_keys(words)
    )
    # Wrap the metrics in a generator so they are computed once, however many filters reference them.
    metrics = tokenized.select(
        passthrough_col, F.inline(F.array(_compute_metrics(text, words, rules)))
    )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    # Expected divergence of a sample from the distribution it was drawn from.
    sampling_noise = F.try_divide(F.lit(rules.common_words / (8 * log(2))), n_words)
    is_word_outlier = F.col("word_distance") > F.sqrt(
        rules.max_word_distance**2 + sampling_noise
    )
    is_class_outlier = F.col("class_distance") > rules.max_class_distance
    passed = ~base_failed & ~holds(is_word_outlier | is_class_outlier)
    return metrics.withColumns({"base_failed": base_failed, "kept": passed})


def _compute_metrics(text: Column, words: Column, rules: QualityRules) -> Column:
    n_words = F.size(words)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": n_words,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": let(F.sort_array(lines), _count_adjacent_duplicates),
        "n_repeat_words": _count_repeat_words(words, F.col("window_keys")),
    }
    class_distance = jensen_shannon_distance(_class_counts(text), F.col("class_counts"))
    word_distance = jensen_shannon_distance(
        _append_remainder(_count_common_words(words), n_words), F.col("word_counts")
    )
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        F.when(F.length(text) >= rules.min_class_chars, class_distance).alias(
            "class_distance"
        ),
        F.when(n_words >= rules.min_histogram_words, word_distance).alias(
            "word_distance"
        ),
    )


def _count_common_words(words: Column) -> Column:
    """Count each of `common_words`. Prefilter by length, since most words are too long to match."""

    def filter_by_length(max_bytes: Column) -> Column:
        return F.filter(words, lambda word: F.octet_length(word) <= max_bytes)

    def count_matches(candidates: Column) -> Column:
        return F.transform(
            "common_words",
            lambda word: F.size(candidates) - F.size(F.array_remove(candidates, word)),
        )

    return let(
        let(F.array_max(F.transform("common_words", F.octet_length)), filter_by_length),
        count_matches,
    )


def _count_adjacent_duplicates(ordered: Column) -> Column:
    return F.size(F.filter(ordered, lambda value, i: value == F.get(ordered, i - 1)))


def _window_keys(words: Column) -> Column:
    """Pack each window's hash (high bits) and start (low bits) into a key, sorted so duplicates are adjacent."""
    n_windows = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(words, 1 + offset, n_windows) for offset in range(REPEAT_WINDOW))
    )
    keys = F.transform(
        windows,
        lambda window, start: F.shiftleft(F.xxhash64(window), START_BITS) + start,
    )
    return F.sort_array(keys)


def _count_repeat_words(words: Column, window_keys: Column) -> Column:
    """Count the words in repeated windows. Only the few windows with matching hashes are compared by text."""

    def resolve_window(key: Column) -> Column:
        start = key.bitwiseAND(2**START_BITS - 1).cast("int")
        phrase = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(named(phrase=phrase, start=start))

    def find_duplicate_starts(ordered: Column) -> Column:
        return F.array_distinct(
            _adjacent_matches(ordered, lambda a, b: a["phrase"] == b["phrase"])["start"]
        )

    candidates = _adjacent_matches(
        window_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), START_BITS) == 0
    )
    starts = let(
        F.sort_array(F.transform(F.array_distinct(candidates), resolve_window)),
        find_duplicate_starts,
    )
    word_indices = F.transform(
        starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))


def _adjacent_matches(
    ordered: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of every adjacent pair that satisfies `is_match`."""
    shifted = F.slice(ordered, 2, F.size(ordered))
    pairs = F.zip_with(
        ordered, shifted, lambda a, b: F.when(is_match(a, b), F.array(a, b))
    )
    return F.flatten(F.array_compact(pairs))


def _class_counts(text: Column) -> Column:
    """Count characters per class. Spaces and a-z dominate most texts, so strip them first to avoid Unicode lookups."""

    def strip_letters_and_count(without_spaces: Column) -> Column:
        def combine_counts(remainder: Column) -> Column:
            total_bytes, non_space_bytes, remainder_bytes = map(
                F.octet_length, (text, without_spaces, remainder)
            )
            ascii_counts = F.array(
                non_space_bytes - remainder_bytes, total_bytes - non_space_bytes
            )
            return F.zip_with(
                _count_per_class(remainder, CHARACTER_CLASSES),
                ascii_counts,
                lambda a, b: a + zero_if_null(b),
            )

        return let(
            F.regexp_replace(without_spaces, f"[{ascii_lowercase}]+", ""),
            combine_counts,
        )

    return let(F.replace(text, F.lit(" ")), strip_letters_and_count)


def _count_per_class(text: Column, classes: tuple[str, ...]) -> Column:
    """Count each class by removing its characters, which leaves less text for the next regex to scan."""
    if not classes:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"[{classes[0]}]+", ""),
        lambda rest: F.concat(
            F.array(F.length(text) - F.length(rest)),
            _count_per_class(rest, classes[1:]),
        ),
    )


def _compute_median_class_shares(texts: DataFrame) -> DataFrame:
    """Compute median class shares per language, quantized to limit the exact median to about 1,000 distinct values."""
    quantized = F.transform(
        _normalize_counts(_class_counts(F.col("text"))),
        lambda share: F.rint(share * SHARE_QUANTIZATION_STEPS),
    )
    medians = [F.median(F.col("steps")[i]) for i in range(len(CHARACTER_CLASSES) + 1)]
    shares = texts.select("language", F.explode(F.array(quantized)).alias("steps"))
    return shares.groupBy("language").agg(F.array(medians).alias("class_counts"))


def _language() -> Column:
    return F.coalesce("lang", F.lit("")).alias("language")


def _array_sum(values: Column, data_type: str) -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = _array_sum(values, "double")
        return let(
            total,
            lambda denominator: F.transform(
                values, lambda count: F.try_divide(count, denominator)
            ),
        )

    return let(counts, normalize)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda values: F.concat(values, F.array(total - _array_sum(values, "bigint"))),
    )
