"""Find the top collocations per language using branch and bound.

Splitting a phrase that occurs a times gives two parts that occur l and r times. The phrase's score is
the minimum Dice coefficient 2a / (l + r) over all splits, in millionths.

Phrases are extended from bigrams, one word at a time. Any extension of a phrase occurs at most a times
and has the same first word, which occurs w times. So 2a / (w + a) is an upper bound on the score of the
phrase and all its extensions. Each iteration expands a frontier of the open phrases with the highest
bounds in a single corpus scan, until no open bound reaches its language's top-k score threshold. The
rest of the tree is pruned without being counted.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline.functions.columns import holds, named, zero_if_null
from tenderline.llm.frames import join_aggregate, valid_text
from tenderline.llm.phrase_counts import (
    PhraseFilter,
    count_extensions,
    count_pairs,
    count_words,
)
from tenderline.operators.skew import salted_lookup_join
from tenderline.sources.scratch import materialize

UNDETERMINED_LANG = "und"
SCORE_SCALE = 1_000_000
PHRASE_KEY = ["lang", "phrase"]

# Counts are cast to this type before multiplying, to avoid overflow.
EXACT_DECIMAL_TYPE = "decimal(24,0)"

RANKING_SALT_BUCKETS = 256


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for the collocation search.

    Attributes:
        top: Number of phrases to return per language.
        min_count: Minimum number of occurrences of a phrase in its language.
        max_words: Maximum phrase length in words; the minimum is two.
        covered_percent: Exclude a phrase if at least this percentage of its occurrences fall within a single
            longer phrase that meets `min_count`, whether or not the longer phrase is returned.
    """

    top: int = 2000
    min_count: int = 30
    max_words: int = 4
    covered_percent: int = 80


def find_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per `lang`, identical to an exhaustive count over the full texts.

    Phrases are ranked by score, then count, then UTF-8 byte order. If splits tie, the first is used.
    A null language becomes 'und', a null or empty text has no words, and invalid UTF-8 is replaced with
    U+FFFD. Duplicate rows and overlapping occurrences are all counted. Empty input, or a language with no
    frequent phrase, produces no rows. Only `lang` and `text` are read.

    Returns:
        `lang`; one-based `rank`; `phrase`; its count `a`; the counts `l` and `r` of the parts of its
        lowest-scoring split; `n`, the total word count of the language; and `score`.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG))
    texts = docs.select(named(lang=language, text=valid_text()))
    word_counts = count_words(texts, config.min_count)
    tree = build_phrase_tree(texts, word_counts.dropna(), config)
    with_thresholds = join_aggregate(
        tree, _compute_score_thresholds(tree, config.top, config.top), "lang"
    )
    top_phrases = _rank_top_phrases(
        with_thresholds.where("NOT is_covered AND score >= bar"), config.top
    )
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n"))
    return top_phrases.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def build_phrase_tree(
    texts: DataFrame, word_counts: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Build the pruned phrase tree, starting from the frequent words in `word_counts`.

    A phrase with `is_open` set has not been expanded, so it may still turn out to be covered. The rank
    cutoff doubles each iteration, which keeps the number of scans small even if many phrases are covered.
    """
    bigram_counts = count_pairs(texts, PhraseFilter.of(word_counts), config.min_count)
    ngram_counts = word_counts.union(bigram_counts)
    bigram_filter = PhraseFilter.of(bigram_counts)
    tree = materialize(_score_phrases(bigram_counts, ngram_counts, config), "tree")
    for iteration in count(1):
        thresholds = _compute_score_thresholds(
            tree, config.top, config.top << iteration
        ).where("best_open_bound >= bar")
        candidates = join_aggregate(tree.where("is_open"), thresholds, "lang").where(
            "bound >= lower_bar"
        )
        frontier = materialize(candidates.select(PHRASE_KEY), "wave")
        if frontier.isEmpty():
            return tree

        # Scoring a child requires the counts of its suffixes, which are children of its parent's suffixes.
        suffixes = frontier.withColumn(
            "phrase", F.explode(_phrase_suffixes())
        ).distinct()
        to_extend = materialize(
            suffixes.join(tree.where("NOT is_open"), PHRASE_KEY, "left_anti"), "stems"
        )
        lengths = range(2, min(iteration + 2, config.max_words))
        extensions = count_extensions(
            texts, PhraseFilter.of(to_extend), lengths, bigram_filter, config.min_count
        )
        ngram_counts = ngram_counts.union(extensions)
        with_parents = extensions.withColumn(
            "parent", _subphrase(1, _phrase_word_count() - 1)
        )
        children = salted_lookup_join(
            with_parents,
            frontier.toDF("lang", "parent"),
            ["lang", "parent"],
            "left_semi",
        )
        updated_tree = _update_phrase_tree(
            tree, frontier, extensions, config
        ).unionByName(_score_phrases(children, ngram_counts, config))
        tree = materialize(updated_tree, "tree")


def dice_score(joint_count: Column, left_count: Column, right_count: Column) -> Column:
    """Compute 2 * `joint_count` / (`left_count` + `right_count`) in millionths, rounded down, in exact arithmetic."""
    return F.call_function(
        "div",
        joint_count.cast(EXACT_DECIMAL_TYPE) * (2 * SCORE_SCALE),
        left_count.cast(EXACT_DECIMAL_TYPE) + right_count,
    )


def _score_phrases(
    phrase_counts: DataFrame, ngram_counts: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Score `phrase_counts` as new tree nodes. `ngram_counts` must contain both parts of every split."""
    split_at, a = F.col("cut"), F.col("a")
    splits = phrase_counts.select(
        *PHRASE_KEY,
        *named(
            a=F.col("count"),
            cut=F.explode(F.sequence(F.lit(1), _phrase_word_count() - 1)),
        ),
    )
    exploded_parts = F.posexplode(
        F.array(_subphrase(1, split_at), _subphrase(split_at + 1, _phrase_word_count()))
    ).alias("side", "part")
    part_counts = salted_lookup_join(
        splits.select("*", exploded_parts),
        ngram_counts.withColumnRenamed("phrase", "part"),
        ["lang", "part"],
    )
    left_count, right_count = (
        F.max(F.when(F.col("side") == side, F.col("count"))) for side in (0, 1)
    )
    weakest_split = F.min(
        F.struct(dice_score(a, F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")
    )
    return (
        part_counts.repartition(*PHRASE_KEY)
        .groupBy(*PHRASE_KEY, "a", "cut")
        .agg(*named(l=left_count, r=right_count))
        .groupBy(*PHRASE_KEY, "a")
        .agg(*named(weakest=weakest_split, bound=dice_score(a, F.max("l"), a)))
        .select(*PHRASE_KEY, "a", "weakest.l", "weakest.r", "weakest.score", "bound")
        .withColumns(
            {
                "is_open": _phrase_word_count() < config.max_words,
                "is_covered": F.lit(False),
            }
        )
    )


def _update_phrase_tree(
    tree: DataFrame,
    frontier: DataFrame,
    extensions: DataFrame,
    config: CollocationConfig,
) -> DataFrame:
    """Mark the `frontier` phrases as closed and flag the phrases covered by `extensions`.

    Checking one-word extensions is enough, since they are at least as frequent as any phrase containing them.
    """
    subphrases = F.explode(
        F.array(
            _subphrase(1, _phrase_word_count() - 1), _subphrase(2, _phrase_word_count())
        )
    )
    updates = (
        extensions.withColumn("phrase", subphrases)
        .unionByName(
            frontier.withColumn("in_wave", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(PHRASE_KEY)
        .agg(
            *named(
                most_within=F.max("count").cast(EXACT_DECIMAL_TYPE),
                in_wave=F.bool_or("in_wave"),
            )
        )
    )
    is_covered = holds(
        100 * F.col("most_within")
        >= config.covered_percent * F.col("a").cast(EXACT_DECIMAL_TYPE)
    )
    flag_cols = {
        "is_open": F.col("is_open") & ~holds("in_wave"),
        "is_covered": F.col("is_covered") | is_covered,
    }
    return (
        tree.join(updates, PHRASE_KEY, "left")
        .withColumns(flag_cols)
        .select(tree.columns)
    )


def _compute_score_thresholds(
    tree: DataFrame, top_k: int, frontier_rank: int
) -> DataFrame:
    """Return each language's scores at ranks `top_k` and `frontier_rank`, or 0 if it has too few phrases.

    Phrases known to be covered are not ranked. Counts are pre-aggregated by score, so no task sees more
    than a million rows per language.
    """
    score_counts = tree.groupBy("lang", "score").agg(
        F.count_if(~F.col("is_covered")).alias("phrases"),
        F.max(F.when(F.col("is_open"), F.col("bound"))).alias("open_bound"),
    )
    running_count = F.sum("phrases").over(
        Window.partitionBy("lang").orderBy(F.desc("score"))
    )
    scores = (
        F.when(F.col("rank") >= rank, F.col("score")) for rank in (top_k, frontier_rank)
    )
    top_threshold, frontier_threshold = (zero_if_null(F.max(score)) for score in scores)
    agg_exprs = named(
        bar=top_threshold,
        lower_bar=frontier_threshold,
        best_open_bound=F.max("open_bound"),
    )
    return (
        score_counts.withColumn("rank", running_count).groupBy("lang").agg(*agg_exprs)
    )


def _rank_top_phrases(phrases: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` phrases per language.

    Any number of phrases can tie at the threshold, so they are ranked within salt buckets first to avoid skew.
    """
    for partition_cols in (
        ["lang", F.xxhash64("phrase") % RANKING_SALT_BUCKETS],
        ["lang"],
    ):
        rank_window = Window.partitionBy(partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        phrases = phrases.withColumn(
            "rank", F.row_number().over(rank_window).cast("bigint")
        )
        phrases = phrases.where(F.col("rank") <= top_k)
    return phrases


def _phrase_word_count() -> Column:
    return F.size(F.split("phrase", " "))


def _subphrase(first: Column | int, last: Column) -> Column:
    """Return the words of `phrase` from `first` to `last` (one-based, inclusive)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def _phrase_suffixes() -> Column:
    """Return all suffixes of `phrase` with at least two words, including the phrase itself."""
    return F.transform(
        F.sequence(F.lit(1), _phrase_word_count() - 1),
        lambda first: _subphrase(first, _phrase_word_count()),
    )
