"""Remove runs of lines that already appeared in an earlier document or earlier in the same document.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the line with the lowest hash in each window
as a fingerprint. Identical windows select the same line, so no duplicate run is missed. Positions
that share a fingerprint are joined and extended backwards and forwards over their windows, and
overlapping windows together cover the full run.

Positions with the same fingerprint are grouped by window content rather than compared pairwise, so a
line that appears in every document costs no more than any other. Only DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import all_of, named, zero_if_null, let
from tenderline.llm.frames import WORD_PATTERN, join_aggregate, pack_rows, split_words
from tenderline.sources.scratch import materialize

WHITESPACE = " \t\n\v\f\r"

# The text hash distinguishes rows that share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class MinRunLength:
    """Minimum length for a duplicate run of whole lines to be removed. Meeting either threshold is enough."""

    min_lines: int = 3
    min_words: int = 50


def dedup_lines(docs: DataFrame, min_run: MinRunLength = MinRunLength()) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, original `n_lines` and `n_removed_lines` for each input row.

    Occurrences are ordered by `doc_id`, then line number, and the first occurrence of each line is kept.
    Lines are trimmed before comparison. Blank lines neither count towards a run nor break it, and are
    removed along with any run that contains them.

    Duplicate rows are treated as one document and get the same result. Different texts with the same id
    are ordered by hash. Rows with a null id or text pass through unchanged, and a null text has no lines.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return _with_repeated_lines(docs.select("doc_id", "text"), min_run).select(
        "doc_id",
        _remaining_text().alias("text"),
        zero_if_null(F.array_size(F.split("text", "\n"))).alias("n_lines"),
        zero_if_null(F.array_size("repeated_lines")).alias("n_removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_run: MinRunLength = MinRunLength(), min_words_left: int = 1
) -> DataFrame:
    """Deduplicate as in `dedup_lines`, keeping all columns and dropping rows reduced below `min_words_left`."""
    # Clear the text in the packed row to avoid shuffling it twice.
    packed = pack_rows(docs, "doc_id", "text").withColumn("row", _with_text(F.lit("")))
    flagged = _with_repeated_lines(packed, min_run)
    deduped = flagged.select(
        "row", "repeated_lines", F.explode(F.array(_remaining_text())).alias("text")
    )
    has_min_words = F.col("text").rlike(rf"^(?>\s*{WORD_PATTERN}){{{min_words_left}}}")
    filtered = deduped.where(F.col("repeated_lines").isNull() | has_min_words)
    return filtered.select(_with_text(F.col("text")).alias("row")).select("row.*")


def winnow(docs: DataFrame, min_run: MinRunLength = MinRunLength()) -> DataFrame:
    """Return one row per line that has the leftmost minimum hash in a window, with that hash as `fingerprint`.

    A window has `min_lines` lines, or fewer if they contain at least `min_words` words. `windows` lists
    the windows that selected the line, each with its `first` and `last` line numbers and a `content` hash.
    """
    radius = min_run.min_lines - 1
    neighbourhoods = let(
        _hash_lines(F.col("text")), lambda lines: _neighbourhoods(lines, radius)
    )
    texts = _with_text_hash(docs.select("doc_id", "text").dropna())
    lines = texts.select(*DOCUMENT_KEY, F.explode(neighbourhoods).alias("around"))
    neighbours = [F.col("around")[index] for index in range(2 * radius + 1)]
    before = neighbours[:radius]
    line = neighbours[radius]
    after = neighbours[radius + 1 :]
    windows = [
        _window_if_chosen(before[radius - n_before :], line, after[:n_after], min_run)
        for n_before in range(radius + 1)
        for n_after in range(radius + 1 - n_before)
    ]
    fingerprint_cols = named(
        fingerprint=line["hash"], windows=F.array_compact(F.array(windows))
    )
    return lines.select(*DOCUMENT_KEY, *fingerprint_cols).where(F.size("windows") > 0)


def find_repeated_windows(fingerprints: DataFrame) -> DataFrame:
    """Return the windows from `winnow` that start after an identical window has ended."""
    duplicate_keys = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    matches = join_aggregate(fingerprints, duplicate_keys, "fingerprint", "left_semi")
    windows = materialize(
        matches.select(*DOCUMENT_KEY, "fingerprint", F.inline("windows")), "windows"
    )
    first_occurrences = (
        windows.groupBy("fingerprint", "content")
        .agg(*named(original_end=F.min(_line_position("last")), copies=F.count("*")))
        .where("copies > 1")
    )
    joined = join_aggregate(windows, first_occurrences, ["fingerprint", "content"])
    return joined.where(_line_position("first") > F.col("original_end")).select(
        *DOCUMENT_KEY, "first", "last"
    )


def _with_repeated_lines(docs: DataFrame, min_run: MinRunLength) -> DataFrame:
    windows = find_repeated_windows(materialize(winnow(docs, min_run), "fingerprints"))
    line_numbers = windows.select(
        *DOCUMENT_KEY, F.explode(F.sequence("first", "last")).alias("number")
    )
    repeated_lines = line_numbers.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("number").alias("repeated_lines")
    )
    # Use a shuffle hash join with the line numbers as the build side to avoid sorting the texts.
    return _with_text_hash(docs).join(
        repeated_lines.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", F.xxhash64("text"))


def _hash_lines(text: Column) -> Column:
    """Return the non-blank lines, each as a line number, a word count and two independent hashes."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        hashes = named(hash=F.xxhash64(line), check=F.xxhash64(F.lit(1), line))
        return F.struct(
            line_number.alias("number"),
            F.size(split_words(line)).alias("words"),
            *hashes,
        )

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["words"] > 0
    )


def _neighbourhoods(lines: Column, radius: int) -> Column:
    offsets = range(-radius, radius + 1)
    return F.transform(
        lines,
        lambda _, index: F.array([F.get(lines, index + offset) for offset in offsets]),
    )


def _window_if_chosen(
    before: list[Column], line: Column, after: list[Column], min_run: MinRunLength
) -> Column:
    """Return the window struct if it meets `min_run` and `line` has its leftmost minimum hash, else null."""
    lines = [*before, line, *after]
    conditions = [line["hash"] < other["hash"] for other in before]
    conditions += [line["hash"] <= other["hash"] for other in after]
    if len(lines) < min_run.min_lines:
        conditions.append(sum(other["words"] for other in lines) >= min_run.min_words)
    content_hash = F.xxhash64(*(other["check"] for other in lines))
    window = F.struct(
        named(first=lines[0]["number"], last=lines[-1]["number"], content=content_hash)
    )
    return F.when(all_of(conditions), window)


def _line_position(line_col: str) -> Column:
    return F.struct(*DOCUMENT_KEY, F.col(line_col).alias("line"))


def _remaining_text() -> Column:
    def remove_repeated_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "repeated_lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    return F.nvl2(
        "repeated_lines", let(F.split("text", "\n"), remove_repeated_lines), "text"
    )


def _with_text(text: Column) -> Column:
    return F.col("row").withField("text", text)
