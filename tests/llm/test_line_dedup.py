from random import Random

import pytest

from tenderline.llm.line_dedup import (
    MinRunLength,
    dedup_lines,
    drop_repeated_lines,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_records


def reference_line_dedup(texts, min_run):
    """Deduplicate lines by brute force, comparing every run of any length with all earlier runs."""
    first_end_by_run, results = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        nonblank = [
            (line_no, line.strip(" \t\r\v\f"))
            for line_no, line in enumerate(lines)
            if split_words(line)
        ]
        removed = set()
        for first in range(len(nonblank)):
            for last in range(first, len(nonblank)):
                run = tuple(line for _, line in nonblank[first : last + 1])
                is_long_enough = (
                    len(run) >= min_run.min_lines
                    or len(split_words(" ".join(run))) >= min_run.min_words
                )
                if is_long_enough and first_end_by_run.setdefault(
                    run, (doc_id, last)
                ) < (doc_id, first):
                    removed.update(line_no for line_no, _ in nonblank[first : last + 1])
        results.append(
            [lines[line_no] for line_no, _ in nonblank if line_no not in removed]
        )
    return results


@pytest.mark.parametrize(
    "length", [MinRunLength(3, 6), MinRunLength(5, 1000), MinRunLength(1, 1)]
)
def test_matches_brute_force_on_skewed_lines(cramped_spark, length):
    rng = Random(0)
    lines = ["a", "b", "c d", " c d\r", "e f g", "h i j k l m n", "", "  ", "o", "p"]
    texts = [
        *("\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)),
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_doc_id(
        dedup_lines(documents(cramped_spark, texts).repartition(5), length)
    )
    for doc_id, expected in enumerate(reference_line_dedup(texts, length)):
        assert [
            line
            for line in (actual[doc_id]["text"] or "").split("\n")
            if split_words(line)
        ] == expected


def test_removes_duplicate_runs_and_counts_removed_lines(spark):
    long_line = generate_text(Random(1), 50)
    cases = [
        ("x\ny\nother", "x\ny\nother", 0),
        (f"x\ny\nz\nw\n{long_line}", f"x\ny\nz\nw\n{long_line}", 0),
        ("new\nx\n\ny\nz\nw\nend\n", "new\nend\n", 5),
        (f"x\n{long_line}\ny", "x\ny", 1),
        ("r\n" * 9 + "r", "r\nr\nr", 7),
        (None, None, 0),
        ("", "", 0),
    ]
    actual = collect_by_doc_id(
        dedup_lines(documents(spark, [text for text, _, _ in cases]))
    )
    for doc_id, (_, expected_text, n_removed) in enumerate(cases):
        assert (actual[doc_id]["text"], actual[doc_id]["n_removed_lines"]) == (
            expected_text,
            n_removed,
        )


def test_winnowing_keeps_about_two_lines_per_window(spark):
    docs = documents(spark, ["\n".join(f"line {i}" for i in range(3000))])
    assert winnow(docs, MinRunLength(9, 1000)).count() == pytest.approx(
        3000 * 2 / 10, rel=0.1
    )


def test_removes_very_long_duplicate_run_entirely(spark):
    text = "\n".join(f"line {i}" for i in range(60_000))
    actual = collect_by_doc_id(
        dedup_lines(documents(spark, [text, f"head\n{text}\ntail"]))
    )
    assert (actual[0]["text"], actual[1]["text"]) == (text, "head\ntail")


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    run = "a\nb\nc"
    texts = [run, run, run, run, f"{run}\nd", None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[1, 1, None, 2, 3, 4])
    )
    deduped_df = drop_repeated_lines(docs)
    rows = collect_records(deduped_df.orderBy("doc_id"))
    expected = [(None, run), (1, run), (1, run), (3, "d"), (4, None)]
    assert [(row["doc_id"], row["text"]) for row in rows] == expected
    assert deduped_df.columns == docs.columns
    assert {row["repeated_lines"] for row in rows} == {"repeated_lines"}
    assert not uses_python_udf(deduped_df) and not uses_python_udf(winnow(docs))


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
