from collections import Counter
from random import Random

import pytest

from tenderline.llm.token_ledger import GROUP, MEASURES, TokenLedger
from tenderline.sources.folders import HadoopFolder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records


def table(spark, docs: dict):
    texts, sources, langs = zip(*docs.values())
    return with_conflicting_columns(
        documents(spark, texts, doc_id=list(docs), source=sources, lang=langs)
    )


def totals(ledger) -> Counter:
    rows = collect_records(ledger.totals())
    return Counter(
        {
            (*(row[key] for key in GROUP), measure): row[measure]
            for row in rows
            for measure in MEASURES
        }
    )


def reference_token_counts(docs: dict, tokenizers) -> Counter:
    counts = Counter()
    for tokenizer in tokenizers:
        encode = tokenizer.encoding().encode_ordinary
        version = tokenizer.version
        for text, source, lang in docs.values():
            for measure, count in zip(
                MEASURES, (1, len((text or "").encode()), len(encode(text or "")))
            ):
                counts[source, lang, version, measure] += count
    return counts


def test_totals_match_full_recompute_after_each_batch(spark, tmp_path, tokenizers):
    rng, corpus = Random(0), {}
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, 30) for _ in range(10)),
    ]
    for batch in range(3):
        upserts = {
            doc_id: (
                rng.choice(texts),
                rng.choice(["web", "books", None]),
                rng.choice(["en", None]),
            )
            for doc_id in rng.sample(range(60), 30)
        }
        deleted_ids = rng.sample(range(70), 15)
        corpus = {
            doc_id: doc for doc_id, doc in corpus.items() if doc_id not in deleted_ids
        } | upserts
        ledger = TokenLedger(spark, str(tmp_path), tokenizers)
        deletes_df = documents(spark, [None] * 30, doc_id=deleted_ids * 2)
        assert ledger.commit(f"day-{batch}", table(spark, upserts), deletes_df)
        assert totals(ledger) == reference_token_counts(corpus, tokenizers)
    assert ledger.documents().count() == len(corpus) * len(tokenizers)


def test_batch_is_committed_exactly_once_after_crash(
    spark, tmp_path, tokenizers, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path), tokenizers[:1])
    docs = documents(spark, ["no id"], doc_id=[None])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFolder, "publish", lambda *_: 1 / 0)
        ledger.commit("load", docs)
    assert not totals(ledger)
    assert [ledger.commit("load", docs), ledger.commit("load", docs)] == [True, False]
    assert totals(ledger) == reference_token_counts(
        {None: ("no id", "web", "en")}, tokenizers[:1]
    )


def test_compaction_limits_directories_and_preserves_batch_names_and_counts(
    spark, tmp_path, tokenizers
):
    ledger, corpus = (
        TokenLedger(spark, str(tmp_path), tokenizers[:1], merge_every=2),
        {},
    )
    for day in range(7):
        upserts = {day % 3: (generate_text(Random(day), 20), f"crawl-{day % 2}", None)}
        corpus |= upserts
        ledger.commit(f"day {day}", table(spark, upserts))
    assert len(list(tmp_path.iterdir())) <= 4
    assert not any(
        ledger.commit(f"day {day}", deletes=table(spark, corpus)) for day in range(7)
    )
    assert totals(ledger) == reference_token_counts(corpus, tokenizers[:1])
    assert ledger.documents().count() == len(corpus)


def test_new_tokenizer_preserves_existing_counts_and_deletes_apply_to_both(
    spark, tmp_path, tokenizers
):
    docs = documents(
        spark, ["short", "the longer version", "the longer version"], doc_id=[1, 1, 1]
    )
    for i, tokenizer in enumerate(tokenizers):
        ledger = TokenLedger(spark, str(tmp_path), [tokenizer])
        ledger.commit(f"count-{i}", docs)
    assert totals(ledger) == reference_token_counts(
        {1: ("the longer version", "web", "en")}, tokenizers
    )
    ledger.commit("purge", deletes=docs)
    assert ledger.totals().collect() == []


def test_empty_batches(spark, tmp_path, tokenizers):
    ledger = TokenLedger(spark, str(tmp_path), tokenizers)
    assert ledger.commit("nothing") and ledger.commit(
        "no-rows", documents(spark, []), documents(spark, [])
    )
    assert ledger.totals().collect() == []
