"""Incrementally maintain token totals by source, language and tokenizer version without rescanning the corpus."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import any_of, named
from tenderline.llm.byte_pairs import BytePairTokenizer
from tenderline.llm.frames import text_or_empty
from tenderline.llm.tasks import Columns, map_partitions
from tenderline.llm.word_cache import TOKENIZER_SLICE_BYTES
from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import pick_one, union_all
from tenderline.sources.scratch import materialize, scratch_scope
from tenderline.sources.sinks import COMPACTION_THRESHOLD, CompactingTable, UpsertTable

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")
COLUMNS = (
    {"doc_id": "bigint"}
    | dict.fromkeys(GROUP, "string")
    | dict.fromkeys(MEASURES, "bigint")
)


class LedgerEntries(CompactingTable):
    """Ledger table with three `level`s: per-document deltas, their per-group sums, and commit markers.

    Compaction drops entries that net to zero and retains all commit markers.
    """

    WRITER_OPTIONS = UpsertTable.WRITER_OPTIONS

    def __init__(self, spark: SparkSession, path: str, merge_every: int):
        columns = COLUMNS | {"commit": "string", "level": "string"}
        super().__init__(spark, path, columns, ["level"], merge_every)

    def level(self, level: str) -> DataFrame:
        """Return the stored, unaggregated rows of one level."""
        return self.stored().where(F.col("level") == level)

    def _combined(self, df: DataFrame) -> DataFrame:
        totals_df = _sum_entries(df, "level", "doc_id", *GROUP)
        return totals_df.unionByName(
            df.where("level = 'commit'"), allowMissingColumns=True
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.orderBy("level", "doc_id")


class TokenLedger:
    """A table of signed deltas that sum to the current counts.

    A batch contains one entry per changed document, plus their per-group sums. Both are committed
    atomically with the batch name, so commits are idempotent when a batch is resent or retried after a
    crash. Totals read only the group sums, and an update reads only the affected documents' entries.

    Old batches are netted and compacted by size, at least `merge_every` at a time, so the number of
    folders stays small as the ledger ages. Call `totals` again after each commit.

    Texts are never truncated, other columns are ignored, and an empty batch leaves the totals unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tokenizers: Sequence[BytePairTokenizer],
        merge_every: int = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._entries = LedgerEntries(spark, path, merge_every)
        self._tokenizers = {tokenizer.version: tokenizer for tokenizer in tokenizers}

    def commit(
        self,
        batch: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of changes and return True, or return False if this batch name is already committed.

        Args:
            upserts: New and updated documents, with `doc_id`, `text`, `source` and `lang`. An existing id
                has its counts replaced for this ledger's tokenizers, even if it moves to another group.
                Null text has no tokens, and a null source or language forms its own group. Rows are
                deduplicated by id, keeping the longest text. Rows with a null id are counted but cannot
                be updated.
            deletes: The `doc_id`s of documents to delete, across all tokenizers. Unknown ids are
                ignored. If an id is also upserted, the delete is applied first.
        """
        if self.has(batch):
            return False
        with scratch_scope(self._spark):
            stored_df = self._entries.level("document").select(*COLUMNS)
            entry_dfs = [stored_df.where("false")]
            changed_id_dfs = [
                df.select("doc_id") for df in (upserts, deletes) if df is not None
            ]
            if upserts is not None:
                entry_dfs.append(self._count(upserts))
            if changed_id_dfs and self._entries.has(0):
                affected_df = KeySet(union_all(changed_id_dfs)).seek(
                    stored_df, "doc_id"
                )
                entry_dfs.append(self._retractions(affected_df, deletes))
            self._publish(
                batch,
                materialize(
                    _sum_entries(union_all(entry_dfs), "doc_id", *GROUP), "entries"
                ),
            )
        return True

    def has(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return (
            not self._entries.level("commit").where(F.col("commit") == batch).isEmpty()
        )

    def totals(self, by: Sequence[str] = GROUP) -> DataFrame:
        """Return `n_docs`, `n_bytes` and `n_tokens` for each non-empty group."""
        return _sum_entries(self._entries.level("group"), *by)

    def documents(self) -> DataFrame:
        """Return the current counts per document and tokenizer."""
        return _sum_entries(self._entries.level("document"), "doc_id", *GROUP)

    def _publish(self, batch: str, deltas_df: DataFrame) -> None:
        batch_df = self._spark.range(1, numPartitions=1).select(
            named(commit=F.lit(batch), level=F.lit("commit"))
        )
        for level, entries_df in {
            "document": deltas_df,
            "group": _sum_entries(deltas_df, *GROUP),
        }.items():
            batch_df = batch_df.unionByName(
                entries_df.withColumn("level", F.lit(level)), allowMissingColumns=True
            )
        self._entries.append(
            self._entries.next_batch_id(),
            batch_df.sortWithinPartitions("level", "doc_id"),
        )

    def _count(self, docs: DataFrame) -> DataFrame:
        tokenizers = self._tokenizers

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
            for batch in batches:
                for version, tokenizer in tokenizers.items():
                    token_counts = tokenizer.encode(batch["text"]).sizes
                    yield *batch.drop_columns("text").columns, [version] * len(
                        batch
                    ), token_counts

        text = text_or_empty()
        key_columns = [
            F.col(name).cast(COLUMNS[name]) for name in ("doc_id", "source", "lang")
        ]
        measures = named(n_bytes=F.octet_length(text), text_hash=F.xxhash64(text))
        input_df = docs.select(*key_columns, *measures, text.alias("text"))
        schema = (
            f"{input_df.drop('text').schema.toDDL()}, tokenizer string, n_tokens bigint"
        )
        counts_df = materialize(
            map_partitions(input_df, count_tokens, schema, TOKENIZER_SLICE_BYTES),
            "counts",
        )
        keyed_df = counts_df.where("doc_id IS NOT NULL")
        deduplicated_df = pick_one(
            keyed_df, ["doc_id", "tokenizer"], ["n_bytes", "text_hash"]
        )
        combined_df = deduplicated_df.unionByName(counts_df.where("doc_id IS NULL"))
        return combined_df.withColumn("n_docs", F.lit(1)).select(*COLUMNS)

    def _retractions(
        self, stored_df: DataFrame, deletes: DataFrame | None
    ) -> DataFrame:
        should_retract = F.col("tokenizer").isin(*self._tokenizers)
        if deletes is not None:
            stored_df = KeySet(deletes.select("doc_id")).mark(
                stored_df, "doc_id", "is_deleted"
            )
            should_retract |= F.col("is_deleted")
        negated = {measure: -F.col(measure) for measure in MEASURES}
        return stored_df.where(should_retract).withColumns(negated).select(*COLUMNS)


def _sum_entries(entries_df: DataFrame, *keys: str) -> DataFrame:
    totals_df = entries_df.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )
    return totals_df.where(any_of(F.col(measure) != 0 for measure in MEASURES))
