"""Predefined queries over a directory with the tables `documents`, `labels`, `benchmark` and `conversations`.

Each query takes a SparkSession and that directory. Vocabulary files are loaded from the directory set
in the `TOKENIZER_DIR` environment variable. Files written by a query last until the application ends.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import named, typed_null
from tenderline.llm import decontamination, quality_rules, sentence_pieces, sharding
from tenderline.llm.byte_pairs import BytePairTokenizer
from tenderline.llm.chat import rotate_perspectives
from tenderline.llm.collocations import find_collocations
from tenderline.llm.fill_in_middle import (
    InfillingConfig,
    compute_digests,
    build_infilling_examples,
)
from tenderline.llm.line_dedup import dedup_lines
from tenderline.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tenderline.llm.quality_classifier import fit_quality_model
from tenderline.llm.seekable import compress_texts
from tenderline.llm.sentence_pieces import PieceModel
from tenderline.llm.training_order import read_index, write_training_order
from tenderline.sources.scratch import materialize, scratch_path

RANK_FILES = ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken")
PIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve the path of the vocabulary file `name`. Raises `FileNotFoundError` if it cannot be found."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder or not Path(folder, name).is_file():
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {name}; it is {folder!r}"
        )
    return Path(folder, name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality. A third of the labels are `held_out` for model evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = (
        read_table(spark, folder, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scores = fit_quality_model(docs, labels).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, allowing edits to up to 20% of the item's words."""
    docs = read_table(spark, folder, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return decontamination.flag_documents(docs, leaks)


def training_shards(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled binary token shards and return the index of written sequences."""
    path = scratch_path(spark, "training-order")
    tokenizer = BytePairTokenizer.load(vocabulary_path(RANK_FILES[0], tokenizer_dir))
    write_training_order(
        read_table(spark, folder, "documents"), path, tokenizer, key="epoch-0"
    )
    return read_index(spark, path)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size; `slot` is its position in the shard."""
    records = sharding.measure_documents(read_table(spark, folder, "documents"))
    slot_map = sharding.SlotMapStore(spark, scratch_path(spark, "slot-map")).rebalance(
        records, NUM_SHARDS
    )
    return sharding.assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        *named(
            law=F.lit("bytes"),
            shard=F.col("shard"),
            slot=F.col("position"),
            grown_shard=typed_null("int"),
        ),
        "virtual_slot",
        "is_split",
        F.lit(slot_map.version).alias("map_version"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to every document, using language references built from the same corpus."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.assess_quality(
        docs, quality_rules.build_language_references(docs)
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from every document."""
    return dedup_lines(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share at least 80% of their four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=4)
    )


def piece_segmentations(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    model = PieceModel.load(vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))
    return sentence_pieces.encode(read_table(spark, folder, "documents"), model)


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Store all texts as seekable frames, then build and verify a fill-in-the-middle example for each."""
    docs = read_table(spark, folder, "documents")
    config = InfillingConfig()
    compressed = materialize(
        compress_texts(docs, config.sentinels), "frames", compression="none"
    )
    return compute_digests(
        build_infilling_examples(compressed, config), config
    ).withColumnRenamed("n_units", "n")


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words in each language."""
    return find_collocations(read_table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
