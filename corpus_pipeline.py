"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last return the `documents` columns and pass through any extra columns.
Every stage processes texts of any length without truncation, and returns empty output for empty input.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.llm import decontamination, quality_rules, sentence_pieces
from tenderline.llm.line_dedup import drop_repeated_lines
from tenderline.llm.near_dedup import drop_near_duplicates
from tenderline.llm.queries import PIECE_MODEL_FILE, read_table, vocabulary_path
from tenderline.sources.copies import list_files
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.scratch import scratch_path, scratch_scope
from tenderline.sources.tables import table_path

INPUTS_FILE = "inputs.sha256"


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or do not match their declared language.

    Null and empty texts count as too short. Duplicate rows get the same result, a null `lang` is treated
    as a separate language, and nulls in other columns have no effect.
    """
    return quality_rules.drop_rejected(
        docs, quality_rules.build_language_references(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of lines, then drop documents that become too short.

    Each span is kept in the document with the lowest id. Duplicate rows count as one document, and rows
    with a null id or text pass through unchanged.
    """
    deduped_df = drop_repeated_lines(
        docs, min_words_left=quality_rules.QualityRules().min_words
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    Each group keeps a single row with the lowest id. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a `benchmark` item, ignoring items too short to indicate contamination.

    Null and empty texts never match. Rows with the same id, including null, are kept or dropped together.
    """
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document into its best SentencePiece segmentations, verified by round-trip decoding.

    Returns one row per input row, including duplicates. Null text yields null ids and empty text yields
    no ids. See `sentence_pieces.encode` for how ties between segmentations are broken.
    """
    return sentence_pieces.encode(
        docs, sentence_pieces.PieceModel.load(vocabulary_path(PIECE_MODEL_FILE))
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result.

    Each stage is checkpointed as Parquet in a directory named after it, which the next stage reads. If
    `output` is given, the checkpoints are retained and a rerun resumes after the last completed stage.
    Raises `FileExistsError` if `output` was initialized with different input files.
    """
    input_digest = _compute_input_digest(spark, sf_dir)
    output = output or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    output_folder = HadoopFolder(spark, output)
    if not output_folder.holds(INPUTS_FILE):
        output_folder.write(INPUTS_FILE, input_digest)
    if output_folder.read(INPUTS_FILE) != input_digest:
        raise FileExistsError(
            f"{output} was begun with other documents, benchmark or vocabulary"
        )
    for name, stage in STAGES:
        if not output_folder.holds(name):
            with scratch_scope(spark), output_folder.publishing(name) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _compute_input_digest(spark: SparkSession, sf_dir: str) -> bytes:
    """Fingerprint the inputs. Reads the vocabulary so that a missing file fails before any stage runs."""
    digest = sha256(vocabulary_path(PIECE_MODEL_FILE).read_bytes())
    doc_files, benchmark_files = (
        list_files(spark, table_path(sf_dir, name))
        for name in ("documents", "benchmark")
    )
    digest.update(
        str(
            doc_files.union(benchmark_files).agg(F.bit_xor("file_id")).first()[0]
        ).encode()
    )
    return digest.hexdigest().encode()
