"""Write a corpus as pre-shuffled binary token shards that a trainer reads sequentially.

Documents are tokenized and concatenated, and the stream is split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence its slot in the training order, so no sort or lookup table
is needed. Each range of slots maps to one partition and one file. All sequences have the same byte
size, so a reader can resume at any slot with a single seek.

    layout.json         settings and totals; written last as the completion marker
    shard-NNNNNN.bin    little-endian token ids, without a header
    index/              Parquet: each slot's location, sequence number and checksum
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import zero_if_null
from tenderline.llm.arrays import Ragged, concat_ranges, utf8_bytes
from tenderline.llm.byte_pairs import BytePairTokenizer
from tenderline.llm.feistel import FeistelPermutation
from tenderline.llm.frames import select_id_and_text
from tenderline.llm.offsets import releasing_shuffles, with_offsets
from tenderline.llm.tasks import Columns, map_partitions, map_slices
from tenderline.llm.word_cache import TOKENIZER_SLICE_BYTES
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.schemas import to_ddl
from tenderline.sources.scratch import scratch_scope
from tenderline.sources.sinks import AppendTable

LAYOUT_FILE = "layout.json"
INDEX_COLUMNS = {
    "slot": "bigint",
    "sequence": "bigint",
    "shard": "int",
    "byte_offset": "bigint",
    "n_tokens": "int",
    "crc32": "bigint",
}


@dataclass(frozen=True)
class Layout:
    """Metadata needed to locate a slot in a folder of shards.

    Every document ends with the `end_of_text` id, which also pads the last sequence of the stream.
    """

    tokenizer: str
    dtype: str
    end_of_text: int
    sequence_length: int
    sequences_per_shard: int
    key: str
    n_tokens: int
    corpus_hash: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's number in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in `shard`."""
        start = shard * self.sequences_per_shard
        return range(start, min(start + self.sequences_per_shard, self.n_sequences))


def write_training_order(
    docs: DataFrame,
    path: str,
    tokenizer: BytePairTokenizer,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    passes: int = 2,
) -> Layout:
    """Write `docs` as token shards to the folder `path`, in a shuffled order determined by `key`.

    The output depends only on the ids, the texts and these settings, not on how `docs` is partitioned.
    Every row is written, including duplicates. Null or empty text produces only the end-of-text token,
    and long text spans as many sequences as needed. Other columns are ignored, and empty input produces
    no shards. Rerunning after a failure resumes the write; a folder started with different documents
    or settings raises `FileExistsError`.

    Args:
        passes: The number of passes in which to write the shards. Each pass shuffles only its own
            share of the tokens, and completed passes are skipped on retry.
    """
    spark = docs.sparkSession
    end_of_text = tokenizer.end_of_text
    folder = HadoopFolder(spark, path)
    index = _index_table(spark, path)
    dtype = "<u2" if end_of_text < 2**16 else "<u4"
    with scratch_scope(spark):
        tokens_df = _tokenize_documents(docs, tokenizer, dtype)
        stream_df = with_offsets(
            tokens_df, F.col("n_tokens"), ["row_hash", "doc_id"], F.lit(0), groups=1
        )
        totals = stream_df.agg(
            zero_if_null(F.sum("n_tokens")), zero_if_null(F.bit_xor("row_hash"))
        ).first()
        settings = (
            tokenizer.version,
            dtype,
            end_of_text,
            sequence_length,
            sequences_per_shard,
            key,
        )
        layout = Layout(*settings, *totals)
        layout_json = json.dumps(asdict(layout), indent=2).encode()
        run_prefix = f"{zlib.crc32(layout_json):08x}-{passes}-"
        if not all(batch.startswith(run_prefix) for batch in index.batches()):
            raise FileExistsError(
                f"{path} holds the shards of other documents or settings"
            )
        for pass_index in range(passes):
            shards = range(
                layout.n_shards * pass_index // passes,
                layout.n_shards * (pass_index + 1) // passes,
            )
            with releasing_shuffles(spark):
                index.append(
                    f"{run_prefix}{pass_index}",
                    _write_shards(stream_df, layout, shards, folder.uri),
                )
    if not folder.holds(LAYOUT_FILE):
        folder.write(LAYOUT_FILE, layout_json)
    return layout


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `slot` with its `sequence` number, location, unpadded `n_tokens` and `crc32`."""
    return _index_table(spark, path).read()


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from `first_slot`. Trainers can call this without a Spark session."""
    fs, root = FileSystem.from_uri(path)
    with fs.open_input_stream(f"{root}/{LAYOUT_FILE}") as stream:
        layout = Layout(**json.loads(stream.read()))
    for shard in range(first_slot // layout.sequences_per_shard, layout.n_shards):
        slots = layout.slots(shard)
        with fs.open_input_file(f"{root}/{_shard_file_name(shard)}") as file:
            for position in range(max(0, first_slot - slots.start), len(slots)):
                yield np.frombuffer(
                    file.read_at(layout.stride, position * layout.stride), layout.dtype
                )


def _index_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, f"{path}/index", INDEX_COLUMNS)


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _tokenize_documents(
    docs: DataFrame, tokenizer: BytePairTokenizer, dtype: str
) -> DataFrame:
    end_of_text = tokenizer.end_of_text

    def tokenize(batch: pa.RecordBatch) -> Columns:
        tokens = tokenizer.encode(batch["text"])
        token_ids = np.insert(
            tokens.values.astype(dtype), tokens.bounds[1:], end_of_text
        )
        tokens_with_eot = Ragged.of_sizes(token_ids, tokens.sizes + 1)
        return (
            batch["doc_id"],
            batch["row_hash"],
            tokens_with_eot.sizes,
            tokens_with_eot.to_binary(),
        )

    input_df = select_id_and_text(docs).withColumn(
        "row_hash", F.xxhash64("doc_id", "text")
    )
    schema = "doc_id bigint, row_hash bigint, n_tokens bigint, tokens binary"
    return map_slices(input_df, tokenize, schema, TOKENIZER_SLICE_BYTES)


def _split_into_fragments(
    stream_df: DataFrame, layout: Layout, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries and return the fragments that belong to `shards`."""
    length = layout.sequence_length

    def split_documents(batch: pa.RecordBatch) -> Columns:
        starts = batch["offset"].to_numpy()
        ends = starts + batch["n_tokens"].to_numpy()
        counts = (ends - 1) // length - starts // length + 1
        sequence_ids = concat_ranges(starts // length, counts)
        offsets = np.maximum(np.repeat(starts, counts) - sequence_ids * length, 0)
        sizes = (
            np.minimum(np.repeat(ends, counts) - sequence_ids * length, length)
            - offsets
        )
        tokens = Ragged.of_sizes(
            utf8_bytes(batch["tokens"]).values.view(layout.dtype), sizes
        ).to_binary()
        shard, row = np.divmod(
            layout.order.forward(sequence_ids), layout.sequences_per_shard
        )
        selected = np.flatnonzero((shard >= shards.start) & (shard < shards.stop))
        return (
            shard[selected],
            (row * length + offsets)[selected],
            tokens.take(selected),
        )

    input_df = stream_df.select("offset", "n_tokens", "tokens")
    return map_slices(
        input_df, split_documents, "shard int, place bigint, tokens binary"
    )


def _write_shards(
    stream_df: DataFrame, layout: Layout, shards: range, uri: str
) -> DataFrame:
    """Return the index rows for `shards`. Evaluating the result writes the shard files, one per task."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        buffers: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, offset, fragment in zip(*batch.to_pydict().values()):
                if shard not in buffers:
                    size = len(layout.slots(shard)) * layout.sequence_length
                    buffers[shard] = np.full(size, layout.end_of_text, layout.dtype)
                tokens = np.frombuffer(fragment, layout.dtype)
                buffers[shard][offset : offset + len(tokens)] = tokens
        for shard, buffer in buffers.items():
            _publish(uri, _shard_file_name(shard), buffer)
            yield _build_index_rows(
                layout, shard, buffer.reshape(-1, layout.sequence_length)
            )

    fragments_df = _split_into_fragments(
        stream_df.where(F.lit(bool(shards))), layout, shards
    )
    partitioned_df = fragments_df.repartitionById(
        max(1, len(shards)), F.col("shard") - shards.start
    )
    return map_partitions(partitioned_df, write_partition, to_ddl(INDEX_COLUMNS))


def _publish(uri: str, name: str, content: np.ndarray) -> None:
    """Write to a temporary file and rename it, so a failed task cannot leave a partial shard.

    Task retries are idempotent because they write the same bytes.
    """
    fs, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/_draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(pa.py_buffer(content))
    fs.move(temp_path, f"{root}/{name}")


def _build_index_rows(layout: Layout, shard: int, sequences: np.ndarray) -> Columns:
    slots = np.array(layout.slots(shard))
    sequence_ids = layout.order.backward(slots)
    token_counts = np.minimum(
        layout.n_tokens - sequence_ids * layout.sequence_length, layout.sequence_length
    )
    offsets = np.arange(len(slots)) * layout.stride
    return (
        slots,
        sequence_ids,
        [shard] * len(slots),
        offsets,
        token_counts,
        [zlib.crc32(row) for row in sequences],
    )
