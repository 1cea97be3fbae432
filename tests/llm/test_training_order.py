import struct
import zlib
from collections import Counter
from hashlib import sha512
from random import Random

import numpy as np
import pytest

from tenderline.llm.feistel import FeistelPermutation
from tenderline.llm.training_order import (
    read_index,
    read_sequences,
    write_training_order,
)
from tenderline.sources.sinks import AppendTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    spark_hash,
    splitmix64,
    with_conflicting_columns,
)
from tests.support import collect_records

TEXTS = [
    *EDGE_CASE_TEXTS,
    "twice",
    "twice",
    *(generate_text(Random(n_words), n_words) for n_words in (*range(40), 3000)),
]
IDS = [None, *range(9), 77, 77, *range(100, 141)]


@pytest.fixture(scope="module")
def write(spark, tokenizers):
    def write_dataset(output_dir, key="seed", partitions=1):
        docs = with_conflicting_columns(
            documents(spark, TEXTS, doc_id=IDS)
        ).repartition(partitions)
        size_options = {"sequence_length": 32, "sequences_per_shard": 50}
        return write_training_order(
            docs, str(output_dir), tokenizers[0], key, **size_options
        )

    return write_dataset


@pytest.fixture(scope="module")
def written(write, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("with space")
    return output_dir, write(output_dir)


def read_shard_bytes(output_dir):
    return [path.read_bytes() for path in sorted(output_dir.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def test_different_keys_produce_uncorrelated_permutations_of_large_ranges():
    values = np.arange(5000)
    slots_a, slots_b = (FeistelPermutation(10**13, key).forward(values) for key in "ab")
    assert np.abs(np.corrcoef([values, slots_a, slots_b]) - np.eye(3)).max() < 0.05
    assert 0.99e13 < slots_a.max() < 1e13


def test_shards_decode_to_input_documents(written, tokenizers):
    output_dir, layout = written
    sequences_by_slot = np.array(list(read_sequences(str(output_dir))))
    tokens = sequences_by_slot[
        layout.order.forward(np.arange(layout.n_sequences))
    ].ravel()
    assert set(tokens[layout.n_tokens - 1 :]) == {layout.end_of_text}
    eot_positions = np.flatnonzero(tokens[: layout.n_tokens] == layout.end_of_text)
    encoded_docs = [
        doc_tokens[:-1].tolist()
        for doc_tokens in np.split(tokens, eot_positions + 1)[:-1]
    ]
    texts = tokenizers[0].encoding().decode_batch(encoded_docs)
    assert Counter(texts) == Counter(text or "" for text in TEXTS)


def reference_slot(sequence_index: int, size: int, key: str) -> int:
    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    left, right = divmod(sequence_index, modulus)
    for round_key in struct.unpack("<8Q", sha512(key.encode()).digest()):
        left, right = right, left ^ splitmix64(right ^ round_key) % modulus
    slot = right * modulus + left
    return slot if slot < size else reference_slot(slot, size, key)


def test_shard_packing_and_permutation_match_python_reference(written, tokenizers):
    encode = tokenizers[0].encoding().encode_ordinary
    eot_id = tokenizers[0].end_of_text

    def sort_key(row: tuple) -> tuple[int, int]:
        return spark_hash(spark_hash(*row), row[0]) % 2**16, spark_hash(*row)

    sorted_docs = sorted(zip(IDS, TEXTS), key=sort_key)
    tokens = [
        token for _, text in sorted_docs for token in (*encode(text or ""), eot_id)
    ]
    tokens += [eot_id] * (-len(tokens) % 32)
    sequences = [
        struct.pack("<32H", *tokens[start : start + 32])
        for start in range(0, len(tokens), 32)
    ]
    sequences_by_slot = {
        reference_slot(i, len(sequences), "seed"): packed
        for i, packed in enumerate(sequences)
    }
    assert b"".join(read_shard_bytes(written[0])) == b"".join(
        sequences_by_slot[slot] for slot in range(len(sequences))
    )


def test_index_locates_every_slot_at_fixed_stride(spark, written):
    output_dir, layout = written
    shards = read_shard_bytes(output_dir)
    index = collect_records(read_index(spark, str(output_dir)).orderBy("slot"))
    assert {len(shard) for shard in shards[:-1]} == {50 * 64}
    for column in ("slot", "sequence"):
        assert sorted(row[column] for row in index) == list(range(layout.n_sequences))
    assert sum(row["n_tokens"] for row in index) == layout.n_tokens
    for row in index:
        assert (
            zlib.crc32(shards[row["shard"]][row["byte_offset"] :][: layout.stride])
            == row["crc32"]
        )


@pytest.mark.parametrize("slot", [1, 49, 50, 133, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    all_sequences, resumed_sequences = (
        list(map(bytes, read_sequences(str(written[0]), start))) for start in (0, slot)
    )
    assert resumed_sequences == all_sequences[slot:]


def test_failed_run_resumes_with_identical_output_regardless_of_partitioning(
    write, written, tmp_path, monkeypatch
):
    def fail_after_first_append(table, *args, original_append=AppendTable.append):
        return 1 / 0 if table.batches() else original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AppendTable, "append", fail_after_first_append)
        write(tmp_path, partitions=3)
    with pytest.raises(FileNotFoundError):
        next(read_sequences(str(tmp_path)))
    with pytest.raises(FileExistsError):
        write(tmp_path, key="another")
    original_mtime = (tmp_path / "shard-000000.bin").stat().st_mtime_ns
    assert write(tmp_path, partitions=7) == written[1]
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    assert (tmp_path / "shard-000000.bin").stat().st_mtime_ns == original_mtime


def test_empty_table(spark, tmp_path, tokenizers):
    assert (
        write_training_order(
            documents(spark, []), str(tmp_path), tokenizers[0], "key"
        ).n_shards
        == 0
    )
    assert (
        list(read_sequences(str(tmp_path)))
        == read_index(spark, str(tmp_path)).collect()
        == []
    )
