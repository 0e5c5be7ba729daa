"""Test that reading shards in slot order and inverting the shuffle reproduces the tokenized corpus exactly."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from skyledger.llm import jobs, token_shards
from skyledger.llm.feistel import FeistelPermutation
from skyledger.llm.files import to_arrow_uri, new_file
from skyledger.llm.token_shards import read_layout, read_sequences, write_token_shards
from skyledger.plans import staging
from tests.llm.corpus import make_documents, random_sentences, with_edge_case_rows
from tests.support.costs import measured
from tests.support.tables import read_rows


def read_unshuffled_tokens(folder):
    layout = read_layout(folder)
    slots = layout.permutation.forward(np.arange(layout.n_sequences))
    tokens = np.array(list(read_sequences(folder)))[slots].ravel().tolist()
    assert set(tokens[layout.n_tokens :]) <= {layout.end_id}
    return tokens[: layout.n_tokens]


def read_shard_bytes(folder):
    return [path.read_bytes() for path in sorted(Path(folder).glob("*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_permutation_matches_reference_feistel_network():
    key_bytes = hashlib.shake_128(b"key").digest(64)

    def mix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def permute(index):
        left, right = divmod(index, 32)
        for offset in range(0, 64, 8):
            round_key = int.from_bytes(key_bytes[offset : offset + 8], "little")
            left, right = right, left ^ mix64((right + round_key) % 2**64) % 32
        return (
            permute(32 * right + left)
            if 32 * right + left >= 300
            else 32 * right + left
        )

    assert FeistelPermutation(300, "key").forward(range(300)).tolist() == [
        *map(permute, range(300))
    ]


def test_hadoop_uris_are_converted_or_fail_fast(spark, encoder):
    assert to_arrow_uri("s3a://bucket/a:b") == "s3://bucket/a:b"
    assert to_arrow_uri("/data/s3a:") == "/data/s3a:"
    with pytest.raises(ValueError, match="cannot write raw files"):
        write_token_shards(
            make_documents(spark, []), "http://example.invalid/x", encoder, 9, "key"
        )


def test_different_keys_give_uncorrelated_permutations():
    indices = np.arange(10_000)
    slots_a, slots_b = (
        FeistelPermutation(10_000, key).forward(indices) for key in ("a", "b")
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )


def test_round_trip_resume_and_partitioning_independence(
    spark, rng, encoder, ids_of, tmp_path
):
    rows = with_edge_case_rows(
        random_sentences(rng, rng.randint(1, 9)) for _ in range(40)
    )
    documents_df = make_documents(spark, rows)
    output_dir = f"{tmp_path}/a b"
    rerun_dir = f"{tmp_path}/again"
    index = write_token_shards(
        documents_df, output_dir, encoder, 9, "key", 128, 100
    ).collect()
    sorted_rows = documents_df.orderBy("doc_id", xxhash64("text")).collect()
    assert read_unshuffled_tokens(output_dir) == [
        token for row in sorted_rows for token in [*ids_of(row.text), 9]
    ]

    shards = read_shard_bytes(output_dir)
    assert len(shards) > 2 and {len(shard) for shard in shards[:-1]} == {100 * 256}
    assert sorted(row.slot for row in index) == list(
        range(read_layout(output_dir).n_sequences)
    )
    for row in index:
        assert zlib.crc32(shards[row.shard][row.byte_offset :][:256]) == row.crc32
    assert np.array_equal(
        list(read_sequences(output_dir, 137)), list(read_sequences(output_dir))[137:]
    )

    write_token_shards(
        make_documents(spark, rows[::-1], 7), rerun_dir, encoder, 9, "key", 128, 100
    )
    assert read_shard_bytes(rerun_dir) == shards
    with pytest.raises(FileExistsError):
        write_token_shards(documents_df, output_dir, encoder, 9, "key")


def test_tolerates_input_split_changes_between_passes(
    spark, encoder, settings, monkeypatch, tmp_path
):
    make_documents(spark, enumerate("abcdef"), 6).write.parquet(f"{tmp_path}/documents")
    write_positions = token_shards._write_positions

    def write_then_reduce_parallelism(*args):
        total = write_positions(*args)
        settings({"spark.sql.files.minPartitionNum": "1"})
        return total

    monkeypatch.setattr(token_shards, "_write_positions", write_then_reduce_parallelism)
    documents_df = spark.read.parquet(f"{tmp_path}/documents")
    assert (
        write_token_shards(documents_df, f"{tmp_path}/shards", encoder, 9, "key")
        .first()
        .n_tokens
        == 12
    )


def test_only_target_requires_arrow_compatible_filesystem(
    spark, encoder, monkeypatch, tmp_path
):
    (tmp_path / "mounted").mkdir()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    mount_uri = "viewfs://shards/mounted"
    hadoop_conf.set(
        "fs.viewfs.mounttable.shards.link./mounted", (tmp_path / "mounted").as_uri()
    )
    monkeypatch.setattr(staging, "shared_folder", lambda _: mount_uri)
    make_documents(spark, enumerate("ab")).write.parquet(f"{mount_uri}/documents")
    documents_df = spark.read.parquet(f"{mount_uri}/documents")
    with pytest.raises(ValueError, match="cannot write raw files"):
        write_token_shards(documents_df, f"{mount_uri}/shards", encoder, 9, "key")
    write_token_shards(documents_df, f"{tmp_path}/shards", encoder, 9, "key")
    assert read_unshuffled_tokens(f"{tmp_path}/shards") == [64, 9, 65, 9]
    assert [path.name for path in (tmp_path / "mounted").iterdir()] == ["documents"]


def test_token_ids_are_shuffled_once(
    spark, rng, encoder, ids_of, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(token_shards, "_BLOCK_ROWS", 8)
    texts = [random_sentences(rng, 200) for _ in range(50)]
    output_dir = f"{tmp_path}/shards"
    make_documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents")
    with measured(spark, tmp_path) as metrics:
        write_token_shards(
            spark.read.parquet(f"{tmp_path}/documents"), output_dir, encoder, 9, "key"
        )
    assert read_unshuffled_tokens(output_dir) == [
        token for text in texts for token in [*ids_of(text), 9]
    ]
    assert (
        0
        < metrics["bytes_shuffled"]
        < 1.1 * sum(map(len, read_shard_bytes(output_dir)))
    )


def test_large_token_ids_use_four_bytes(spark, encoder, ids_of, target):
    write_token_shards(
        make_documents(spark, [(1, "hello")]), target, encoder, 70_000, "key"
    )
    assert read_unshuffled_tokens(target) == [*ids_of("hello"), 70_000]


def test_handles_empty_input(spark, encoder, target):
    assert write_token_shards(
        make_documents(spark, []), target, encoder, 9, "key"
    ).isEmpty()
    assert list(read_sequences(target)) == read_shard_bytes(target) == []


def test_failed_task_leaves_no_partial_file(tmp_path):
    path = tmp_path / "shard.bin"
    with pytest.raises(OSError), new_file(str(path)) as stream:
        stream.write(b"half")
        raise OSError("executor lost")
    assert not path.exists()
    for _ in range(2):
        with new_file(str(path)) as stream:
            stream.write(b"whole")
    assert path.read_bytes() == b"whole"


def test_job_writes_entire_corpus(spark, sample_dir, ids_of, target):
    jobs.write_training_order(spark, sample_dir, target)
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    assert read_unshuffled_tokens(target) == [
        token for row in rows for token in [*ids_of(row["text"]), 50_256]
    ]
