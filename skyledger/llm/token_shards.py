"""Write a corpus as shards of token ids, in the order a training run will read them.

Documents are concatenated in id order and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a *slot*, its index in training order. Each range of slots maps to
one partition and one file:

    target/
        shard-00000.bin    raw little-endian token ids with a fixed stride
        sequences/         Parquet: the slot, shard, byte offset and checksum of each sequence
        documents/         Parquet: the position of each document in the unshuffled stream
        manifest.json      the `ShardLayout`, written last; without it the output is incomplete

A trainer reads the files sequentially and can resume from any slot with a single seek.

The corpus is tokenized once and its token ids are shuffled once. Between those steps the ids are
staged in shared storage, bucketed by input row block, so that the join shuffles only the small
positions table and not the ids.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    zeroifnull,
)

from skyledger.llm.batches import map_text_batches, slice_by_bytes
from skyledger.llm.documents import document_key
from skyledger.llm.feistel import FeistelPermutation
from skyledger.llm.files import locate, new_file, require_new_folder
from skyledger.llm.tokenizing import TOKENIZE_BATCH_BYTES, Encoder, valid_utf8_text
from skyledger.llm.words import to_binary_array, lengths_to_offsets, expand_ranges
from skyledger.plans.ordering import SLICE_COLUMN, sort_into_slices
from skyledger.plans.staging import scratch_space
from skyledger.sources.files import BucketSpec, bucket_without_shuffle

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 16_384

_PIECES_SCHEMA = "slot long, position long, ids binary"
_SEQUENCES_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, crc32 long"

# Maximum rows per block. A block is a run of consecutive rows from one input partition.
_BLOCK_ROWS = 1 << 16

_COMPRESSION_LEVEL = 6
_DICTIONARY_BYTES = 1 << 18
_EXAMPLES, _EXAMPLE_BYTES = 2000, 2048


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a folder of shards."""

    key: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int

    @property
    def n_sequences(self) -> int:
        """The total number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation from a sequence's index in the unshuffled stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def write_token_shards(
    documents: DataFrame,
    target: str,
    encoder: Encoder,
    end_id: int,
    key: str,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
) -> DataFrame:
    """Write token shards to the new folder `target` and return its `sequences` table.

    Every row is written, followed by `end_id`, which also pads the one incomplete sequence. Null
    or empty text produces only `end_id`. Null document ids sort first and duplicate ids are ordered
    by text hash, so the output depends only on the rows and `key`. Empty input produces a manifest
    and no shards. `documents` is read once. Only the target has to be on a filesystem that PyArrow
    supports; an unsupported target is rejected before any work starts.
    """
    spark = documents.sparkSession
    folder = require_new_folder(spark, target)
    id_type = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    with scratch_space(spark) as scratch_dir:
        tokenized = _tokenize_documents(
            documents, encoder, end_id, id_type, f"{scratch_dir}/ids"
        )
        positions = _write_positions(tokenized, f"{folder.uri}/documents")
        (n_tokens,) = positions.agg(zeroifnull(F.sum("n_tokens"))).first()
        layout = ShardLayout(
            key, n_tokens, sequence_length, sequences_per_shard, id_type, end_id
        )
        n_shards = max(math.ceil(layout.n_sequences / sequences_per_shard), 1)
        shared_kwargs = {
            "layout": layout,
            "dictionary": _train_compression_dictionary(tokenized),
        }
        (
            _with_positions(tokenized, positions)
            .mapInArrow(
                partial(_split_at_sequence_boundaries, **shared_kwargs), _PIECES_SCHEMA
            )
            .repartitionById(n_shards, expr(f"int(slot div {sequences_per_shard})"))
            .sortWithinPartitions("slot", "position")
            .mapInArrow(
                partial(_write_shards, folder=folder.uri, **shared_kwargs),
                _SEQUENCES_SCHEMA,
            )
            .write.parquet(f"{folder.uri}/sequences")
        )
    folder.create_text("manifest.json", json.dumps(asdict(layout), indent=2))
    return spark.read.schema(_SEQUENCES_SCHEMA).parquet(f"{folder.uri}/sequences")


def read_layout(folder: str) -> ShardLayout:
    """Read the manifest of a fully written shard folder."""
    file_system, path = locate(f"{folder}/manifest.json")
    with file_system.open_input_file(path) as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Does not need a Spark session."""
    layout = read_layout(folder)
    slots = range(first_slot, layout.n_sequences)
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.sequences_per_shard
    ):
        file_system, path = locate(_shard_path(folder, shard))
        with file_system.open_input_file(path) as stream:
            stream.seek(
                max(first_slot - shard * layout.sequences_per_shard, 0) * layout.stride
            )
            for _ in shard_slots:
                yield np.frombuffer(stream.read(layout.stride), layout.id_type)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:05d}.bin"


def _tokenize_documents(
    documents: DataFrame, encoder: Encoder, end_id: int, id_type: str, location: str
) -> DataFrame:
    """Tokenize documents and stage the result at `location`, bucketed by `block`.

    Returns each document's key, `n_tokens`, packed `ids`, `block` and `row` index within the block.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, bounds = encoder.encode(batch["text"], end_id)
        ids = ids.astype(id_type)
        packed_ids = to_binary_array(ids, ids.itemsize * bounds).cast(pa.binary())
        with_counts = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(bounds))
        )
        yield with_counts.append_column("ids", packed_ids)

    texts = documents.select(document_key().alias("key"), valid_utf8_text()).select(
        "key.*", "text"
    )
    schema = "doc_id long, text_hash long, n_tokens long, ids binary"
    tokenized = (
        map_text_batches(texts, tokenize_batch, schema, TOKENIZE_BATCH_BYTES)
        .withColumn("row", monotonically_increasing_id())
        .withColumns(
            {"block": expr(f"row div {_BLOCK_ROWS}"), "row": col("row") % _BLOCK_ROWS}
        )
    )
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(
        int(documents.sparkSession.conf.get(conf_key)) for conf_key in conf_keys
    )
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": _COMPRESSION_LEVEL,
    }
    return bucket_without_shuffle(
        tokenized, BucketSpec("block", n_buckets), location, **options
    )


def _write_positions(tokenized: DataFrame, location: str) -> DataFrame:
    """Write each document's stream `position` and all columns except `ids`, then read them back."""
    token_counts = tokenized.drop("ids")
    sliced = sort_into_slices(token_counts, ["doc_id", "text_hash", "block", "row"])
    # One row per partition regardless of data size, so the global window below stays small.
    slice_starts = sliced.groupBy(SLICE_COLUMN).agg(F.sum("n_tokens").alias("size"))
    slice_starts = slice_starts.select(
        SLICE_COLUMN,
        (F.sum("size").over(Window.orderBy(SLICE_COLUMN)) - col("size")).alias(
            "slice_start"
        ),
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy(SLICE_COLUMN).orderBy("_row")
    )
    positions = (
        sliced.join(broadcast(slice_starts), SLICE_COLUMN)
        .withColumn("position", col("slice_start") + running_total - col("n_tokens"))
        .select(*token_counts.columns, "position")
    )
    positions.write.parquet(location)
    return tokenized.sparkSession.read.schema(positions.schema).parquet(location)


def _with_positions(tokenized: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the `position`, `n_tokens` and `ids` of each document.

    Adding `row` to the join key would shuffle the ids, so positions are collected into one array
    per block. The shuffle hash join avoids sorting the ids, at the cost of each task holding its
    bucket's positions in memory (eight bytes per document).
    """
    ordered_positions = sort_array(collect_list(struct("row", "position")))["position"]
    block_positions = positions.groupBy("block").agg(
        ordered_positions.alias("positions")
    )
    return tokenized.join(block_positions.hint("shuffle_hash"), "block").selectExpr(
        "positions[int(row)] AS position", "n_tokens", "ids"
    )


def _train_compression_dictionary(tokenized: DataFrame) -> bytes:
    """Train a zstd dictionary, since shuffled pieces are too short to compress well individually.

    Training uses at most 4 MB of samples and does not affect the output. Returns an empty
    dictionary if the corpus is too small to train on.
    """
    sample_rows = tokenized.select(substring("ids", 1, _EXAMPLE_BYTES)).head(_EXAMPLES)
    try:
        samples = [bytes(ids) for (ids,) in sample_rows]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, then compress each piece and assign its slot."""
    seq_len = layout.sequence_length
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict).compress
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in slice_by_bytes(full_batch["ids"])
    ):
        first_pos = batch["position"].to_numpy()
        bounds = lengths_to_offsets(batch["n_tokens"].to_numpy())
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), layout.id_type)
        last_pos = first_pos + np.diff(bounds) - 1
        doc_indices, seq_ids = expand_ranges(
            first_pos // seq_len, last_pos // seq_len - first_pos // seq_len + 1
        )
        positions = np.maximum(seq_ids * seq_len, first_pos[doc_indices])
        piece_bounds = np.append(
            bounds[doc_indices] + positions - first_pos[doc_indices], len(ids)
        )
        yield pa.record_batch(
            {
                "slot": layout.permutation.forward(seq_ids),
                "position": positions,
                "ids": pa.array(
                    [
                        compress(ids[start:end].tobytes())
                        for start, end in pairwise(piece_bounds)
                    ]
                ),
            }
        )


def _iter_rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*[batch[name].to_pylist() for name in names], strict=True)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    layout: ShardLayout,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Stream sorted pieces into their shard files and yield one metadata row per sequence."""
    seq_len = layout.sequence_length
    sequences_per_shard = layout.sequences_per_shard
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    padding = np.full(seq_len, layout.end_id, layout.id_type)
    pieces = (
        row for batch in batches for row in _iter_rows(batch, "slot", "position", "ids")
    )
    for shard, shard_pieces in groupby(
        pieces, lambda piece: piece[0] // sequences_per_shard
    ):
        metadata_rows = []
        with new_file(_shard_path(folder, shard)) as stream:
            for slot, slot_pieces in groupby(shard_pieces, lambda piece: piece[0]):
                _, positions, compressed_ids = zip(*slot_pieces, strict=True)
                ids = b"".join(map(decompress, compressed_ids))
                n_tokens = len(ids) // padding.itemsize
                if n_tokens != min(
                    seq_len, layout.n_tokens - positions[0] // seq_len * seq_len
                ):
                    raise RuntimeError(f"the pieces of slot {slot} do not fill it")
                ids += padding[n_tokens:].tobytes()
                stream.write(ids)
                metadata_rows.append(
                    {
                        "slot": slot,
                        "sequence_id": positions[0] // seq_len,
                        "shard": shard,
                        "byte_offset": slot % sequences_per_shard * len(ids),
                        "n_tokens": n_tokens,
                        "crc32": zlib.crc32(ids),
                    }
                )
        yield pa.RecordBatch.from_pylist(metadata_rows)
