"""Pack documents into fixed-length training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence with one long document costs more than
one with many short documents. Pieces are therefore placed longest first, each in the lowest-cost
sequence with enough space (Graham's LPT scheduling rule with a capacity constraint). A piece that
does not fit in any sequence starts a new one if the padding limit allows, and is split otherwise.
This keeps padding low even for many copies of a document just over half a sequence long.

The algorithm is sequential, so it runs on *groups* of bounded size. Pieces are sorted by length and
assigned round-robin, which gives every group the same length distribution regardless of the sources
or data skew.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
)

from skyledger.llm.batches import map_text_batches
from skyledger.llm.documents import unique_column_name, with_struct_fields
from skyledger.llm.tokenizing import TOKENIZE_BATCH_BYTES, Encoder, valid_utf8_text
from skyledger.llm.words import to_binary_array, expand_ranges
from skyledger.plans.joins import skew_safe_join
from skyledger.plans.ordering import with_row_number
from skyledger.plans.staging import discard, stage, stage_and_count

SEQUENCE_CAPACITY = 2048
MAX_PADDING = 0.01
PIECES_PER_GROUP = 16_384

_PLACED_IDS_EXPR = "substring(ids, int(4 * skip + 1), int(4 * length))"


@dataclass(frozen=True)
class AttentionCost:
    """Training cost model for a piece, in tokens. The defaults assume a hidden size of 2,048,
    where attention takes as long as the other layers at 6 * 2,048 tokens.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, length: int | Column) -> float | Column:
        return (self.linear + self.quadratic * length) * length


class Placement(NamedTuple):
    """The target position of `length` tokens of a piece, starting after its first `skip` tokens.
    The target sequence is identified by its first piece.
    """

    piece: int
    skip: int
    length: int
    first_piece: int
    offset: int


def split_into_pieces(
    documents: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `capacity` tokens.

    Each output row has `doc_id`, the piece's `start` and `length`, the document's token count in
    `doc_tokens`, and the piece's token `ids` as little-endian 32-bit integers. Null or empty text
    produces one piece containing only `end_id`. Rows with a null or duplicate `doc_id` are
    processed like any other. Only the `doc_id` and `text` columns are read.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, doc_offsets = encoder.encode(batch["text"], end_id)
        doc_tokens = np.diff(doc_offsets)
        doc_index, piece_index = expand_ranges(
            np.zeros_like(doc_tokens), -(-doc_tokens // capacity)
        )
        piece_offsets = np.append(
            doc_offsets[doc_index] + piece_index * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "start": piece_index * capacity,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[doc_index],
                "ids": to_binary_array(ids, 4 * piece_offsets).cast(pa.binary()),
            }
        )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text()
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_text_batches(texts, split_batch, schema, TOKENIZE_BATCH_BYTES)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    cost: AttentionCost | None = None,
    max_padding: float = MAX_PADDING,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack pieces into sequences and return a staged table with `sequence_id`, `offset` and `cost`.

    Input rows need a `doc_id`, a `start` and a `length` between 1 and `capacity`. Padding in each
    group is either at most the fraction `max_padding` or less than one sequence. A piece split to
    meet this limit produces one row per part, with the part's own `start` and `length`, and its
    token offset within the piece in `skip`. Setting `max_padding` to 1 disables splitting.

    Length ties are broken by `doc_id` and `start`, and cost ties by the earliest sequence, so the
    result does not depend on partitioning. Pieces are contiguous within a sequence. Sequence ids
    are unique but not consecutive.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding must be from 0 to 1")
    cost = cost or AttentionCost()
    key_col = unique_column_name(pieces, "piece")
    placement_col = unique_column_name(pieces, "place")
    pieces, num_pieces = stage_and_count(
        pieces.withColumn(key_col, monotonically_increasing_id())
    )
    sizes = pieces.select(col(key_col).alias("piece"), "doc_id", "start", "length")
    ranked = with_row_number(
        sizes, [], [desc("length"), "doc_id", "start", "piece"], "rank"
    )
    fields = ["skip", "length", "sequence_id", "offset"]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        placements = place_descending(
            group["length"].to_pylist(), capacity, cost, max_padding
        )
        piece, skip, length, first_piece, offset = np.array(placements, np.int64).T
        sequence_id = group["rank"].to_numpy()[first_piece] - 1
        columns = [group["piece"].take(piece), skip, length, sequence_id, offset]
        return pa.table(columns, ["piece", *fields])

    groups = max(math.ceil(num_pieces / pieces_per_group), 1)
    placements_df = (
        ranked.selectExpr("piece", "length", "rank", f"rank % {groups} AS group")
        .groupBy("group")
        .applyInArrow(
            pack_group, ", ".join(f"{name} long" for name in ["piece", *fields])
        )
        .select(col("piece").alias(key_col), struct(*fields).alias(placement_col))
    )
    placed = stage(
        with_struct_fields(pieces.join(placements_df, key_col), col(placement_col))
        .withColumns({"start": col("start") + col("skip"), "cost": cost(col("length"))})
        .drop(key_col, placement_col)
    )
    discard(pieces)
    return placed


def packing_plan(
    documents: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum instead of token ids, which are never stored.

    Only documents with a piece split during packing are re-tokenized, to checksum the parts.
    """
    source_expr = "struct(doc_id, length, xxhash64(ids) AS ids_hash) AS source"
    pieces = split_into_pieces(documents, encoder, end_id, capacity).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        source_expr,
    )
    placed = pack_pieces(pieces, capacity, max_padding=max_padding)
    unsplit = placed.where("length = source.length")
    parts = placed.where("length < source.length")

    # Stage so Spark knows the size and can broadcast it when small, avoiding a shuffle of the texts.
    split_ids = stage(parts.selectExpr("doc_id AS split_id").distinct())
    texts = documents.select("doc_id", "text").join(
        split_ids, expr("doc_id <=> split_id"), "semi"
    )
    sources = (
        split_into_pieces(texts, encoder, end_id, capacity)
        .selectExpr(source_expr, "ids")
        .distinct()
    )
    parts = skew_safe_join(parts, sources, "source").withColumn(
        "ids_crc32", crc32(expr(_PLACED_IDS_EXPR))
    )
    return unsplit.unionByName(parts.drop("ids")).drop("source", "skip")


def assemble_sequences(
    placed: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return one row per sequence with its `ids` padded to `capacity`, its total `cost`, and the
    ordered `doc_ids` and `lengths` of its pieces, from which attention masks can be derived.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.full(capacity, pad_id, "<u4").tobytes())
    trimmed = placed.withColumn("ids", expr(_PLACED_IDS_EXPR))
    return trimmed.groupBy("sequence_id").agg(
        substring(concat(ids, padding), 1, 4 * capacity).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
        F.sum("cost").alias("cost"),
    )


def place_descending(
    lengths: Sequence[int], capacity: int, cost: AttentionCost, max_padding: float
) -> list[Placement]:
    """Place pieces longest first, starting with the fewest sequences that could hold all tokens.

    If a piece does not fit in any sequence, a new one is added as long as padding stays within
    `max_padding`. Otherwise the piece is split: the first part fills the sequence with the most
    free space, and the remainder is requeued as a shorter piece.
    """
    total_tokens = sum(lengths)
    num_sequences = math.ceil(total_tokens / capacity)
    pending = sorted((-length, piece, 0) for piece, length in enumerate(lengths))
    available = [(0.0, sequence, 0) for sequence in range(num_sequences)]
    too_full: list[tuple[int, int, float]] = []
    first_piece_by_sequence: dict[int, int] = {}
    placements = []
    while pending:
        _, piece, skip = heapq.heappop(pending)
        length = lengths[piece] - skip
        while too_full and too_full[0][0] + length <= capacity:
            used, sequence, load = heapq.heappop(too_full)
            heapq.heappush(available, (load, sequence, used))
        while available and available[0][2] + length > capacity:
            load, sequence, used = heapq.heappop(available)
            heapq.heappush(too_full, (used, sequence, load))

        if available:
            load, sequence, used = heapq.heappop(available)
        elif total_tokens >= (1 - max_padding) * (num_sequences + 1) * capacity:
            load, sequence, used = 0.0, num_sequences, 0
            num_sequences += 1
        else:
            used, sequence, load = heapq.heappop(too_full)
            length, remainder = capacity - used, length - (capacity - used)
            heapq.heappush(pending, (-remainder, piece, skip + length))
        heapq.heappush(available, (load + cost(length), sequence, used + length))
        first_piece = first_piece_by_sequence.setdefault(sequence, piece)
        placements.append(Placement(piece, skip, length, first_piece, used))
    return placements
