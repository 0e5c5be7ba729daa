"""Align the tokens that two tokenizers, A and B, produce for the same text.

Alignment is needed for cross-tokenizer distillation and for transferring labels or embeddings
between vocabularies. Both token sequences decode to a leading space followed by the text, so each
can be represented as a token-by-byte incidence matrix.

* The product `A @ B.T` gives the *links*: overlapping token pairs and their overlap in bytes.
* A *group* ends at each token boundary shared by both tokenizers. Given the group-by-token
  incidence matrices, `G_a.T @ G_b` gives the *group links*: token pairs in the same group.

The texts in a batch are concatenated, which makes all matrices block-diagonal.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    length,
    monotonically_increasing_id,
    struct,
    try_validate_utf8,
    zeroifnull,
)

from skyledger.llm.batches import split_batches, slice_by_bytes, struct_array
from skyledger.llm.documents import unique_column_name, with_struct_fields
from skyledger.llm.sparse import CsrMatrix
from skyledger.llm.tokenizing import (
    TOKENIZE_BATCH_BYTES,
    Encoder,
    PieceEncoder,
    with_leading_space,
)
from skyledger.llm.words import to_binary_array, lengths_to_offsets, concat_text_bytes
from skyledger.plans.staging import stage

AnyEncoder = Encoder | PieceEncoder

# Output fields supported by `align_tokens`; each name is a method of `Alignment`.
ALIGNMENT_FIELDS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "n_group_links": "long",
    "a_tokens": "array<struct<id: int, end: int>>",
    "b_tokens": "array<struct<id: int, end: int>>",
    "links": "array<struct<a: int, b: int, shared_bytes: int>>",
    "id_pairs": "array<struct<a_id: int, b_id: int, links: int>>",
    "groups": "string",
}
MAX_BROADCAST_PAIRS = 1 << 20
LINKS_PER_BLOCK = 1 << 20

# At this size, matrices with one column per byte fit in the CPU cache.
_MATRIX_BYTES = 1 << 17

# Separators that can precede a token ID in the serialized `groups` string.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    documents: DataFrame,
    a: AnyEncoder,
    b: AnyEncoder,
    fields: Sequence[str] = tuple(ALIGNMENT_FIELDS),
) -> DataFrame:
    """Replace the `text` column with the selected `ALIGNMENT_FIELDS`, without a shuffle.

    Token indices are zero-based within each text, and byte offsets include the leading space. A
    text has no tokens, and so yields zeros and empty values, if it is null, empty or invalid UTF-8,
    or if it does not round-trip through both tokenizers. Long texts are not truncated, and
    duplicate rows are aligned independently.
    """

    def compute_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, alignment in _iter_alignments(batches, a, b):
            field_values = {name: getattr(alignment, name)() for name in fields}
            yield pa.record_batch({"row": rows, "found": struct_array(**field_values)})

    schema = ", ".join(f"{name}: {ALIGNMENT_FIELDS[name]}" for name in fields)
    return _map_documents(documents, compute_fields, schema)


def group_links(
    documents: DataFrame,
    a: AnyEncoder,
    b: AnyEncoder,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Return one row per pair of tokens `a` and `b` in the same group, dropping `text`.

    A long span with no shared token boundary forms one group with a very large number of links, so
    the product is computed in row blocks. Texts without tokens (see `align_tokens`) yield no rows.
    """

    def explode_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, alignment in _iter_alignments(batches, a, b):
            for text_indices, links in alignment.group_links(links_per_block):
                yield pa.record_batch({"row": rows.take(text_indices), "found": links})

    return _map_documents(
        documents, explode_links, "a: int, b: int, a_id: int, b_id: int"
    )


def count_id_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the rows that contain each linked (`a_id`, `b_id`) pair, as `n_documents`.

    `is_best` flags the most frequent pairs for each `a_id`, including ties. These pairs map one
    vocabulary to the other.
    """
    pairs_df = aligned_df.select(inline("id_pairs"))
    counts_df = pairs_df.groupBy("a_id", "b_id").agg(count("*").alias("n_documents"))
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", col("n_documents") == max_count)


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Score each text's links by their corpus frequency, using its `id_pairs`.

    Adds `count_sum`, the sum of `n_documents` over its links, and `n_best`, the number of links
    whose pair is flagged `is_best`; both are 0 if there are no links. To avoid skew, the most
    frequent pairs (up to `max_broadcast_pairs`) use a broadcast join. Only the remaining pairs are
    shuffled, and none of them is a hot key.
    """
    row_id_col = unique_column_name(aligned_df, "row")
    scores_col = unique_column_name(aligned_df, "scores")
    aligned_df = stage(aligned_df.withColumn(row_id_col, monotonically_increasing_id()))
    pair_key_expr = "shiftleft(bigint(a_id), 32) + b_id AS pair"
    counts_df = stage(
        count_id_pairs(aligned_df).selectExpr(pair_key_expr, "n_documents", "is_best")
    )
    is_frequent = col("n_documents") >= _find_broadcast_threshold(
        counts_df, max_broadcast_pairs
    )

    metrics = {"n_best": "links * int(is_best)", "count_sum": "links * n_documents"}
    sum_exprs = [F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()]
    # Pre-aggregate each text's frequent pairs under a unique negative key that matches no real pair.
    totals_df = (
        aligned_df.select(col(row_id_col).alias("row"), inline("id_pairs"))
        .selectExpr("row", pair_key_expr, "links")
        .join(broadcast(counts_df.where(is_frequent)), "pair", "left")
        .groupBy("row", F.expr("if(n_documents IS NULL, pair, -1 - row) AS pair"))
        .agg(*sum_exprs, F.sum("links").alias("links"))
        .join(counts_df.where(~is_frequent), "pair", "left")
        .groupBy("row")
        .agg(
            *[
                F.expr(f"sum(coalesce({name}, {expr})) {name}")
                for name, expr in metrics.items()
            ]
        )
        .select(col("row").alias(row_id_col), struct(*metrics).alias(scores_col))
    )
    return (
        aligned_df.join(totals_df, row_id_col, "left")
        .withColumns({name: zeroifnull(col(scores_col)[name]) for name in metrics})
        .drop(row_id_col, scores_col)
    )


def _find_broadcast_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count reached by at most `max_pairs` pairs.

    Only a histogram of up to 63 rows is collected to the driver.
    """
    histogram = counts_df.groupBy(length(F.bin("n_documents"))).count().collect()
    histogram.sort(reverse=True)
    cumulative_counts = accumulate(n_pairs for _, n_pairs in histogram)
    return next(
        (
            1 << bits
            for (bits, _), n_pairs in zip(histogram, cumulative_counts)
            if n_pairs > max_pairs
        ),
        1,
    )


@dataclass(frozen=True)
class Tokens:
    """Concatenated tokens of multiple texts; text `i` spans `bounds[i]:bounds[i + 1]`."""

    ids: np.ndarray
    bounds: np.ndarray
    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, bounds: np.ndarray, token_bytes: pa.Array) -> "Tokens":
        """Build an instance from `ids[bounds[0]:bounds[-1]]` and their decoded bytes."""
        ids = ids[bounds[0] : bounds[-1]].astype(np.int64)
        return cls(ids, bounds - bounds[0], *concat_text_bytes(token_bytes.take(ids)))

    def spell(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that match their decoded tokens."""
        decoded = to_binary_array(self.data, self.offsets[self.bounds])
        return pc.equal(decoded, texts.cast(pa.large_binary())).to_numpy(
            zero_copy_only=False
        )

    def only(self, mask: np.ndarray, token_bytes: pa.Array) -> "Tokens":
        """Keep tokens only for the texts selected by `mask`; the other texts become empty."""
        counts = np.diff(self.bounds)
        return Tokens.of(
            self.ids[np.repeat(mask, counts)],
            lengths_to_offsets(counts * mask),
            token_bytes,
        )

    def listed(self) -> pa.ListArray:
        text_starts = np.repeat(self.offsets[self.bounds[:-1]], np.diff(self.bounds))
        return _to_list_array(
            self.bounds, id=self.ids, end=self.offsets[1:] - text_starts
        )


class Alignment:
    """Alignment of two tokenizations of the same texts. Field methods return one value per text."""

    def __init__(self, a: Tokens, b: Tokens, id_strings: pa.Array):
        self.a, self.b, self._numerals = a, b, id_strings
        self.overlaps = (
            CsrMatrix.incidence(a.offsets) @ CsrMatrix.incidence(b.offsets).transposed()
        )
        boundary_counts = np.zeros(len(a.data) + 1, np.int8)
        boundary_counts[a.offsets] += 1
        boundary_counts[b.offsets] += 1
        self.a_members = CsrMatrix.incidence(
            np.flatnonzero(boundary_counts[a.offsets] == 2)
        )
        self.b_members = CsrMatrix.incidence(
            np.flatnonzero(boundary_counts[b.offsets] == 2)
        )

    def n_a(self) -> np.ndarray:
        return np.diff(self.a.bounds)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b.bounds)

    def n_groups(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.a_members.bounds, self.a.bounds))

    def n_links(self) -> np.ndarray:
        return np.diff(self.overlaps.bounds[self.a.bounds])

    def n_group_links(self) -> np.ndarray:
        """Count group links, aggregating tokens per text first to keep the product linear in size."""
        text_groups = CsrMatrix.incidence(self.a.bounds) @ self.a_members.transposed()
        return (text_groups @ self.b_members).row_sums()

    def a_tokens(self) -> pa.ListArray:
        return self.a.listed()

    def b_tokens(self) -> pa.ListArray:
        return self.b.listed()

    def links(self) -> pa.ListArray:
        text_indices = self._text_of_links()
        return _to_list_array(
            self.overlaps.bounds[self.a.bounds],
            a=self.overlaps.rows() - self.a.bounds[text_indices],
            b=self.overlaps.columns - self.b.bounds[text_indices],
            shared_bytes=self.overlaps.values,
        )

    def id_pairs(self) -> pa.ListArray:
        """Return the distinct linked ID pairs in ascending order, with their link counts."""
        id_bits = (len(self._numerals) // len(_SEPARATORS)).bit_length()
        a_ids = self.a.ids[self.overlaps.rows()]
        b_ids = self.b.ids[self.overlaps.columns]
        keys = (self._text_of_links() << id_bits | a_ids) << id_bits | b_ids
        keys, counts = np.unique(keys, return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(self.a.bounds)) << 2 * id_bits)
        mask = (1 << id_bits) - 1
        return _to_list_array(
            bounds, a_id=keys >> id_bits & mask, b_id=keys & mask, links=counts
        )

    def groups(self) -> pa.StringArray:
        """Serialize each group's token IDs in the format `a1,a2|b1;a3|b2,b3`."""
        a_group_bounds = self.a_members.bounds
        b_group_bounds = self.b_members.bounds
        a_indices, b_indices = (
            len(_SEPARATORS) * tokens.ids for tokens in (self.a, self.b)
        )
        b_indices[b_group_bounds[:-1]] |= _SEPARATORS.index("|")
        a_indices[a_group_bounds[:-1]] |= _SEPARATORS.index(";")
        a_indices[self.a.bounds[:-1][self.n_a() > 0]] |= _SEPARATORS.index("")

        merged = np.empty(len(a_indices) + len(b_indices), np.int64)
        merged[
            self.a_members.columns
            + np.repeat(b_group_bounds[:-1], np.diff(a_group_bounds))
        ] = a_indices
        merged[
            self.b_members.columns
            + np.repeat(a_group_bounds[1:], np.diff(b_group_bounds))
        ] = b_indices
        data, offsets = concat_text_bytes(self._numerals.take(merged))
        return to_binary_array(data, offsets[self.a.bounds + self.b.bounds]).cast(
            pa.string()
        )

    def group_links(
        self, links_per_block: int
    ) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
        """Yield all group links in blocks, along with the text index of each link."""
        a_groups = self.a_members.transposed()
        for first_row, block in a_groups.product_blocks(
            self.b_members, links_per_block
        ):
            a, b = first_row + block.rows(), block.columns
            text_indices = np.searchsorted(self.a.bounds, a, "right") - 1
            positions = {
                "a": a - self.a.bounds[text_indices],
                "b": b - self.b.bounds[text_indices],
            }
            yield text_indices, _to_struct_array(
                **positions, a_id=self.a.ids[a], b_id=self.b.ids[b]
            )

    def _text_of_links(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.a.bounds) - 1), self.n_links())


def _iter_alignments(
    batches: Iterator[pa.RecordBatch], a: AnyEncoder, b: AnyEncoder
) -> Iterator[tuple[pa.StructArray, Alignment]]:
    """Tokenize in large batches to take advantage of repeated chunks, then align in small slices."""
    vocabularies = [a.token_bytes(), b.token_bytes()]
    id_strings = _numerals(max(map(len, vocabularies)))
    for batch in split_batches(batches, TOKENIZE_BATCH_BYTES):
        prefixed_texts = with_leading_space(batch["text"])
        encoded = [
            encoder.tokenize(batch["text"] if encoder.adds_space else prefixed_texts)
            for encoder in (a, b)
        ]
        for row_slice in slice_by_bytes(prefixed_texts, _MATRIX_BYTES):
            tokenizations = [
                Tokens.of(
                    ids, bounds[row_slice.start : row_slice.stop + 1], token_bytes
                )
                for (ids, bounds), token_bytes in zip(
                    encoded, vocabularies, strict=True
                )
            ]
            is_lossless = tokenizations[0].spell(
                prefixed_texts[row_slice]
            ) & tokenizations[1].spell(prefixed_texts[row_slice])
            if not is_lossless.all():
                tokenizations = [
                    tokens.only(is_lossless, vocab)
                    for tokens, vocab in zip(tokenizations, vocabularies)
                ]
            yield batch["row"][row_slice], Alignment(*tokenizations, id_strings)


def _map_documents(documents: DataFrame, func: Callable, fields: str) -> DataFrame:
    """Apply `func` to batches of `row` and `text`, and flatten its `row` and `found` output structs."""
    packed_df = documents.select(
        struct("*").dropFields("text").alias("row"),
        try_validate_utf8("text").alias("text"),
    )
    schema = (
        f"{packed_df.select('row').schema.toNullable().toDDL()}, found struct<{fields}>"
    )
    result_col = unique_column_name(documents, "found")
    result_df = packed_df.mapInArrow(func, schema).select(
        "row.*", col("found").alias(result_col)
    )
    return with_struct_fields(result_df, col(result_col)).drop(result_col)


def _numerals(vocab_size: int) -> pa.LargeStringArray:
    """Build a lookup table of decimal strings for all IDs below `vocab_size`, one per separator prefix."""
    id_strings = [
        f"{separator}{token_id}"
        for token_id in range(vocab_size)
        for separator in _SEPARATORS
    ]
    return pa.array(id_strings, pa.large_string())


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return struct_array(
        **{name: values.astype(np.int32) for name, values in fields.items()}
    )


def _to_list_array(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), _to_struct_array(**fields))
