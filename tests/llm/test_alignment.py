import hashlib
import pickle
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import alignment, jobs
from skyledger.llm.sparse import CsrMatrix
from skyledger.llm.tokenizing import Encoder, PieceEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_row_values,
    make_documents,
    random_sentences,
    with_edge_case_rows,
)

EDGE_CASE_TEXTS = [
    "a ▁ mark",
    "<s>plain</s> <unk> <0x41>",
    "日本語のテキスト🙂",
    "x" * 77 + "  \r\n",
    " ",
]


@pytest.fixture(scope="module")
def encoders(spark):
    return (
        Encoder(spark, resolve_tokenizer_path(jobs.BYTE_BPE), special_tokens=False),
        PieceEncoder(spark, resolve_tokenizer_path(jobs.PIECE_MODEL)),
    )


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def tokens_of(pieces):
    """Return a function giving a text's (ID, start byte, end byte) tokens from both libraries."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_BPE))
    tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece_id):
        text = pieces.id_to_piece(piece_id)
        return (
            bytes([int(text[1:-1], 16)]) if pieces.is_byte(piece_id) else text.encode()
        )

    def with_offsets(ids, lengths):
        return [
            (id_, *span) for id_, span in zip(ids, pairwise([0, *accumulate(lengths)]))
        ]

    def tokenize(text):
        a = tokenizer.encode(f" {text}", add_special_tokens=False)
        b = pieces.encode(text or "")
        piece_bytes = [
            piece_to_bytes(piece_id).replace("▁".encode(), b" ") for piece_id in b
        ]
        if b"".join(piece_bytes) != f" {text}".encode():
            return [], []
        return with_offsets(a.ids, map(len, a.tokens)), with_offsets(
            b, map(len, piece_bytes)
        )

    return tokenize


def expected_links(a, b):
    """Count the overlapping bytes of each token pair, one byte at a time."""

    def token_index_per_byte(tokens):
        return [
            i for i, (_, start, end) in enumerate(tokens) for _ in range(start, end)
        ]

    return Counter(zip(token_index_per_byte(a), token_index_per_byte(b), strict=True))


def expected_groups(a, b):
    shared_ends = {end for *_, end in a} & {end for *_, end in b}
    group_ranges = []
    for tokens in (a, b):
        boundaries = [
            0,
            *[i + 1 for i, (*_, end) in enumerate(tokens) if end in shared_ends],
        ]
        group_ranges.append([range(*span) for span in pairwise(boundaries)])
    return list(zip(*group_ranges, strict=True))


def format_alignment(a, b):
    def format_ids(tokens, indices):
        return ",".join(str(tokens[i][0]) for i in indices)

    return ";".join(
        f"{format_ids(a, left)}|{format_ids(b, right)}"
        for left, right in expected_groups(a, b)
    )


def compute_corpus_scores(tokenized):
    """Return (n_best, count_sum) per document and (n_documents, is_best) per token ID pair."""
    id_pairs = [
        [(a[left][0], b[right][0]) for left, right in expected_links(a, b)]
        for a, b in tokenized
    ]
    counts = Counter(pair for pairs in id_pairs for pair in set(pairs))
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    scores = [
        (
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in id_pairs
    ]
    return scores, {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def to_sparse(matrix):
    rows, columns = np.nonzero(matrix)
    indptr = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return CsrMatrix(indptr, columns, matrix[rows, columns], matrix.shape[1])


def to_dense(matrix):
    dense = np.zeros((matrix.height, matrix.width), np.int64)
    dense[matrix.rows(), matrix.columns] = matrix.values
    assert (matrix.values > 0).all() and np.count_nonzero(dense) == len(matrix.values)
    return dense


@pytest.mark.parametrize("seed", range(20))
def test_sparse_matmul_matches_dense(seed):
    rng = np.random.default_rng(seed)
    height, inner, width = rng.integers(0, 9, 3)
    left, right = (
        rng.integers(1, 5, shape) * (rng.random(shape) < 0.3)
        for shape in ((height, inner), (inner, width))
    )
    assert np.array_equal(to_dense(to_sparse(left) @ to_sparse(right)), left @ right)
    assert np.array_equal(to_dense(to_sparse(left).transposed()), left.T)
    blocks = [
        to_dense(block)
        for _, block in to_sparse(left).product_blocks(to_sparse(right), 3)
    ]
    assert np.array_equal(np.concatenate(blocks), left @ right)


def assert_same_pieces(encoder, pieces, texts):
    ids, offsets = encoder.tokenize(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [pieces.encode(text or "") for text in texts]


@settings(derandomize=True, deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" \n\r▁'.,ing0é日"), max_size=6))
def test_piece_encoder_matches_sentencepiece(encoders, pieces, texts):
    assert_same_pieces(encoders[1], pieces, texts)


def test_text_splitting_preserves_tokenization(encoders, pieces):
    fragments = [*" \n\r\x00▁;'.q7é日", "ing", "<s>"]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)]
    texts += [
        "".join(pair) * 2 for pair in product(map(chr, range(0x20, 0x7F)), repeat=2)
    ]
    assert_same_pieces(encoders[1], pieces, texts)
    assert b"skyledger" not in pickle.dumps(encoders[1]._models.value)


def test_align_tokens_matches_bytewise_reference(spark, rng, encoders, tokens_of):
    rows = with_edge_case_rows(
        [*[random_sentences(rng, 3) for _ in range(8)], *EDGE_CASE_TEXTS]
    )
    df = make_documents(spark, rows)
    result = alignment.align_tokens(df.withColumn("original", df.text), *encoders)
    assert_extra_columns_preserved(result)
    actual = result.toArrow().to_pylist()
    assert Counter((row["doc_id"], row["original"]) for row in actual) == Counter(rows)
    for row in actual:
        a, b = tokens_of(row["original"])
        links, groups = expected_links(a, b), expected_groups(a, b)
        for name, tokens in (("a_tokens", a), ("b_tokens", b)):
            assert row[name] == [{"id": id_, "end": end} for id_, _, end in tokens]
        assert [
            ((link["a"], link["b"]), link["shared_bytes"]) for link in row["links"]
        ] == [*links.items()]
        assert {
            (pair["a_id"], pair["b_id"]): pair["links"] for pair in row["id_pairs"]
        } == Counter((a[left][0], b[right][0]) for left, right in links)
        assert row["groups"] == format_alignment(a, b)
        counts = [row[name] for name in ("n_a", "n_b", "n_groups", "n_links")]
        assert counts == [len(a), len(b), len(groups), len(links)]
        assert row["n_group_links"] == sum(
            len(left) * len(right) for left, right in groups
        )


def test_texts_that_do_not_round_trip_have_no_tokens(spark, encoders):
    df = spark.sql(
        "VALUES (1, 'a▁b'), (2, ''), (3, NULL), (4, string(X'61FF')) t(doc_id, text)"
    )
    result = alignment.score_links(alignment.align_tokens(df, *encoders))
    assert count_row_values(
        result, "n_a", "n_b", "groups", "links", "n_best", "count_sum"
    ) == {(0, 0, "", (), 0, 0): 4}


def test_group_links_emits_cross_product_per_group_in_blocks(
    spark, rng, encoders, tokens_of
):
    rows = list(
        enumerate([random_sentences(rng, 2), None, "", "x" * 300, *EDGE_CASE_TEXTS])
    )
    expected = Counter()
    for doc_id, text in rows:
        a, b = tokens_of(text)
        pairs = (pair for group in expected_groups(a, b) for pair in product(*group))
        expected.update(
            (doc_id, left, right, a[left][0], b[right][0]) for left, right in pairs
        )
    result = alignment.group_links(
        make_documents(spark, rows), *encoders, links_per_block=7
    )
    assert count_row_values(result, "doc_id", "a", "b", "a_id", "b_id") == expected


@pytest.mark.parametrize("limit", [0, 40, 1 << 20])
def test_scores_are_independent_of_broadcast_limit(
    spark, rng, encoders, tokens_of, limit
):
    rows = with_edge_case_rows([random_sentences(rng, 3) for _ in range(20)])
    scores, counts = compute_corpus_scores([tokens_of(text) for _, text in rows])
    aligned = alignment.align_tokens(
        make_documents(spark, rows), *encoders, ["id_pairs"]
    )
    result = alignment.score_links(aligned, limit)
    assert_extra_columns_preserved(result)
    assert count_row_values(result, "doc_id", "n_best", "count_sum") == Counter(
        (doc_id, *score) for (doc_id, _), score in zip(rows, scores, strict=True)
    )
    pairs = alignment.count_id_pairs(result).collect()
    assert {
        (row.a_id, row.b_id): (row.n_documents, row.is_best) for row in pairs
    } == counts


def test_empty_input_returns_empty_result(spark, encoders):
    assert alignment.score_links(
        alignment.align_tokens(make_documents(spark, []), *encoders)
    ).isEmpty()


def test_job_matches_python_reference_on_sample_data(spark, samples, tokens_of):
    data_dir = f"{samples}/sf0.001"
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    tokenized = [tokens_of(row["text"]) for row in rows]
    expected = Counter()
    for row, (a, b), score in zip(
        rows, tokenized, compute_corpus_scores(tokenized)[0], strict=True
    ):
        digest = (
            hashlib.sha256(format_alignment(a, b).encode()).hexdigest() if a else ""
        )
        counts = map(len, (a, b, expected_groups(a, b), expected_links(a, b)))
        expected[row["doc_id"], *counts, *score, digest] += 1
    result = jobs.align_tokenizers(spark, data_dir)
    assert count_row_values(result, *result.columns[:8]) == expected
