"""Jobs that run the corpus operators on a data directory, each returning one DataFrame.

The directory contains a `<table>.parquet` for each input table: `documents` (doc_id, text),
`labels` (doc_id, quality), `benchmark` (item_id, text), `pages` (page_id, url, html) and
`conversations` (conv_id, turn, role, text). Jobs that publish their result write it to `target`, or
to a new shared directory by default, and clean up their intermediate staged tables.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from skyledger.jobs.targets import resolve_target_store
from skyledger.llm import (
    alignment,
    conversation_repair,
    decontamination,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    token_shards,
    url_filter,
    warc,
    warc_derivatives,
)
from skyledger.llm.documents import prevent_pushdown, read_corpus_table
from skyledger.llm.tokenizing import Encoder, PieceEncoder, resolve_tokenizer_path
from skyledger.llm.url_filter import ALLOW, BLOCK, UrlRule
from skyledger.plans.staging import new_scratch_path, scratch_space

log = logging.getLogger(__name__)

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_TEXT_ID = 50_256
PACKING_END_ID = 1

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def filter_urls(
    spark: SparkSession, data_dir: str, labelled: str | None = None
) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to gradient-boosted trees.

    The model is trained on `labelled`, a Parquet table with `url` and `blocked` columns. If it is
    omitted, labels are derived by detecting junk pages from their text.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    if labelled:
        train_df = spark.read.parquet(labelled)
    else:
        train_df = pages.select(
            "url", prevent_pushdown(quality.is_junk_page(pages.html)).alias("blocked")
        )
    model = url_filter.fit_url_model(train_df)
    classified_df = url_filter.classify_urls(
        pages.select("page_id", "url"), model, URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def write_training_order(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    key: str = "epoch-0",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary shards of token ids and return a row per sequence.

    A literal separator token inside a document is encoded as plain text, so it cannot terminate the
    document.
    """
    target = target or new_scratch_path(spark, "token-shards")
    log.info("writing shards to %s", target)
    return token_shards.write_token_shards(
        _read_documents(spark, data_dir),
        target,
        Encoder(
            spark, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir), special_tokens=False
        ),
        END_OF_TEXT_ID,
        key,
    )


def remove_repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_words: int = substring_dedup.MIN_WORDS,
    target: str | None = None,
) -> DataFrame:
    """Deduplicate passages and report each document's removed word count and cleaned-text hash."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    text_hash = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    texts = _read_documents(spark, data_dir).select("doc_id", "text")

    def build_report() -> DataFrame:
        deduplicated_df = substring_dedup.remove_repeated_substrings(texts, min_words)
        return deduplicated_df.select("doc_id", "n_words", "n_removed", text_hash)

    return _publish_result(spark, data_dir, target, "repeated_passages", build_report)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Assign every document piece to a cost-balanced sequence of 2,048 tokens."""
    encoder = Encoder(spark, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir))
    build_plan = partial(
        packing.packing_plan, _read_documents(spark, data_dir), encoder, PACKING_END_ID
    )
    return _publish_result(spark, data_dir, target, "packing", build_plan)


def build_packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Build the sequences planned by `pack_documents`, including their padded token ids."""
    encoder = Encoder(spark, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir))
    pieces = packing.split_into_pieces(
        _read_documents(spark, data_dir), encoder, PACKING_END_ID
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces), pad_id)


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 256, target: str | None = None
) -> DataFrame:
    """Assign each document to a shard, and write one directory per shard if `target` is set."""
    sharded_df = sharding.assign_shards(_read_documents(spark, data_dir), range(shards))
    if target:
        sharding.write_shards(sharded_df, target)
    return sharded_df


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule statistics and whether it passes the filter."""
    documents = _read_documents(spark, data_dir)
    model = quality.fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = quality.score_quality(documents, model)
    return scored_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly_score"
    )


def derive_warc_files(spark: SparkSession, archives: str, target: str) -> DataFrame:
    """Write metadata and plain-text WARC files for the responses in `archives`, with an index.

    Input that is malformed or could not be fully converted is reported in `target`/problems.
    """
    return warc.write_warc(
        warc_derivatives.derive_records(warc.read_warc(spark, archives)), target
    )


def find_contamination(
    spark: SparkSession,
    data_dir: str,
    window_words: int = decontamination.WINDOW_WORDS,
    min_containment: float | None = None,
    target: str | None = None,
) -> DataFrame:
    """Report each document's overlap with the benchmark and a hash of the matched item ids."""

    def build_report() -> DataFrame:
        contamination_df = decontamination.measure_contamination(
            _read_documents(spark, data_dir),
            read_corpus_table(spark, data_dir, "benchmark"),
            window_words,
            min_containment=min_containment,
        )
        return contamination_df.select(
            "doc_id",
            "n_words",
            "n_hit",
            size("item_ids").cast("long").alias("n_items"),
            sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
            "contaminated",
        )

    return _publish_result(spark, data_dir, target, "contamination", build_report)


def count_document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram vocabulary."""
    model_path = model_file or resolve_tokenizer_path(PIECE_MODEL)
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(model_path)
    counts_df = token_counts.count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts_df.select("doc_id", "n_tokens", "score")


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
    target: str | None = None,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    documents = _read_documents(spark, data_dir)

    def build_report() -> DataFrame:
        groups = simhash.find_near_duplicate_groups(
            documents, shingle_words, max_distance
        )
        return groups.withColumn(
            "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
        )

    return _publish_result(spark, data_dir, target, "near_duplicates", build_report)


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score the links corpus-wide.

    `groups_sha256` is a hash of the ids in the document's alignment groups, or an empty string if
    the document has no tokens.
    """
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    aligned_df = alignment.align_tokens(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        *_load_tokenizers(spark, tokenizer_dir),
        fields=[*count_cols, "n_group_links", "groups", "id_pairs"],
    )
    groups_hash = expr("if(n_groups = 0, '', sha2(groups, 256))")
    hashed_df = aligned_df.withColumn("groups_sha256", groups_hash).drop("groups")
    output_cols = (
        "doc_id",
        *count_cols,
        "n_best",
        "count_sum",
        "groups_sha256",
        "n_group_links",
    )
    return _publish_result(
        spark,
        data_dir,
        target,
        "alignment",
        lambda: alignment.score_links(hashed_df).select(*output_cols),
    )


def map_vocabularies(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the documents in which each byte-level id overlaps each SentencePiece id."""
    texts = _read_documents(spark, data_dir).select("doc_id", "text")
    aligned_df = alignment.align_tokens(
        texts, *_load_tokenizers(spark, tokenizer_dir), ["id_pairs"]
    )
    return alignment.count_id_pairs(aligned_df)


def find_personal_data(
    spark: SparkSession, data_dir: str, min_score: int = pii.MIN_SCORE
) -> DataFrame:
    """List the PII spans in each document as `kind:start:end`.

    Spans from context-free recognizers are also counted per kind and hashed into `base_sha256`.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    context_free_kinds = [
        recognizer.kind for recognizer in pii.CONTEXT_FREE_RECOGNIZERS
    ]
    return pii.find_pii(_read_documents(spark, data_dir), min_score=min_score).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in context_free_kinds
        ],
        sha2(format_spans(filter_spans(*context_free_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def redact_personal_data(
    spark: SparkSession, data_dir: str, min_score: int = pii.MIN_SCORE
) -> DataFrame:
    """Return the documents with each PII span replaced by a placeholder such as `<EMAIL>`."""
    pii_df = pii.find_pii(_read_documents(spark, data_dir), min_score=min_score)
    return pii.redact_pii(pii_df).drop("pii")


def audit_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's violation counts and the minimum-cost edits that repair it."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return conversation_repair.build_repair_report(
        conversation_repair.repair_conversations(turns)
    )


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation with minimum-cost edits.

    A repaired conversation is an optional system turn followed by complete exchanges.
    """
    turns = read_corpus_table(spark, data_dir, "conversations")
    return conversation_repair.explode_repaired_turns(
        conversation_repair.repair_conversations(turns)
    )


def _publish_result(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    name: str,
    result: Callable[[], DataFrame],
) -> DataFrame:
    """Publish `result()` as table `name`, read it back and clean up any tables it staged."""
    store = resolve_target_store(spark, data_dir, target)
    with scratch_space(spark):
        return store.publish({name: result()}).read(name)


def _load_tokenizers(
    spark: SparkSession, folder: str | None
) -> tuple[Encoder, PieceEncoder]:
    return (
        Encoder(spark, resolve_tokenizer_path(BYTE_BPE, folder), special_tokens=False),
        PieceEncoder(spark, resolve_tokenizer_path(PIECE_MODEL, folder)),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
