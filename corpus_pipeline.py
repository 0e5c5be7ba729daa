"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing
`labels` and `benchmark`. All stages except the last preserve the input columns.
Every stage handles empty input, null or duplicate ids, and extra columns with arbitrary names.
"""

import hashlib
import inspect
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyledger import llm
from skyledger.jobs.targets import resolve_target_store
from skyledger.llm import decontamination, packing, quality, simhash, substring_dedup
from skyledger.llm.documents import read_corpus_table
from skyledger.llm.jobs import BYTE_BPE, PACKING_END_ID
from skyledger.llm.tokenizing import Encoder, resolve_tokenizer_path
from skyledger.plans.staging import scratch_space
from skyledger.sources.literals import literal_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    Long texts are scored without truncation. Only the text is scored, so duplicate rows and rows
    sharing an id are evaluated independently. A score equal to the threshold is rejected.
    """
    model = quality.fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates with SimHash, keeping the lowest id in each group.

    Null and empty texts form one group, and long texts are fingerprinted without truncation.
    Identical rows collapse to one. Null ids sort last, and ties on id are broken by a row hash.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a lower-id document, dropping emptied documents.

    `n_chars` is recomputed for modified texts. Null and empty texts pass through unchanged, and
    long texts are searched without truncation. Rows sharing an id, including duplicate rows, are
    not deduplicated against each other. Rows with a null id are neither modified nor matched against.
    """
    # Temporarily rename passthrough columns so they cannot collide with the output columns.
    core_columns = ("doc_id", "text", "n_chars")
    safe_names = [
        name if name in core_columns else f"other{i}"
        for i, name in enumerate(docs.columns)
    ]
    cleaned = substring_dedup.remove_repeated_substrings(
        docs.toDF(*safe_names), min_words=50
    )
    if "n_chars" in safe_names:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return (
        cleaned.where("n_removed = 0 OR n_removed < n_words")
        .select(safe_names)
        .toDF(*docs.columns)
    )


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept.

    Long texts are searched without truncation, and the threshold is inclusive. Duplicate rows and
    rows sharing an id are evaluated independently.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2,048-token sequence.

    A null or empty text yields one single-token chunk, and long texts are split into several.
    Every row is packed, including duplicates. If sequences tie on cost, the chunk goes to the first.
    """
    return packing.packing_plan(
        docs, Encoder(spark, resolve_tokenizer_path(BYTE_BPE)), PACKING_END_ID
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    with_sequences: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage's output is published as Parquet under the stage name, in `target` or a new shared
    directory, and read back by the next stage. `with_sequences` also publishes the padded token ids
    as `sequences` and returns those instead. On a rerun with the same target, a stage is skipped
    only if the input files, the corpus operator code (including defaults), and the settings of that
    stage and all upstream stages are unchanged.
    """
    store = resolve_target_store(spark, sf_dir, target)
    docs = read_corpus_table(spark, sf_dir, "documents")
    cache_key = f"{_compute_input_digest(spark, sf_dir)} {_compute_code_digest()}"
    for name, apply_stage in STAGES + [("sequences", fill_sequences)] * with_sequences:
        cache_key = hashlib.sha256(
            f"{cache_key}{inspect.getsource(apply_stage)}".encode()
        ).hexdigest()
        version = store.current()
        origin_table = f"{name}_origin"
        if (
            origin_table not in version
            or version.read(origin_table).first().origin != cache_key
        ):
            with scratch_space(spark):
                origin_df = literal_table(spark, [(cache_key,)], "origin string")
                version = store.publish(
                    {name: apply_stage(spark, docs, sf_dir), origin_table: origin_df}
                )
        if apply_stage is not pack_sequences:
            docs = version.read(name)
    return version.read(name)


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sequences that `pack_sequences` plans for `docs`, padded with token id 0."""
    pieces = packing.split_into_pieces(
        docs, Encoder(spark, resolve_tokenizer_path(BYTE_BPE)), PACKING_END_ID
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces), pad_id=0)


def _compute_input_digest(spark: SparkSession, sf_dir: str) -> str:
    """Hash the tokenizer vocabulary and each input file's path, size and modification time."""
    table_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    (files_hash,) = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{files_hash} {hashlib.sha256(Path(resolve_tokenizer_path(BYTE_BPE)).read_bytes()).hexdigest()}"


def _compute_code_digest() -> str:
    """Hash the source of the corpus operator modules, which also covers their default values."""
    modules = [
        file for file in resources.files(llm).iterdir() if file.name.endswith(".py")
    ]
    return hashlib.sha256(
        b"".join(sorted(module.read_bytes() for module in modules))
    ).hexdigest()
