"""Allow or block URLs using explicit rules, falling back to a gradient-boosted tree classifier.

The features are URL length, depth, digit ratio, character entropy, parameter counts, and the block
rate of labelled URLs with the same host suffix. Everything runs inside the JVM.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.documents import unique_column_name, with_struct_fields
from skyledger.llm.sketches import sample_by_hash
from skyledger.plans.staging import checkpoint, discard, stage, stage_and_measure

ALLOW, BLOCK = "allow", "block"
SAMPLE_ROWS = 200_000
ROWS_PER_TRAINING_TASK = 12_500

# A host suffix consists of the last one or two DNS labels.
SUFFIX_LABELS = (1, 2)
# Suffix statistics are computed out-of-fold, so a URL's own label never leaks into its features.
FOLDS = 5
# Smoothing: with this many labelled URLs, a suffix's block rate weighs as much as the global rate.
PRIOR_WEIGHT = 10

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT model, out-of-fold label counts per host suffix, and the global block rate.

    `trees` is `None` unless the training data contains both classes.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the longest matching `rule` and its `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`. `rule`
    and `verdict` are null if no rule matches. Ties go to the longer host, then to the block rule.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(str(rule)), len(rule.host), rule.verdict)
    )
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in reversed(sorted_rules)
    ]
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    parsed = urls.withColumns({"host": _extract_host(), "path": _path()})
    return with_struct_fields(parsed, coalesce(*rule_matches, no_match))


def fit_url_model(
    labelled_urls: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit a model on a DataFrame with a `url` column and a boolean `blocked` column.

    Suffix statistics use the full dataset, while the trees are fitted on a hash-based sample of at
    most `sample_rows` URLs. Nulls are dropped and URLs are deduplicated, with conflicting labels
    resolved as blocked. With a single class the model always predicts that class, and with no
    training data it allows every URL.
    """
    labels, metrics = stage_and_measure(
        labelled_urls.where("url IS NOT NULL AND blocked IS NOT NULL")
        .groupBy("url")
        .agg(F.max("blocked").cast("double").alias("label")),
        block_rate=avg("label"),
        count=count("*"),
    )
    suffix_counts = (
        labels.select(inline(array(*map(_suffix_key, SUFFIX_LABELS))), "label")
        .groupBy("labels", "suffix", "fold")
        .agg(count("*").alias("seen"), F.sum("label").alias("blocked"))
        .withColumn(
            "fold", expr(f"explode(array_remove(sequence(0, {FOLDS - 1}), fold))")
        )
        .groupBy(struct("labels", "suffix", "fold").alias("key"))
        .agg(expr("struct(sum(seen) AS seen, sum(blocked) AS blocked) AS counts"))
    )
    model = UrlModel(None, stage(suffix_counts), metrics["block_rate"] or 0.0)
    if 0 < model.block_rate < 1:
        url_hash = xxhash64("url", lit(seed))
        sampled = sample_by_hash(labels, url_hash, metrics["count"], sample_rows)
        n_partitions = -(-min(metrics["count"], sample_rows) // ROWS_PER_TRAINING_TASK)
        examples = _with_features(sampled, model, "features").select(
            "label", "features"
        )
        train_df = checkpoint(examples.repartition(n_partitions))
        estimator = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
        )
        model = UrlModel(estimator.fit(train_df), model.suffixes, model.block_rate)
    discard(labels)
    return model


def classify_urls(
    urls: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add the columns from `apply_rules` and the model's `block_probability`.

    Every row gets a `verdict`: if no rule matches, the URL is blocked when its probability exceeds
    0.5. A null URL is treated as an empty string.
    """
    if model.trees is None:
        scored = urls.withColumn("block_probability", lit(model.block_rate))
    else:
        features_col = unique_column_name(urls, "features")
        probability_col = unique_column_name(urls, "chances")
        gbt_model = (
            model.trees.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        gbt_model = gbt_model.setRawPredictionCol("").setPredictionCol("")
        scored = (
            gbt_model.transform(_with_features(urls, model, features_col))
            .withColumn("block_probability", vector_to_array(col(probability_col))[1])
            .drop(features_col, probability_col)
        )
    prediction = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return apply_rules(scored, rules).withColumn(
        "verdict", coalesce("verdict", prediction)
    )


def evaluate_model(labelled_urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return one row of evaluation metrics for labelled URLs, which should be a held-out set.

    The metrics are `accuracy`, the majority-class `baseline` accuracy, and `precision` and `recall`
    for the blocked class. A model that does not beat the baseline has no predictive value.
    """
    predictions = classify_urls(labelled_urls.select("url", "blocked").dropna(), model)
    return predictions.selectExpr(
        "blocked", f"verdict = '{BLOCK}' AS blocks"
    ).selectExpr(
        "count(*) AS urls",
        "avg(int(blocks = blocked)) AS accuracy",
        "greatest(avg(int(blocked)), avg(int(NOT blocked))) AS baseline",
        "avg(int(blocked)) FILTER (WHERE blocks) AS precision",
        "avg(int(blocks)) FILTER (WHERE blocked) AS recall",
    )


def _url_or_empty() -> Column:
    return coalesce("url", lit(""))


def _extract_host() -> Column:
    host = regexp_extract(_url_or_empty(), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _path() -> Column:
    return regexp_extract(_url_or_empty(), _HOST_AND_PATH_PATTERN, 2)


def _suffix_key(labels: int) -> Column:
    return struct(
        lit(labels).alias("labels"),
        substring_index(_extract_host(), ".", -labels).alias("suffix"),
        pmod(F.hash(_url_or_empty()), lit(FOLDS)).alias("fold"),
    )


def _with_features(urls: DataFrame, model: UrlModel, output_col: str) -> DataFrame:
    features, temp_cols = list(lexical_features().values()), []
    for n_labels in SUFFIX_LABELS:
        key_col, counts_col = unique_column_name(urls, "key"), unique_column_name(
            urls, "counts"
        )
        keyed = urls.withColumn(key_col, _suffix_key(n_labels))
        urls = keyed.join(model.suffixes.toDF(key_col, counts_col), key_col, "left")
        n_seen, n_blocked = (
            zeroifnull(col(counts_col)[field]) for field in ("seen", "blocked")
        )
        smoothed_rate = (n_blocked + PRIOR_WEIGHT * model.block_rate) / (
            n_seen + PRIOR_WEIGHT
        )
        features += [log1p(n_seen), smoothed_rate]
        temp_cols += [key_col, counts_col]
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return urls.withColumn(output_col, vector).drop(*temp_cols)


def lexical_features() -> dict[str, Column]:
    """Return the features derived from the `url` column alone, keyed by name. They are never null."""
    url = _url_or_empty()
    host = _extract_host()
    path = _path()
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(F.length(text), lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "first_label_length": F.length(substring_index(host, ".", 1)),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "parameters": count_matches(query, "[^&]+"),
        "valued_parameters": count_matches(query, "=[^&]+"),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the character distribution, in bits."""
    length = F.length(text)
    distinct_chars = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        distinct_chars, lambda char: 1 - F.length(replace(text, char)) / length
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
