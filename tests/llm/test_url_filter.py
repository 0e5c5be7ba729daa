"""Tests for URL rules and the tree classifier's held-out accuracy. All URLs are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from skyledger.llm import jobs
from skyledger.llm.url_filter import (
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
    evaluate_model,
)
from skyledger.sources.literals import literal_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_row_values,
    make_documents,
    lower_ascii,
    random_words,
    random_sentences,
)
from tests.support.tables import read_rows

RULE_CASES = [
    ("http://shop.com/x?a=/b", "shop.com", "/x", "com/", "allow"),
    ("http://shop.com", "shop.com", "", None, None),
    ("http://shop.com?q=/", "shop.com", "", None, None),
    (
        "https://A.Example.COM/en/1#top",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://net/es/a\nb", "net", "/es/a\nb", "net/es/", "block"),
    ("http://É.net/fr/://b.com/", "É.net", "/fr/://b.com/", "net/fr/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, None),
    ("http://telecom/", "telecom", "/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_urls_df(spark, urls):
    return make_documents(spark, enumerate(urls)).withColumnRenamed("text", "url")


def make_labelled_urls_df(spark, rows):
    return literal_table(spark, rows, "url string, blocked boolean")


def generate_labelled_url(rng):
    """Return (url, blocked). Spam URLs have a random host, tracking parameters or a .biz TLD."""
    domain = "".join(random_words(rng, 2))
    path = "/".join(random_words(rng, rng.randint(1, 3)))
    tracking_params = "&".join(
        f"{key}={rng.randrange(99)}" for key in random_words(rng, 5)
    )
    spam_urls = [
        f"https://{rng.getrandbits(64):x}.org/{path}",
        f"https://{domain}.org/{path}?{tracking_params}",
        f"https://{domain}.biz/{path}",
    ]
    return (
        (rng.choice(spam_urls), True)
        if rng.random() < 0.4
        else (f"https://{domain}.org/{path}", False)
    )


def test_applies_longest_matching_rule(spark):
    result_df = apply_rules(
        make_urls_df(spark, [row[0] for row in RULE_CASES]), jobs.URL_RULES
    )
    assert count_row_values(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(RULE_CASES)


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("block", "c", "/xy"),
        UrlRule("allow", "b.c"),
        UrlRule("allow", "c", "/xy"),
    ]
    result_df = apply_rules(make_urls_df(spark, ["x://b.c/xy", "x://c/xy"]), rules)
    assert sorted(count_row_values(result_df, "rule", "verdict")) == [
        ("b.c/", "allow"),
        ("c/xy", "block"),
    ]


def test_lexical_features(spark):
    urls_df = make_urls_df(spark, ["x://a-1.bc/d//e?f=2&g#h", "aabc", None]).orderBy(
        "doc_id"
    )
    full, plain, null = urls_df.withColumns(lexical_features()).collect()
    assert (full.length, full.host_depth, full.path_depth, full.host_hyphens) == (
        23,
        2,
        2,
        1,
    )
    assert (full.parameters, full.valued_parameters, full.digit_ratio) == (2, 1, 2 / 23)
    assert plain.entropy == 1.5
    assert {null[name] for name in lexical_features()} == {0}


def test_held_out_accuracy_and_edge_cases(spark, rng):
    training, held_out = (
        [generate_labelled_url(rng) for _ in range(count)] for count in (900, 300)
    )
    noisy_examples = [
        (None, True),
        ("x://y", None),
        training[0],
        (training[1][0], not training[1][1]),
    ]
    model = fit_url_model(
        make_labelled_urls_df(spark, training + noisy_examples),
        sample_rows=600,
        trees=6,
    )
    edge_case_urls = [
        None,
        None,
        "",
        "http://long.org/" + "a/" * 50_000,
        "https://shop.biz.com/?a=1&b=2&c=3",
    ]
    urls_df = make_urls_df(
        spark, [url for url, _ in held_out] + edge_case_urls
    ).withColumn("Verdict", lit(1))
    result_df = classify_urls(urls_df, model, jobs.URL_RULES)
    assert_extra_columns_preserved(result_df)
    verdicts = [
        verdict
        for _, verdict in sorted(
            count_row_values(result_df, "doc_id", "verdict").elements()
        )
    ]
    assert (
        len(verdicts) == 305
        and set(verdicts) == {"allow", "block"}
        and verdicts[-1] == "allow"
    )
    assert (
        sum((verdict == "block") == row[1] for verdict, row in zip(verdicts, held_out))
        >= 294
    )
    metrics = evaluate_model(make_labelled_urls_df(spark, held_out), model).first()
    assert metrics.baseline < 0.7
    assert min(metrics.accuracy, metrics.precision, metrics.recall) > 0.94


def test_job_derives_training_labels_from_page_content(spark, rng, tmp_path):
    examples = [generate_labelled_url(rng) for _ in range(400)]
    pages = [
        (
            page_id,
            url,
            (
                None
                if page_id < 80
                else "<p>" + ("buy " * 50 if is_spam else random_sentences(rng, 6))
            ),
        )
        for page_id, (url, is_spam) in enumerate(examples)
    ]
    pages_df = literal_table(spark, pages, "page_id long, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    unlabelled_rows = (
        jobs.filter_urls(spark, str(tmp_path)).where("page_id < 80").collect()
    )
    assert (
        sum(
            (row.verdict == "block") == examples[row.page_id][1]
            for row in unlabelled_rows
        )
        >= 76
    )


@pytest.mark.parametrize("rows, verdict", [([], "allow"), ([("x://a", True)], "block")])
def test_verdict_is_constant_with_fewer_than_two_classes(spark, rows, verdict):
    model = fit_url_model(make_labelled_urls_df(spark, rows))
    assert list(
        count_row_values(
            classify_urls(make_urls_df(spark, ["x://b"]), model), "verdict"
        )
    ) == [(verdict,)]
    assert classify_urls(make_urls_df(spark, []), model).isEmpty()


def test_job_classifies_every_page(spark, sample_dir):
    classified_rows = jobs.filter_urls(spark, sample_dir).collect()
    pages = read_rows(sample_dir, "pages")
    assert sorted(row.page_id for row in classified_rows) == sorted(
        page["page_id"] for page in pages
    )
    verdict_by_rule = {str(rule): rule.verdict for rule in jobs.URL_RULES}
    url_by_page_id = {page["page_id"]: page["url"] for page in pages}
    for row in classified_rows:
        host, path = re.search(
            "://([^/?#]*)([^?#]*)", url_by_page_id[row.page_id]
        ).groups()
        matching_rules = [
            str(rule)
            for rule in jobs.URL_RULES
            if f".{lower_ascii(host)}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        assert row[1:4] == (
            lower_ascii(host),
            path,
            max(matching_rules, key=len, default=None),
        )
        prediction = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, prediction)
