"""Test URL rule matching and the boosted-tree fallback for unmatched URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import array, col

from spanledger.llm.boosted_trees import fit_boosted_trees
from spanledger.llm.corpus import URL_RULES
from spanledger.llm.url_filter import UrlFilter, label_by_host_words
from tests.llm.made_up import collect_by_id, generate_words
from tests.support import create_df

LABELLED_URL_SCHEMA = "url string, unwanted boolean"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/Ä?x#y": (
            "www.example.org",
            "/es/Ä",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/x?u=http://b.org/": ("a.com", "/de/x", "com/de/", "block"),
        "x://com/fr/\n": ("com", "/fr/\n", "com/fr/", "allow"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://É.org?/es/": ("É.org", "", None, "allow"),
        "http://a.org:80/": ("a.org:80", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_df = create_df(spark, [(url,) for url in expected], "url string")
    classified_df = UrlFilter(create_df(spark, [], LABELLED_URL_SCHEMA)).judge(
        urls_df, URL_RULES
    )
    assert collect_by_id(classified_df, "host", "path", "rule", "verdict") == expected


def test_boosted_trees_generalise_to_unseen_hosts(spark):
    rng = random.Random(0)

    def generate_labelled_url():
        domain, page = generate_words(rng, 2)
        return rng.choice(
            [
                (
                    f"https://www.{domain}.{rng.choice(['com', 'org', 'net'])}/{page}",
                    False,
                ),
                (f"https://{domain}.com/{page}/{rng.randrange(9999)}?page=2", False),
                (f"https://www.{domain}.xyz/{page}", True),
                (f"https://{rng.getrandbits(64):x}.com/{page}", True),
                (f"https://{domain}.com/{page}?a=1&b=2&c=3&d={page}", True),
            ]
        )

    train_rows, test_rows = (
        [generate_labelled_url() for _ in range(size)] for size in (1500, 500)
    )
    url_filter = UrlFilter(
        create_df(spark, [*train_rows, (None, True), ("x", None)], LABELLED_URL_SCHEMA)
    )
    classified_df = url_filter.judge(
        create_df(spark, test_rows, LABELLED_URL_SCHEMA), {}
    )
    assert (
        classified_df.filter(col("unwanted") != (col("verdict") == "block")).count()
        <= 5
    )


def test_boosting_recovers_feature_interaction_probabilities(spark):
    positive_rates = {(0, 0): 0.1, (0, 9): 0.8, (5, 0): 0.7, (5, 9): 0.4}
    rows = [
        (*bins, i < 200 * rate)
        for bins, rate in positive_rates.items()
        for i in range(200)
    ]
    train_df = create_df(spark, rows, "a int, b int, label boolean").withColumn(
        "bins", array("a", "b")
    )
    model = fit_boosted_trees(train_df, depth=2, learning_rate=1.0)
    predictions = (
        train_df.select("a", "b", model.probability(col("bins"))).distinct().collect()
    )
    assert {(a, b): probability for a, b, probability in predictions} == pytest.approx(
        positive_rates, abs=0.03
    )


def test_labelling_matches_only_whole_words_in_host(spark):
    urls = ["http://big-casino7.example", "http://roads.example/casino"]
    labelled_df = label_by_host_words(
        create_df(spark, [(url,) for url in urls], "url string")
    )
    assert collect_by_id(labelled_df, "unwanted") == dict(zip(urls, [True, False]))
