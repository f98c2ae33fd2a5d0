"""Tests that the Bloom filter cascade is exact and the longest matching rule determines a URL's verdict."""

import random

import pytest
from pyspark.sql.functions import array, expr, size

from tests.comparing import assert_rows_equal, get_physical_plan
from tillwatch.llm.bloom import BloomCascade
from tillwatch.llm.queries import URL_RULES
from tillwatch.llm.url_filter import apply_url_rules

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"


def test_cascade_is_compact_and_exact_within_universe(spark):
    keys = spark.range(60_000).selectExpr("id", "concat('key ', id) AS key")
    member_keys = keys.filter("id % 7 = 0").select("key")
    universe = keys.filter("id < 50000")
    cascade = BloomCascade.build(member_keys, universe.select("key"))
    assert universe.filter(
        size(cascade.members(array("key"))) != expr("int(id % 7 = 0)")
    ).isEmpty()
    assert len(cascade.levels.value) > 2
    assert (
        sum(bits.nbytes for bits, _ in cascade.levels.value) < 2 * member_keys.count()
    )
    with pytest.raises(ValueError, match="does not fit"):
        BloomCascade.build(member_keys, universe.select("key"), max_bytes=100)


def test_handles_edge_case_urls_and_rules(spark):
    expected = [
        (
            "https://WWW.Example.COM/en/a?b",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("x://net/fr/\n://com/", "net", "/fr/\n://com/", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (
            f"://{'a.' * 50_000}net/es/{'x' * 9999}",
            "a." * 50_000 + "net",
            "/es/" + "x" * 9999,
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("example", ".com", "block"),
        ("net", "/fr/\n", None),
    ]
    pages = spark.createDataFrame(
        [(row[0], 1, "old") for row in expected], "url STRING, rule INT, HOST STRING"
    )
    verdicts = apply_url_rules(
        pages,
        spark.createDataFrame([*URL_RULES, *URL_RULES, *invalid_rules], RULE_SCHEMA),
    )
    assert_rows_equal(
        verdicts.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert "Join" not in get_physical_plan(
        verdicts
    ) and "Exchange" not in get_physical_plan(verdicts)


def test_matches_brute_force_on_random_rules(spark):
    rng = random.Random(0)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=max_length))

    rules = [
        (host, path[: rng.randint(0, 4)], rng.choice(["allow", "block"]))
        for host, path in map(random_host_and_path, [3] * 90)
    ]
    expected = []
    for host, path in map(random_host_and_path, [4] * 1500):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        expected.append(
            (f"http://{host}{path}", *max(matches, default=(0, 0, None, "block"))[2:])
        )
    pages = spark.createDataFrame([row[:1] for row in expected], "url STRING")
    assert_rows_equal(
        apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA), "block").drop(
            "host", "path"
        ),
        expected,
    )


def test_handles_empty_rules_or_pages(spark):
    pages = spark.createDataFrame([("http://example.org/",)], "url STRING")
    assert_rows_equal(
        apply_url_rules(pages, spark.createDataFrame([], RULE_SCHEMA)).select(
            "rule", "verdict"
        ),
        [(None, "allow")],
    )
    assert (
        apply_url_rules(
            pages.limit(0), spark.createDataFrame(URL_RULES, RULE_SCHEMA)
        ).count()
        == 0
    )
