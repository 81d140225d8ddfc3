import random
import re

import pytest
from pyspark.sql.functions import expr

from meetmill.llm import url_rules
from meetmill.llm.url_rules import apply_url_rules
from meetmill.session import session_settings
from tests.llm.corpora import assert_no_python, table
from tests.support import assert_rows_equal

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def match_url_brute_force(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [
        (len(h + p), v, h + p)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.fixture
def lanes(spark):
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield 24


def test_partitions_stay_balanced_with_many_rules_and_a_skewed_host(
    spark, lanes, monkeypatch
):
    assign_partitions = url_rules._lanes
    max_partition_fractions = []

    def record_partition_skew(*args):
        events = assign_partitions(*args)
        sizes = [size for _, size in events.groupBy("lane").count().collect()]
        max_partition_fractions.append(max(sizes) / sum(sizes))
        return events

    monkeypatch.setattr(url_rules, "_lanes", record_partition_skew)
    rules = spark.range(100_000).selectExpr(
        "concat('s', 2 * id, '.com') AS host", "'/a' AS path", "'block' AS verdict"
    )
    pages = spark.range(60_000).selectExpr(
        "id", "concat('http://w.s', if(id % 3 = 0, 0, id), '.com/a', id) AS url"
    )
    result = apply_url_rules(
        pages, rules.union(table(spark, [("com", "/", "allow")], RULES)), default="none"
    )
    is_blocklisted = expr("id % 3 = 0 OR id % 2 = 0")
    assert_rows_equal(
        result.groupBy(is_blocklisted, "verdict").count(),
        [(True, "block", 40_000), (False, "allow", 20_000)],
    )
    assert (
        len(max_partition_fractions) == 2 and max(max_partition_fractions) < 2 / lanes
    )


def test_nested_rules_match_brute_force(spark, lanes):
    rng = random.Random(6)

    def generate_host(labels: list[str]) -> str:
        return ".".join(
            [
                *rng.choices(labels, k=rng.randint(0, 3)),
                rng.choice(["org", "or", "com"]),
            ]
        )

    def generate_path() -> str:
        return "".join(
            ["/", *rng.choices(["a", "b", "/", "é", "\U0010ffff"], k=4)][
                : rng.randint(0, 5)
            ]
        )

    rules = [
        (
            generate_host(["a", "ab", "a-b"]),
            generate_path(),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    labels = ["a", "A", "ab", "a-b", "É", ""]
    urls = [
        f"https://{generate_host(labels)}{generate_path()}{rng.choice(['', '?a/b', '#/a'])}"
        for _ in range(900)
    ]
    urls += [None, "", "a.org/a", "://", "http://a.org:80/a", "x://a.org?u=y://b.com/"]
    urls += ["http://a.net/", "http://a.org/\na"]
    result = apply_url_rules(
        table(spark, enumerate(urls), PAGES), table(spark, rules, RULES)
    )
    expected = [
        (page_id, *match_url_brute_force(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert_rows_equal(
        result.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert_no_python(result)


def test_edge_case_rules_and_rows(spark):
    long_path = "/" + "x" * 300_000
    rules = [
        ("B.org", None, "allow"),
        ("org", "/x", "block"),
        (None, "/", "allow"),
        ("net", "/", None),
    ]
    pages = [(1, f"http://b.org{long_path}", "old")] * 2 + [
        (None, "http://a.b.org", None),
        (2, "http://c.net/", "old"),
    ]
    result = apply_url_rules(
        table(spark, pages, f"{PAGES}, rule string"),
        table(spark, rules, RULES),
        default="block",
    )
    assert_rows_equal(
        result.select("page_id", "path", "rule", "verdict"),
        [(1, long_path, "org/x", "block")] * 2
        + [(None, "", "b.org", "allow"), (2, "/", None, "block")],
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGES), table(spark, [("org", "/", "block")], RULES)
        ).collect()
        == []
    )
    unmatched_df = apply_url_rules(
        table(spark, [(1, "http://a.org/")], PAGES), table(spark, [], RULES)
    )
    assert_rows_equal(unmatched_df.select("rule", "verdict"), [(None, "allow")])
