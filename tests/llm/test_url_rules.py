from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from parcelshift.llm.queries import URL_VERDICTS_SQL, url_verdicts
from parcelshift.llm.url_rules import with_matching_prefixes, apply_url_rules
from parcelshift.operators.rows import create_small_dataframe
from parcelshift.session import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    to_multiset,
    preserves_conflicting_columns,
    get_executed_plan,
    run_sql,
    read_parquet_rows,
    with_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://internet/",
        "HTTP://A.EXAMPLE.NET/EN/",
    ),
    *(
        "http://example.net:80/en/",
        "http://example.net?/en/",
        "http://example.net./",
        "http://É.net/\U0010ffff#x",
    ),
    *(
        "a://b://example.com/de/",
        "http://notexample.net/en/",
        "x\n://y.org/fr/\nz",
        "http://.net/",
        "http://.net/",
    ),
]


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "block"))[-2:]


def test_deeply_nested_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            ["/", *rng.choices(["a", "/", "!", "\U0010ffff"], k=4)][: rng.randint(0, 5)]
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    invalid_rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("a", "/", None),
        ("a", "/#", "allow"),
        ("a", "/", "maybe"),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *("http://" + "".join(generate_host_and_path()) for _ in range(1500)),
        *["http://a.a/a"] * 700,
    ]
    urls_df = with_conflicting_columns(
        create_small_dataframe(spark, [(url,) for url in urls], "url string"),
        "HOST",
        "verdict",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        result = apply_url_rules(
            urls_df,
            create_small_dataframe(
                spark, [*rules, *invalid_rules, ("AB", None, "allow")], RULES_SCHEMA
            ),
            default="block",
        )
        actual = result.collect()
    expected = (
        (url, *reference_url_verdict(url, [*rules, ("ab", "", "allow")]))
        for url in urls
    )
    assert to_multiset(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ) == to_multiset(expected)
    assert (
        preserves_conflicting_columns(actual)
        and "Python" not in get_executed_plan(result)
        and "NestedLoop" not in get_executed_plan(result)
    )


def test_hot_key_is_spread_across_all_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("'hot' AS key", "id AS number")
    matched_df = with_matching_prefixes(
        skewed_df, spark.range(1).selectExpr("'h' AS key", "7 AS entry")
    )
    partition_counts = (
        matched_df.selectExpr("spark_partition_id() AS task", "stack")
        .groupBy("task", "stack")
        .count()
        .collect()
    )
    assert len(partition_counts) == 3 and all(
        stack == [7] and count < 1500 for _, stack, count in partition_counts
    )


def test_empty_tables(spark):
    urls_df = create_small_dataframe(spark, [("http://a/",)], "url string")
    rules_df = create_small_dataframe(spark, [("a", "/", "block")], RULES_SCHEMA)
    assert to_multiset(
        apply_url_rules(urls_df, rules_df.limit(0)).collect()
    ) == to_multiset([("http://a/", "a", "/", None, "allow")])
    assert apply_url_rules(urls_df.limit(0), rules_df).collect() == []


def test_url_verdicts_query_matches_reference_sql(spark, medium_dir, tmp_path):
    pages = read_parquet_rows(medium_dir, "pages") + [
        {"page_id": None, "url": url} for url in EDGE_CASE_URLS
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    assert_same_rows(
        url_verdicts(spark, str(tmp_path)), run_sql(URL_VERDICTS_SQL, tmp_path, "pages")
    )
