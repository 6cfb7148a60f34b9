import random

import pyarrow.parquet as pq

from streetmill.llm import queries, queries_sql
from streetmill.llm.url_filter import apply_url_rules
from tests.llm.corpora import run_sql, table, with_conflicting_columns
from tests.support import assert_same_rows

RULES_SCHEMA = "verdict string, host string, path string"

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.com/en/a?x=/b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x?y://É.net/fr/\n://z", "É.net", "/fr/\n://z", "net/fr/", "block"),
    ("://net/es/" + "a/" * 50_000, "net", "/es/" + "a/" * 50_000, "net/es/", "block"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        table(spark, "url string, verdict int", [(case[0], 7) for case in CASES])
    )
    actual = apply_url_rules(pages_df, table(spark, RULES_SCHEMA, queries.URL_RULES))
    assert actual.columns == [*pages_df.columns, "host", "path", "rule"]
    assert_same_rows(actual.select("url", "host", "path", "rule", "verdict"), CASES)


def test_prefix_collisions_ties_and_invalid_rules_without_broadcast(spark, as_if_large):
    rng = random.Random(0)

    def random_location():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))]
        )

    rules = [(rng.choice(["allow", "block"]), *random_location()) for _ in range(120)]
    locations = [random_location() for _ in range(300)] + [("a.b", "/x")] * 150
    expected = []
    for host, path in locations:
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, "block", None))
        expected.append((host, path, rule, verdict))
    rules = [(verdict, host.upper(), path or None) for verdict, host, path in rules]
    rules += [
        (None, "a", "/"),
        ("maybe", "b", "/"),
        ("allow", None, "/"),
        ("allow", "", ""),
    ]
    pages_df = with_conflicting_columns(
        table(
            spark, "url string", [(f"http://{host}{path}",) for host, path in locations]
        )
    )
    actual = apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, rules), default="block", prefix_bytes=1
    )
    assert_same_rows(actual.select("host", "path", "rule", "verdict"), expected)


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, "url string", []),
            table(spark, RULES_SCHEMA, queries.URL_RULES),
        ).collect()
        == []
    )
    actual = apply_url_rules(
        table(spark, "url string", [("a://b/c",)]), table(spark, RULES_SCHEMA, [])
    )
    assert_same_rows(actual, [("a://b/c", "b", "/c", None, "allow")])


def test_query_on_sample(spark, sample_dir):
    expected = run_sql(
        queries_sql.PAGE_VERDICTS, pages=pq.read_table(f"{sample_dir}/pages.parquet")
    )
    assert_same_rows(queries.page_verdicts(spark, sample_dir), expected)
