"""Tests for URL rules and the underlying digest array. All hosts are fictional and are never contacted."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from roadpulse.llm import digest_array
from roadpulse.llm.digest_array import DigestArray
from roadpulse.llm.jobs import URL_RULES, url_verdicts
from roadpulse.llm.url_filter import UrlRules, read_hosts, with_url_verdict
from tests.event_log import event_log
from tests.llm.corpora import sort_rows

RULE_SCHEMA = "host string, path string, verdict string"

URL_FILTER_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/X?q=/de/#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("://net/", "net", "/", "net/", "block"),
    ("x://planet/\n", "planet", "/\n", None, "allow"),
    ("x://É.org/fr/a://b.net/", "É.org", "/fr/a://b.net/", "org/fr/", "allow"),
    ("x://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://www.spam.org", "www.spam.org", "", None, "block"),
    ("x://spam.org:8080/a", "spam.org:8080", "/a", None, "block"),
    ("x://guest@Spam.org.", "guest@spam.org.", "", None, "block"),
    ("x://spam.org@example.org/", "spam.org@example.org", "/", None, "allow"),
    ("x://www.spam.org/fr/", "www.spam.org", "/fr/", "org/fr/", "allow"),
    (
        f"x://{'a.' * 50_000}net/{'b/' * 50_000}",
        "a." * 50_000 + "net",
        "/" + "b/" * 50_000,
        "net/",
        "block",
    ),
]


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = UrlRules.build(spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    blocklist = UrlRules.blocking(
        make_urls_df(spark, ["SPAM.org", "spam.org", None, ""])
    )
    conflicting_columns_df = make_urls_df(
        spark, [row[0] for row in URL_FILTER_CASES] * 2
    ).withColumns(dict.fromkeys(["host", "rule"], lit(1)))
    verdicts_df = with_url_verdict(conflicting_columns_df, rules, blocklist).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert sort_rows(verdicts_df.collect()) == sort_rows(URL_FILTER_CASES * 2)


def test_block_rule_wins_ties_and_empty_rule_set_allows_all(spark):
    tied_rules = [
        ("a.b", "/", "allow"),
        ("b", "/cd", "block"),
        ("b", "/cd", "allow"),
        ("b", None, None),
    ]
    for rules, expected in (tied_rules, ("b/cd", "block")), ([], (None, "allow")):
        verdicts_df = with_url_verdict(
            make_urls_df(spark, ["x://a.b/cde"]),
            UrlRules.build(spark.createDataFrame(rules, RULE_SCHEMA)),
        )
        assert verdicts_df.select("rule", "verdict").first() == expected


def test_blocklist_supports_plain_list_and_hosts_file_formats(spark, tmp_path):
    blocklist_path = tmp_path / "blocklist.txt"
    blocklist_path.write_text(
        "# about e.test\n\na.test\r\n0.0.0.0\tb.test c.test. # and d.test\n"
    )
    assert sorted(
        row.host for row in read_hosts(spark, str(blocklist_path)).collect()
    ) == ["a.test", "b.test", "c.test"]

    pages = [
        (page_id, f"http://www.{name}.test/") for page_id, name in enumerate("abcde")
    ]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts_df = url_verdicts(spark, str(tmp_path), str(blocklist_path)).orderBy(
        "page_id"
    )
    assert [row.verdict for row in verdicts_df.collect()] == ["block"] * 3 + [
        "allow"
    ] * 2


def test_rejects_invalid_rules_and_oversized_lists(spark):
    with pytest.raises(ValueError, match="2 rules"):
        UrlRules.build(
            spark.createDataFrame(
                [("a", "b", "block"), ("a", "/", "maybe")], RULE_SCHEMA
            )
        )
    with pytest.raises(ValueError, match="allowed"):
        DigestArray.build(make_urls_df(spark, ["x" * 100]), max_bytes=100)


def test_digest_array_membership_is_exact_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(digest_array, "_BYTES_PER_CHUNK", 200_000)
    array = DigestArray.build(
        spark.range(0, 90_000, 3).selectExpr("concat('hôst-', id)")
    )
    assert (
        array.contains([f"hôst-{i}" for i in range(90_000)]).tolist()
        == [True, False, False] * 30_000
    )


@pytest.mark.parametrize("mounted", ["file:", "other:"], ids=["in place", "copied"])
def test_shards_are_written_and_searched_on_executors(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(digest_array, "_BYTES_PER_CHUNK", 200_000)
    monkeypatch.setattr(digest_array, "_MOUNTED", mounted)
    with event_log(spark, tmp_path) as log:
        rules = UrlRules.blocking(
            spark.range(0, 60_000, 3).selectExpr("concat(id, '.test')")
        )
    assert log.n_bytes_written() > 20_000 * 16
    verdicts_df = with_url_verdict(
        spark.range(60_000).selectExpr("id", "concat('http://', id, '.test/') AS url"),
        rules,
    )
    assert verdicts_df.where("(verdict = 'block') != (id % 3 = 0)").isEmpty()


def test_digest_array_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: length(column).cast("long"))
    monkeypatch.setattr(
        DigestArray,
        "_digests",
        staticmethod(lambda strings: np.array(list(map(len, strings)))),
    )
    array = DigestArray.build(make_urls_df(spark, ["aa", "bb", "c"]))
    assert array.contains(["bb", "cc", "aa", "d", "ccc"]).tolist() == [
        True,
        False,
        True,
        False,
        False,
    ]
