from __future__ import annotations

import hashlib
from itertools import count

import pytest
from depotwise.llm import recipe
from depotwise.llm.url_filter import apply_url_rules, create_rules_df
from depotwise.operators import joins
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    with_clashing_columns,
)

CASES = [
    (
        "s://a.b.Example.NET/en/1?x=/de/#y",
        "a.b.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("x://net/", "net", "/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net?to=/en/", "example.net", "", None, "allow"),
    ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("https://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", "allow"),
    ("a://b/c://example.com/de/", "b", "/c://example.com/de/", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        f"a://{'a.' * 9000}net{'/' * 9000}",
        f"{'a.' * 9000}net",
        "/" * 9000,
        "net/",
        "block",
    ),
]


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_edge_case_urls_with_and_without_broadcast_join(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    input_df = with_clashing_columns(
        pages(spark, [case[0] for case in CASES]), "host", "verdict"
    )
    rows = apply_url_rules(input_df, create_rules_df(spark, recipe.URL_RULES)).collect()
    assert to_multiset(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ) == to_multiset(CASES)
    assert_clashing_columns_kept(rows)


def test_rule_precedence_and_null_rule_fields(spark):
    rules = [
        ("block", "b.c", "/xy"),
        ("allow", "A.b.c", "/"),
        ("allow", "d", "/same"),
        ("block", "d", "/same"),
        ("allow", "e", None),
        ("allow", None, "/"),
        (None, "f", "/"),
    ]
    urls = ["s://a.b.c/xyz", "s://b.c/xyz", "s://d/same/", "s://e", "s://f/"]
    result_df = apply_url_rules(
        pages(spark, urls), create_rules_df(spark, rules), default="block"
    )
    assert [(row.rule, row.verdict) for row in sorted(result_df.collect())] == [
        ("a.b.c/", "allow"),
        ("b.c/xy", "block"),
        ("d/same", "block"),
        ("e", "allow"),
        (None, "block"),
    ]


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_prefix = {}
    for host in map("h{}".format, count()):
        colliding_host = host_by_prefix.setdefault(
            hashlib.sha256(f"{host}?/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    rules_df = create_rules_df(spark, [("block", colliding_host, "/")])
    result_df = apply_url_rules(
        pages(spark, [f"s://{host}/", f"s://{colliding_host}/"]), rules_df
    )
    assert {row.host: row.verdict for row in result_df.collect()} == {
        host: "allow",
        colliding_host: "block",
    }


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    assert (
        apply_url_rules(
            pages(spark, []), create_rules_df(spark, recipe.URL_RULES)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(pages(spark, ["s://a/"]), create_rules_df(spark, []))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages(spark, []), create_rules_df(spark, [("deny", "a", "/")]))
