"""Test rule-based and model-based URL classification. All URLs are synthetic."""

import pytest

from footfall.llm.queries import URL_RULES, url_verdicts
from footfall.llm.url_filter import UrlModel, classify_urls
from tests.llm.corpus import assert_columns_preserved, table, with_conflicting_columns
from tests.support import get_physical_plan, collect_rows

PAGES_SCHEMA = "page_id long, url string"
BLOCK_ALL_MODEL = UrlModel({}, 5.0)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    long_path = "/" + "é1" * 50_000
    cases = {
        "http://A.COM/x?q=/en/": ("a.com", "/x", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "block"),
        "http://telecom/": ("telecom", "/", None, "block"),
        "x://example.com/en/#top": ("example.com", "/en/", "example.com/en/", "block"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://m.www.example.com/en/1": (
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", "block"),
        "?u=http://a.com:80/": ("a.com:80", "/", None, "block"),
        f"http://a.com{long_path}": ("a.com", long_path, "com/", "allow"),
        **dict.fromkeys(["a.com/", "", None], ("", "", None, "block")),
    }
    pages = with_conflicting_columns(
        table(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    classified_df = classify_urls(pages, BLOCK_ALL_MODEL, URL_RULES)
    assert_columns_preserved(
        classified_df, pages, "host", "path", "rule", "block_probability", "verdict"
    )
    actual = collect_rows(classified_df, "url", "host", "path", "rule", "verdict")
    assert len(actual) == 2 * len(cases) and set(actual) == {
        (url, *expected) for url, expected in cases.items()
    }


def test_starter_model_on_held_out_urls(spark, tmp_path):
    harmful_names = "grand-casino poker-bets pills-direct xxx-cams porn-hd popup-tracker spam-links warez-torrent viagra4u"
    benign_names = "town-hall cookbook physics-notes zeitung jardinage bird-watching opera xqzvt free-maps"
    rows = [
        (i, f"https://www.{name}.example.org/it/{i}")
        for i, name in enumerate(f"{harmful_names} {benign_names}".split())
    ]
    table(spark, [*rows, (99, None)], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    classified_df = url_verdicts(spark, str(tmp_path))
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "Exchange", "UDF")
    )
    verdicts = [
        verdict for _, verdict in collect_rows(classified_df, "page_id", "verdict")
    ]
    # The starter training set is small: the model misses one of the nine harmful URLs but has no false positives.
    assert verdicts[:9].count("block") >= 8 and verdicts[9:] == ["allow"] * 10


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="allowed and blocked"):
        UrlModel.fit(
            table(
                spark,
                [("http://a.test/", True), (None, False)],
                "url string, blocked boolean",
            )
        )


def test_empty_input(spark):
    assert (
        classify_urls(table(spark, [], PAGES_SCHEMA), BLOCK_ALL_MODEL).collect() == []
    )
