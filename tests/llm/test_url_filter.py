"""Test URL filtering, where explicit rules override learned path templates. All hostnames are fictitious."""

import pytest
from pyspark.sql import functions as F

from tests.builders import write_tables
from tests.llm.corpus import (
    collect_sorted,
    generate_low_quality_text,
    generate_prose,
    table,
)
from txnrisk.llm import jobs
from txnrisk.llm.url_filter import UrlRule, filter_urls, is_low_quality_page

PARSED = {
    "http://A.Example.NET/en/Page?q=/de/#x": (
        "a.example.net",
        "/en/Page",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?x=/": ("example.net", "", None, "allow"),
    "https://example.com/de/1#a?b": (
        "example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "https://ÉCOLE.org/fr/a\nb": ("École.org", "/fr/a\nb", "org/fr/", "allow"),
    "x://planet/?to=http://a.net/": ("planet", "/", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("urls", [[*PARSED, None], []], ids=["odd urls", "empty table"])
def test_parses_urls_and_applies_rules(spark, tmp_path, urls):
    pages = table(spark, enumerate(urls), "page_id long, url string")
    pages = pages.withColumns(
        {"html": F.lit(None).cast("string"), "host": F.lit("clash")}
    )
    rows = collect_sorted(
        jobs.url_verdicts(spark, write_tables(tmp_path, pages=pages)), "page_id"
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        PARSED[url] for url in urls
    ]


def test_templates_generalise_to_unlabelled_urls(spark):
    labelled_urls = [
        *(
            (f"shop.test/{section}/story-{'xyz'[n % 3]}{n}", n == 0)
            for section in ("news", "blog")
            for n in range(20)
        ),
        *(
            (f"shop.test/{section}/{n}", False)
            for section in ("help", "team", "jobs")
            for n in range(30)
        ),
        *((f"shop.test/tag/{generate_prose(n, 1)}", n > 0) for n in range(25)),
        *((f"spam.test/{n:032x}", True) for n in range(30)),
        ("tiny.test/page", True),
    ]
    expected = {
        "shop.test/tag/never-seen": ("/tag/*", "block"),
        "shop.test/tag/pardoned": ("/tag/*", "allow"),
        "shop.test/news/77": ("/*/*", "allow"),
        "shop.test/blog/other": ("/*/*", "allow"),
        "spam.test/123e4567-e89b-12d3-a456-426614174000/": ("/{id}", "block"),
        "tiny.test/other": ("/*", "allow"),
        "unknown.test" + "/tag" * 5_000: ("/*", "allow"),
    }
    rows = [*((url, None) for url in expected), *labelled_urls]
    page_rows = (
        (page_id, f"https://{url}", is_bad)
        for page_id, (url, is_bad) in enumerate(rows)
    )
    pages = table(spark, page_rows, "page_id long, url string, bad boolean")
    rules = [UrlRule("allow", "shop.test", "/tag/pardoned")]
    results = collect_sorted(filter_urls(pages, F.col("bad"), rules), "page_id")
    assert len(results) == len(rows)
    assert [(row.template, row.verdict) for row in results[: len(expected)]] == list(
        expected.values()
    )


def test_templates_split_at_any_path_depth(spark, any_slicing):
    deep_path, very_deep_path = "/x" * 8, "/y" * 2_000
    cases = [
        ("rare.test" + "/z" * depth, None, "/*", "allow") for depth in (9, 12, 5_000)
    ]
    for slug in "ghijklmnopqrstuvwxyz":
        for section, is_bad, verdict in (
            ("spam", True, "block"),
            ("news", False, "allow"),
        ):
            cases += [
                (
                    f"ninth.test{deep_path}/{section}/{slug}",
                    is_bad,
                    f"{deep_path}/{section}/*",
                    verdict,
                ),
                (
                    f"pooled.test{deep_path}/{slug}/{section}",
                    is_bad,
                    f"{deep_path}/*/{section}",
                    verdict,
                ),
                (
                    f"abyss.test{very_deep_path}/{section}{deep_path}/7",
                    is_bad,
                    f"{very_deep_path}/{section}{deep_path}/{{n}}",
                    verdict,
                ),
            ]
    cases.append(
        (f"abyss.test{very_deep_path[:60]}", None, very_deep_path[:60], "allow")
    )
    page_rows = (
        (page_id, f"https://{url}", is_bad)
        for page_id, (url, is_bad, *_) in enumerate(cases)
    )
    pages = table(spark, page_rows, "page_id long, url string, bad boolean")
    results = collect_sorted(filter_urls(pages, F.col("bad")), "page_id")
    assert [(row.template, row.verdict) for row in results] == [
        case[2:] for case in cases
    ]


def test_job_computes_smoothed_bad_rates_from_label_table(spark, tmp_path):
    urls = [
        f"http://a.test/{section}/{n}" for section in ("ads", "news") for n in range(20)
    ] + ["http://b.test/"] * 4
    labels = [(n, n < 18 or n == 40) for n in range(44) if n != 39] + [
        (0, False),
        (99, True),
        (39, None),
    ]
    pages = table(spark, [*enumerate(urls), (43, urls[43])], "page_id long, url string")
    input_dir = write_tables(
        tmp_path,
        pages=pages,
        judged=table(spark, labels, "page_id long, is_bad boolean"),
    )
    rows = collect_sorted(jobs.url_verdicts(spark, input_dir, "judged"), "page_id")

    def smooth_rate(n_bad, n_labelled, prior):
        return (n_bad + 5 * prior) / (n_labelled + 5)

    host_a_rate = smooth_rate(18, 39, 19 / 44)
    host_b_rate = smooth_rate(1, 5, 19 / 44)
    expected_rates = (
        [smooth_rate(18, 20, host_a_rate)] * 20
        + [smooth_rate(0, 19, host_a_rate)] * 20
        + [smooth_rate(1, 5, host_b_rate)] * 5
    )
    assert [row.bad_share for row in rows] == pytest.approx(expected_rates)
    assert [row.verdict for row in rows] == ["block"] * 20 + ["allow"] * 25


def test_block_takes_precedence_among_rules_of_equal_length(spark):
    pages = table(spark, [(1, "http://a.test/x/")], "page_id long, url string")
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/x/")]
    assert filter_urls(pages, F.lit(False), rules).select(
        "rule", "verdict"
    ).collect() == [("test/x/", "block")]


def test_low_quality_pages_are_labelled_bad(spark):
    styled_html = "<style>#a{} #b{}</style>" * 50 + generate_prose(2, 20)
    bodies = [
        generate_prose(1, 100),
        styled_html,
        *(generate_low_quality_text(seed, 100) for seed in range(4)),
        "",
        None,
    ]
    pages = table(spark, enumerate(bodies), "page_id long, html string").withColumn(
        "bad", is_low_quality_page()
    )
    assert [row.bad for row in collect_sorted(pages, "page_id")] == [
        False,
        False,
        True,
        True,
        True,
        True,
        None,
        None,
    ]
