from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tickloom.llm.queries import URL_RULES
from tickloom.llm.url_filter import classify_urls

# All URLs in this file are synthetic.


def pages(rows):
    return with_conflicting_columns(frame(rows, "page_id long, url string"))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/X?q=/#": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://net/fr/\n1#top": ("net", "/fr/\n1", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://a.org" + "/x" * 5000: ("a.org", "/x" * 5000, None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = classify_urls(pages((None, url) for url in [*cases, *cases]), URL_RULES)
    assert_rows(result.select("host", "path", "rule", "verdict"), [*cases.values()] * 2)


def test_templates_propagate_labels_to_unlabelled_pages(spark, no_broadcasts):
    names = ["ash", "birch", "cedar", "dogwood", "elm", "fir", "gum", "hazel"]
    labelled = [
        *(
            (f"a.org/{section}/{name}", True)
            for section in ("tag", "topic")
            for name in names
        ),
        *((f"a.org/story/{n}.html", False) for n in range(20)),
        ("a.org/tag/feed/1", True),
        ("a.org/tag/feed/2", True),
        ("a.org/topic/feed/3", True),
        ("b.org/ad/1", True),
    ]
    expected = {
        "a.org/tag/ivy": ("/{tag..topic}/*", 17 / 18, "block"),
        # The tag and topic branches only have enough labels once they are merged.
        "a.org/topic/feed/77": ("/{tag..topic}/feed/{n}", 4 / 5, "block"),
        "a.org/story/999.html": ("/story/{n}.html", 1 / 22, "allow"),
        "b.org/ad/2": ("/*/*", 2 / 3, "allow"),
        "c.org/tag/ivy": ("/*/*", 1 / 2, "allow"),
    }
    rows = [
        (0, f"http://{url}", label)
        for url, label in [*labelled, *dict.fromkeys(expected).items()]
    ]
    result = classify_urls(
        frame(rows, "page_id long, url string, bad boolean"), [], F.col("bad")
    )
    actual = collect_rows(
        result.select(F.concat("host", "path"), "template", "purity", "verdict")
    )
    assert {url: tuple(rest) for url, *rest in actual if url in expected} == expected


def test_empty_input_returns_no_rows(spark):
    assert_rows(classify_urls(pages([]), URL_RULES), [])
