"""URL rules against trying every rule on every URL."""

import re

from shoplens.llm.url_rules import BLOCK_PATTERNS, SITE_RULES, judge_urls, literal_tokens

URLS = [
    None, "", "no url", "http://example.com", "http://example.com/", "https://EXAMPLE.com/en/1?x=/fr/",
    "http://www.example.com/en/9", "http://a.www.example.com/en/", "http://notexample.com/en/2",
    "http://m.x.net/es/1", "http://m.x.net/fr", "http://m.x.net/fr/#top", "http://m.x.net/ES/1",
    "http://x.org/login/a", "http://x.org/mylogin/a", "http://x.org/search?q=1", "//x.net/es/",
    "http://x.org/tag/a/page/2", "http://x.org?u=http://y.net/es/", "http://x.org/wp-login.php",
    "http://example.com/casino/", "a\nb://x.net/es/", "http://x.org/login/a", "://net/es/",
]


def expected(url):
    m = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[2]), m[3]) if m else ("", "")
    best = max((r for r in SITE_RULES if m and (
        (host == r[1].split("/")[0] or host.endswith("." + r[1].split("/")[0]))
        and path.startswith("/" + r[1].split("/", 1)[1]))), key=lambda r: len(r[1]), default=None)
    rest = url[m.start(2):] if m else ""
    blocked = m and any(re.fullmatch("(?s)" + ".*".join(map(re.escape, p.split("*"))), rest)
                        for p in BLOCK_PATTERNS)
    return host, path, best and best[1], best[0] if best else "block" if blocked else "allow"


def test_every_url_gets_the_verdict_of_trying_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)],
                                  "page_id long, url string, rule string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
            for r in judge_urls(pages).collect()}
    assert rows == {i: expected(u) for i, u in enumerate(URLS)}
    assert judge_urls(pages.limit(0)).count() == 0


def test_only_whole_tokens_count():
    assert literal_tokens("*/login/*") == ["login"]
    assert literal_tokens("*ads*") == []
    assert literal_tokens("www.example.com/en/") == ["www", "example", "com", "en"]
