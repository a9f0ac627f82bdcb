"""URL verdicts against a rule-by-rule search, on made-up urls that include malformed ones."""

from urllib.parse import urlsplit

from citysense.llm.url_rules import judge_urls, rule_table

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"),
         ("com", "", "block"), ("example.com", "/de/", "allow"), ("org", "/fr/", "allow")]
URLS = ["http://example.net/en/1", "https://A.example.NET/en/x?q=1", "http://a.example.net/fr", "http://b.net",
        "http://b.net/", "http://notexample.net/en/", "http://example.com/de/2#f", "http://example.com?x=/de/", "ftp://com",
        "http://x.org/fr/", "http://x.org/FR/", "no scheme", "", None, "://", "http:///path", "http://example.net/en/1",
        "http://net.example/", "http://..net/", "http://É.net/é", "http://" + "a." * 500 + "net/" + "p" * 50_000]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:end], rest[end:]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_every_url_gets_its_longest_rule(spark):
    rows = spark.createDataFrame([(n, u, "extra") for n, u in enumerate(URLS)], "id long, url string, Host string")
    judged = judge_urls(rows, rule_table(spark, RULES), buckets=7)
    assert judged.columns == ["id", "url", "host", "path", "rule", "verdict"]
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert got == {n: expected(u) for n, u in enumerate(URLS)}
    assert urlsplit(URLS[0]).hostname == got[0][0]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), rule_table(spark, RULES)).count() == 0
