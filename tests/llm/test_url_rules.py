"""URL rules against a plain version.  All hosts are made up."""

import random
import re
from collections import Counter

from windowtide.llm import url_rules


def plain_verdict(url: str | None, rules: dict[str, str]) -> tuple:
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = []
    for rule in rules:
        name, slash, rest = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
            fitting.append((len(rule), len(name), rule))
    best = max(fitting)[2] if fitting else None
    return host, path, best, rules.get(best, "allow")


def made_up_urls(n: int) -> list[str | None]:
    rng = random.Random(8)
    odd = [None, "", "no scheme", "http://", "http://net", "HTTP://A.B.NET/en/", "x://net?/en/", "x://e.net#/en/", "a://b://c/", "x://.net/", "x://net./",
           "x://me@b.net:80/en/x", "x://É.b.net/en", "http://" + "a." * 900 + "net/en/", "x://b.net/" + "long/" * 3000, "x://xnet/en/", "x://b.net/en\n/"]
    return odd + [f"http{'s' * rng.randint(0, 1)}://{'.'.join(rng.choices(['a', 'b', 'B', 'net', 'com'], k=rng.randint(1, 5)))}"
                  f"{rng.choice(['', '/', '/en', '/en/', '/en/a/b', '/de/', '/?q=/en/', '#'])}" for _ in range(n)] + ["http://hot.b.net/en/a"] * n


def test_rules_equal_plain_version(spark, monkeypatch):
    rules = {"net/": "block", "b.net/en/": "allow", "b.net/en/a": "block", "a.b.net/": "block", "com": "block", "a.com/de/": "allow", "hot.b.net/e": "block"}
    urls = made_up_urls(700)
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, range int")
    listed = spark.createDataFrame([*rules.items(), ("net/", "allow"), ("", "block"), ("x.net/", None), (None, "block")], "rule string, verdict string")
    expected = Counter((i, *plain_verdict(u, rules)) for i, u in enumerate(urls))
    for characters in (url_rules.CUT_CHARS, 3):
        monkeypatch.setattr(url_rules, "CUT_CHARS", characters)
        assert Counter(map(tuple, url_rules.judge_urls(pages, listed).collect())) == expected
    assert {r["verdict"] for r in url_rules.judge_urls(pages, listed.limit(0), default="block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), listed).count() == 0


def test_stack_holds_nested_rules_only():
    stack = url_rules.Stack()
    for key in ("com.", "com.a.", "com.b."):
        stack.add(key, "/", "block")
    assert stack.longest("/x") == ("com.b.", "/", "block")
    stack.reach("com.c.")
    assert stack.longest("/x") == ("com.", "/", "block") and stack.longest("") is None
    stack.reach("net.")
    assert stack.longest("/x") is None
