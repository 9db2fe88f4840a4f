import random
import re

import numpy as np
import pytest

from marketbook.llm import cascade as C
from marketbook.llm import url_rules as U
from marketbook.session import run_dir


def test_membership_is_exact_over_the_universe(spark):
    rng = random.Random(8)
    keys = [f"k{i}" for i in range(30_000)]
    listed = set(rng.sample(keys, 700)) | {"unseen"}
    frame = lambda x: spark.createDataFrame([(k,) for k in x] + [(None,)], "key string")
    made = C.build_cascade(frame(listed), frame(keys + keys[:50]), run_dir(spark, "test"))
    assert len(made.levels) > 1
    h = frame(keys).where("key is not null")
    pairs = h.selectExpr("key", "xxhash64(key) h1", "xxhash64(key, 'second') h2").toPandas()
    has = made.has(pairs["h1"].to_numpy(), pairs["h2"].to_numpy())
    assert {k for k, yes in zip(pairs["key"], has) if yes} == listed - {"unseen"}
    nothing = C.build_cascade(frame([]), frame(keys[:9]), run_dir(spark, "test"))
    assert not nothing.has(np.array([1]), np.array([2])).any()
    with pytest.raises(ValueError, match="do not fit"):
        C.build_cascade(frame(listed), frame(keys), run_dir(spark, "test"), max_keys=10)


RULES = [("com/", True), ("example.com/en/", False), ("www.example.com/en/", True), ("net/es", False), ("b.net/", True)]
BLOCKED = ["spam.org", "x.y.z.example.com"]
URLS = [
    None,
    "",
    "no scheme/en/",
    "http://example.com/en/1",
    "HTTP://WWW.Example.COM/en/1?x=/es/",
    "https://a.www.example.com/en/",
    "https://com",
    "https://com/",
    "https://notexample.com/en/",
    "https://q.net/es2#top",
    "https://q.net?/es2",
    "https://b.net/es/1",
    "https://sub.spam.org/en/",
    "https://myspam.org",
    "https://x.y.z.example.com",
    "https://a://b/c",
    "http://é.net/es\n/2",
    "http://" + "a." * 3000 + "net/es",
]


def plain(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    raw = re.match(r"[^/?#]*", rest)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), raw)
    path = re.match(r"[^?#]*", rest[len(raw) :])[0]
    under = lambda h: host == h or host.endswith("." + h)
    fits = [(-len(r), r, ok) for r, ok in RULES if under(r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    if fits:
        _, rule, ok = min(fits)
        return host, path, rule, "allow" if ok else "block"
    return host, path, None, "block" if any(map(under, BLOCKED)) else "allow"


def test_longest_rule_wins_and_hosts_decide_the_rest(spark):
    pages = spark.createDataFrame([(i, u, "h", "k") for i, u in enumerate(URLS)], "page_id long, url string, host string, keys string")
    rules = spark.createDataFrame(RULES, "rule string, allow boolean")
    hosts = spark.createDataFrame([(h,) for h in BLOCKED], "host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in U.judge_urls(pages, rules, hosts).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS)}
    assert U.judge_urls(pages.limit(0), rules.limit(0), hosts.limit(0)).collect() == []


def test_spam_words_are_whole_parts_of_a_name(spark):
    urls = ["http://cheap-pills.example.com/a", "http://spam.org", "http://spammer.org", "http://pokerface.de", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.host for r in U.spam_hosts(pages).collect()} == {"cheap-pills.example.com", "spam.org"}


def test_every_kind_of_unwanted_host_is_found(spark):
    unwanted = [
        "hentai.example.org",
        "xxx-videos.example.com",
        "www.betting-tips.example.net",
        "sportsbook.example.com",
        "ads.example.com",
        "adserver.example.org",
        "stats.g.doubleclick.net",
        "bet365.com",
        "online-pharmacy.example.com",
        "phishing.example.net",
    ]
    wanted = ["essex.example.org", "pharmacy.example.edu", "tracking.example.com", "bet.com", "mybet365.com", "uploads.example.com"]
    pages = spark.createDataFrame([(f"https://{h}/a",) for h in unwanted + wanted], "url string")
    assert {r.host for r in U.spam_hosts(pages).collect()} == set(unwanted)
