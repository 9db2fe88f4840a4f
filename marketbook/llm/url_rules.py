"""Allow and block rules for URLs, by host and path, without joins.

A rule names a host, which covers its subdomains, and the beginning of a path; the
longest rule that fits decides.  Every URL is turned into the few keys that a fitting
rule could have, and Bloom filter cascades over all such keys of the corpus say
exactly which are rules.  URLs without a rule are judged by a second list, of hosts.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbook.llm.cascade import Cascade, build_cascade
from marketbook.session import materialize, run_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column, most_labels: int) -> Column:
    """The host and its parent domains of at most ``most_labels`` labels, as an array."""
    labels = F.size(F.split(host, r"\."))
    from_end = F.array(
        *(F.when(labels >= n, F.substring_index(host, ".", -n)) for n in range(1, most_labels + 1))
    )
    return F.when(host != "", F.array_compact(from_end)).otherwise(F.array().cast("array<string>"))


def _longest_first(keys: Column) -> Column:
    ranked = F.sort_array(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k"))))
    return F.transform(ranked, lambda x: x["k"])


def _first_listed(cascades: list[Cascade]):
    """Position of the first key of an array that any cascade lists, and which cascade."""

    @F.pandas_udf("at int, list int")
    def find(h1: pd.Series, h2: pd.Series) -> pd.DataFrame:
        sizes = h1.map(len).to_numpy(np.int64)
        at, which = np.full(len(sizes), -1), np.full(len(sizes), -1)
        if sizes.sum():
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            a, b = np.concatenate(h1.to_numpy()), np.concatenate(h2.to_numpy())
            hits = np.stack([c.has(a, b) for c in cascades])
            found = np.flatnonzero(hits.any(axis=0))[::-1]  # the first of a row is written last
            at[row[found]], which[row[found]] = place[found], hits[:, found].argmax(axis=0)
        return pd.DataFrame({"at": at, "list": which}).astype("int32")

    return find


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Verdict of every URL: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``rule`` (host and path as one text, such as ``example.com/en/``)
    and ``allow``; a rule given both ways allows.  The longest text wins, and of equally
    long ones the first in code point order.  ``blocked_hosts`` has ``host`` and
    covers subdomains; it decides where no rule fits, and all else is allowed.  A null
    URL, or one without ``://``, has an empty host and path and is allowed.
    """
    run = run_dir(pages.sparkSession, "urls")
    shape = (
        rules.select(F.substring_index("rule", "/", 1).alias("host"), "rule")
        .unionByName(blocked_hosts.select("host", F.lit(None).cast("string").alias("rule")))
        .agg(
            F.max(F.size(F.split("host", r"\."))).alias("labels"),
            F.collect_set(F.length("rule") - F.length("host")).alias("paths"),
        )
        .first()
    )
    host, path = F.col("host"), F.col("path")
    lengths = F.array(*map(F.lit, sorted({n for n in shape["paths"] if n}))).cast("array<int>")
    parts = pages.select(
        F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    )
    keys_of = lambda domain: F.transform(
        F.filter(lengths, lambda n: F.length(path) >= n), lambda n: F.concat(domain, F.left(path, n))
    )
    keyed = materialize(
        parts.withColumn("domains", _suffixes(host, shape["labels"] or 1)).withColumn(
            "keys", _longest_first(F.flatten(F.transform("domains", keys_of)))
        ),
        f"{run}/keys",
    )
    all_keys = materialize(keyed.select(F.explode("keys").alias("key")).distinct(), f"{run}/all-keys")
    all_domains = keyed.select("host", "domains").distinct().select(F.explode("domains").alias("key")).distinct()
    allowed = rules.where("allow").select(F.col("rule").alias("key"))
    blocked = rules.where("not allow").select(F.col("rule").alias("key"))
    by_rule = [build_cascade(x, all_keys, f"{run}/{k}") for k, x in (("allow", allowed), ("block", blocked))]
    by_host = [build_cascade(blocked_hosts.select(F.col("host").alias("key")), all_domains, f"{run}/hosts")]
    hashes = lambda keys: (
        F.transform(keys, lambda k: F.xxhash64(k)),
        F.transform(keys, lambda k: F.xxhash64(k, F.lit("second"))),
    )
    return (
        keyed.withColumn("_rule", _first_listed(by_rule)(*hashes("keys")))
        .withColumn("_host", _first_listed(by_host)(*hashes("domains")))
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            F.when(F.col("_rule.at") >= 0, F.get("keys", F.col("_rule.at"))).alias("rule"),
            F.when(F.col("_rule.list") == 0, "allow")
            .when(F.col("_rule.list") == 1, "block")
            .when(F.col("_host.at") >= 0, "block")
            .otherwise("allow")
            .alias("verdict"),
        )
    )


#: Words that, as a part of a host's name, tell what it is for.  Words that ordinary hosts
#: use as well, such as ``bet``, ``pharmacy`` or ``tracking``, count only in compounds.
#: A hyphen may be left out.
UNWANTED_WORDS = {
    "adult": (
        "adult", "camgirls", "erotic", "erotica", "escort", "escorts", "fetish", "hentai", "hookup", "hookups",
        "milf", "nude", "nudes", "porn", "porno", "sex", "sex-cam", "sex-cams", "sexy", "webcam-girls", "xxx",
    ),
    "gambling": (
        "bets", "betting", "bingo", "blackjack", "bookmaker", "bookmakers", "casino", "casinos", "gambling",
        "jackpot", "online-bet", "poker", "roulette", "slot-machines", "slots", "sports-bet", "sports-book",
    ),
    "advertising and tracking": (
        "ad-click", "ad-network", "ad-server", "ad-service", "ad-tech", "ad-tracker", "ad-tracking", "ads", "adserv",
        "adware", "adwords", "click-tracker", "click-tracking", "pop-ads", "pop-under", "pop-up-ads",
        "tracking-pixel", "web-bug",
    ),
    "pharmacy": (
        "canadian-pharmacy", "cheap-meds", "cialis", "discount-pharmacy", "kamagra", "levitra", "online-pharmacy",
        "phentermine", "pills", "tramadol", "viagra", "xanax",
    ),
    "spam": (
        "click-bait", "free-money", "get-rich", "link-farm", "make-money-fast", "malware", "payday-loan",
        "payday-loans", "phishing", "replica-watches", "spam", "warez",
    ),
}

#: Well-known hosts whose names need not say what they are for; each covers its subdomains.
UNWANTED_HOSTS = {
    "adult": (
        "chaturbate.com", "livejasmin.com", "onlyfans.com", "pornhub.com", "redtube.com", "stripchat.com",
        "xhamster.com", "xnxx.com", "xvideos.com", "youporn.com",
    ),
    "gambling": (
        "888.com", "bet365.com", "betfair.com", "betway.com", "bwin.com", "draftkings.com", "fanduel.com",
        "ladbrokes.com", "paddypower.com", "pokerstars.com", "unibet.com", "williamhill.com",
    ),
    "advertising and tracking": (
        "2mdn.net", "adnxs.com", "adsrvr.org", "amazon-adsystem.com", "casalemedia.com", "criteo.com", "criteo.net",
        "demdex.net", "doubleclick.net", "google-analytics.com", "googleadservices.com", "googlesyndication.com",
        "googletagmanager.com", "hotjar.com", "openx.net", "outbrain.com", "popads.net", "pubmatic.com",
        "quantserve.com", "rubiconproject.com", "scorecardresearch.com", "taboola.com",
    ),
}


def spam_hosts(
    pages: DataFrame,
    url_col: str = "url",
    words: Iterable[str] = tuple(chain.from_iterable(UNWANTED_WORDS.values())),
    known: Iterable[str] = tuple(chain.from_iterable(UNWANTED_HOSTS.values())),
) -> DataFrame:
    """Unwanted hosts of the corpus, one row each.

    These have one of ``words`` as a part of their name, or are one of the ``known``
    hosts or their subdomains.
    """
    host = F.col("host")
    named = rf"(^|[.-])({'|'.join(w.replace('-', '-?') for w in words)})([.-]|$)"
    listed = rf"(^|\.)({'|'.join(h.replace('.', '[.]') for h in known)})$"
    return pages.select(host_of(F.col(url_col)).alias("host")).distinct().where(host.rlike(named) | host.rlike(listed))
