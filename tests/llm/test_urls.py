"""Rules are applied by their longest fit, and free addresses by which kind they resemble."""

import random
import string

from civicflow.llm import queries, urls


def judge(spark, addresses):
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    return {r["page_id"]: r for r in urls.judge_urls(pages, queries.URL_RULES).collect()}


def test_hosts_paths_and_rules(spark):
    cases = [
        ("HTTP://Www.Example.NET/en/x?y#z", "www.example.net", "/en/x", "example.net/en/", "allow"),
        ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("x://a.example.com/de/1", "a.example.com", "/de/1", "example.com/de/", "block"),
        ("x://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"),
        ("x://b.net", "b.net", "", None, None),
        ("x://b.org?/fr/", "b.org", "", None, None),
        ("no scheme", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None), ("a://", "", "", None, None),
    ]
    got = judge(spark, [c[0] for c in cases])
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert verdict in (None, got[i]["verdict"]) and got[i]["verdict"] in ("allow", "block")


def test_free_addresses_follow_their_likeness(spark):
    good = [f"https://news-{i % 7}.library.org/fr/article-{i}" for i in range(80)]
    bad = [f"https://cheap-pills-{i % 7}.spam.net/buy/{i}" for i in range(80)]
    got = judge(spark, good + bad + ["https://news-3.library.io/fr/article-9", "https://cheap-pills-4.spam.io/buy/9", "z://" + "long" * 5000])
    assert (got[160]["verdict"], got[161]["verdict"]) == ("allow", "block") and got[160]["rule"] is None


def test_without_training_addresses(spark):
    assert judge(spark, ["https://a.io/x"])[0]["verdict"] == "allow"
    assert judge(spark, ["https://a.io/x"] * 3)[2]["verdict"] == "allow"


def test_all_contexts_count(spark):
    """A rare kind of address keeps its long contexts beside very many n-grams of the other kind.  All addresses are made up."""
    rng = random.Random(4)
    rejected = [f"{''.join(rng.choices(string.ascii_lowercase, k=60))}.net/" for _ in range(1500)]
    accepted = ["qzxjv.org/fr/"]
    pages = spark.createDataFrame([(u, int("org" in u), int("net" in u)) for u in rejected + accepted],
                                  "address string, accepted int, rejected int")
    ratios = {r["gram"]: r["ratio"] for r in urls.log_ratios(pages).collect()}
    assert len(ratios) > 50_000 and ratios["qzxjv"] > 0.5
