import itertools

from tidewater.llm import url_filters

# made-up rules: nested in host and path, tied, and with null parts
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/a", "block"), ("com", "/d", "allow"),
         ("b.com", "/d", "allow"), ("b.com", "/d", "block"), (None, "/", "block"), ("com", None, "block")]
HOSTS = ["net", "example.net", "www.Example.NET", "badexample.net", "com", "b.com", "a.b.com", "b.com.org", "", "a..net"]
PATHS = ["", "/", "/en", "/en/", "/en/abc", "/d/e?x=/en/", "#/d", "/a://net/"]


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    stop = min([path.find(c) for c in "?#" if c in path], default=len(path))
    return rest[:end].lower(), path[:stop]


def judged(host, path):
    fits = [(len(h + p), v, h + p) for h, p, v in RULES if h and p and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (max(fits)[2], max(fits)[1]) if fits else (None, "allow")


def test_verdicts_equal_trying_every_rule(spark, tmp_path):
    urls = [f"https://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)]
    urls += [None, "", "example.net/en/", "://net/", "x\ny://net/", urls[0]]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_pages_job(spark, str(tmp_path), RULES).collect()}
    assert got == {i: (*split_url(u), *judged(*split_url(u))) for i, u in enumerate(urls)}


def test_no_urls_no_rules_and_clashing_columns(spark):
    urls = spark.createDataFrame([("a.net", "/", "mine", 1)], "host string, path string, rule string, key int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert url_filters.judge(urls.limit(0), rules).count() == 0
    assert url_filters.judge(urls, rules).first().asDict() == {"key": 1, "host": "a.net", "path": "/", "rule": "net/", "verdict": "block"}
    assert url_filters.judge(urls, rules.limit(0), "block").first().asDict() == {
        "key": 1, "host": "a.net", "path": "/", "rule": None, "verdict": "block"}
