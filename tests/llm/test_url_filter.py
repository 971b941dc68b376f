"""URL rules, and a model that tells unwanted hosts it hasn't seen. All URLs are made up."""

from farebox.llm.url_filter import example_urls, judge_urls, train_url_model, with_host_and_path


def test_hosts_paths_and_rules(spark):
    urls = {
        1: "https://A.Example.NET/en/x?q=1",
        2: "http://example.net/de/",
        3: "http://notexample.com/de/1",
        4: "http://m.example.com/de/1#top",
        5: "http://x.org/fr/",
        6: "http://x.org?/fr/",
        7: "no scheme",
        8: None,
        9: "http://net/",
        10: "http://a.net",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, rule string")
    parts = {r.page_id: (r.host, r.path) for r in with_host_and_path(pages).collect()}
    assert parts[1] == ("a.example.net", "/en/x") and parts[6] == ("x.org", "") and parts[7] == parts[8] == ("", "")
    hosts = [("news", False), ("weather", False), ("library", False), ("recipes", False), ("casino-night", True), ("royal-casino", True), ("pills-shop", True), ("cheap-pills", True)]
    labelled = spark.createDataFrame([(f"{h}{i}.example.com", f"/{i}", b) for h, b in hosts for i in range(10)], "host string, path string, blocked boolean")
    model = train_url_model(labelled)
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, model).collect()}
    assert found[1] == ("example.net/en/", "allow") and found[2] == ("net/", "block") and found[4] == ("example.com/de/", "block")
    assert found[5] == ("org/fr/", "allow") and found[9] == ("net/", "block") and {found[i][0] for i in (3, 6, 7, 8, 10)} == {None}
    unseen = spark.createDataFrame([(1, "http://casinopills.example.com/a"), (2, "http://weathernews.example.com/a")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(unseen, model).orderBy("page_id").collect()] == ["block", "allow"]
    assert judge_urls(unseen.limit(0), model).count() == 0


def test_model_from_the_examples_judges_hosts_that_are_not_among_them(spark):
    unwanted = "casinoworld pokerroom pillshop sexcams adultshop freeslot loans4you betting-odds lotto-prize xxxpics cheapviagra spamlinks".split()
    ordinary = "newspaper librarian museumsnight gardeners schoolbooks weathermap mountaineer musicians footballer cookery townhistory travellers".split()
    examples = example_urls(spark)
    names = {r.host.split(".example")[0].split(".")[-1] for r in examples.collect()}
    assert not names & {*unwanted, *ordinary}
    hosts = [(i, f"https://{h}.example.com/en/{i}") for i, h in enumerate(unwanted + ordinary)]
    # A repeated row changes nothing.
    model = train_url_model(examples.union(examples))
    judged = judge_urls(spark.createDataFrame(hosts, "page_id long, url string"), model, ()).collect()
    blocked = {r.page_id for r in judged if r.verdict == "block"}
    assert len(blocked) >= len(unwanted) * 0.6 and not blocked & set(range(len(unwanted), len(hosts)))
