"""Fingerprints, pages and toxicity."""

import math
import random

from pyspark.sql import functions as F

from keyword_pulse.llm import fingerprints, pages, toxicity
from tests.llm.rows import documents, empty, prose


def test_likeness_follows_the_share_of_common_shingles(spark):
    rng = random.Random(8)
    rows = []
    for part in (0.0, 0.5, 0.8, 1.0):
        words = prose(rng, 2000).split()
        cut = int(len(words) * part)
        rows.append((" ".join(words), " ".join(words[:cut] + prose(rng, len(words) - cut).split())))
    made = fingerprints.add_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "x", "b": "y"}, ["a", "b"])
    for r in made.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect():
        one, other = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (r.a.split(), r.b.split()))
        assert abs(r.near - len(one & other) / len(one | other)) < 0.1


def test_fingerprints_of_odd_documents(spark):
    made = fingerprints.add_fingerprints(documents(spark), {"text": "print"}, ["doc_id", "text", "fingerprint"]).collect()
    by_text = {}
    for r in made:
        assert len(r["print"]) == fingerprints.BINS and by_text.setdefault(r.text or "", r["print"]) == r["print"]
    assert by_text[""] == "0" * fingerprints.BINS
    assert fingerprints.add_fingerprints(empty(spark), {"text": "print"}, ["doc_id"]).count() == 0


def test_main_text_of_a_marked_article():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><article>no</article>";</script></head><body><nav><ul><li>menu</ul></nav>
    <header>site</header><!-- <p>no</p> --><div class="ad">buy</div><article><h1>A &amp;  B</h1><p><b>one<br><p>t<i>w</i>o &lt;3
    <p hidden>no<div id='cookie-notice'><p>no</div><blockquote>3 < 4</blockquote><section class="comments">no</section></article><footer>&copy;"""
    assert pages.main_text(page, set()) == "A & B\none\ntwo <3\n3 < 4"
    assert pages.main_text("", set()) == "" and pages.main_text("just text &am", set()) == "just text &am"
    assert pages.main_text("<p>a<script>never closed", set()) == "a" and pages.main_text("<" * 50_000, set()).startswith("<")


def test_marks_never_take_the_article():
    for page in ('<div class="content-sidebar-wrap"><main><article>story</article></main></div>',
                 '<div class="sidebar"><article>story</article></div>', '<article class="has-sidebar promo">story</article>',
                 '<div id=menu><main>story</main></div><div class="wide AD">buy</div>',
                 '<article>story</article><div class="related"><article>more</article></div>'):
        assert pages.main_text(page, set()) == "story"
    inside = """<article><h2 id="search-engines">a</h2><h2 id="search">b</h2><section id="related-work">c</section><p title="a hidden gem">d</p>
    <p data-x="style=display:none">e</p><p class=hidden-gem>f</p><p HIDDEN>no</p><p style='color:red; display: none'>no</p><p class='x share'>no</p></article>"""
    assert pages.main_text(inside, set()) == "a\nb\nc\nd\ne\nf"


def test_stray_quotes_take_no_text():
    for page, text in (('<p title="5" tall">text "quoted" more</p>', 'text "quoted" more'), ("<p><a title=O'Brien>Don't</a> go</p>", "Don't go"),
                       ('<p title = "a > b" id=\'x>y\'>c</p>', "c"), ('<p title="never closed>a</p>b', "a\nb")):
        assert pages.main_text(page, set()) == text


def test_hidden_and_marked_elements_inside_a_line_go():
    for inline in ("<span hidden>no</span>", '<span style="display:none">no <span>no</span> no</span>', '<span class="ad">no</span>',
                   '<a class="share" href="/x">no<br>no</a>', '<a class="share"><div>no</div>no</a>', "<img class=ad>"):
        assert pages.main_text(f"<div>a {inline} b</div><p>c</p>", set()).split() == ["a", "b", "c"]
    assert pages.main_text("<div><p>a <b hidden>never closed</p><p>b</p></div>", set()) == "a\nb"
    assert pages.main_text('<span class="sidebar"><article>story</article></span>', set()) == "story"
    assert pages.main_text('<pre>x = 1 <span class="token comment"># one</span></pre>', set()) == "x = 1 # one"


def test_site_template_goes_and_quoted_paragraphs_stay(spark):
    plain = [(i, "https://a.example/x", f"<body><div><p>Welcome to our site</p><p>Call us</p></div><p>story {i}</p></body>", "x") for i in range(12)]
    marked = [(100 + i, "http://u@B.example:80/", f"<main><p>a saying</p><p>story {i}</p></main>", "x") for i in range(12)]
    odd = [(200, None, None, "x"), (201, "https://c.example", "<div><p>Welcome to our site</p></div>", "x"), (201, "https://c.example", "", "x"), (None, "", "<p>q", "x")]
    table = spark.createDataFrame(plain + marked + odd, "page_id long, url string, html string, host string")
    found = {(r.page_id, r.text) for r in pages.extract_main_text(table).collect()}
    assert found == ({(i, f"story {i}") for i in range(12)} | {(100 + i, f"a saying\nstory {i}") for i in range(12)}
                     | {(200, ""), (201, "Welcome to our site"), (201, ""), (None, "q")})
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_template_goes_from_articles_and_teasers_never_replace_the_story(spark):
    notice = [(i, "https://a.example", f"<article><h1>title {i}</h1><div><p>Write to our editors</p></div><p>story {i}</p></article>") for i in range(12)]
    teasers = [(100 + i, "https://b.example", f"<div><p>a story of some length {i}</p></div><div><article>read on</article><article>look</article></div>")
               for i in range(12)]
    single = [(200, "https://c.example", "<div><p>a story of some length</p></div><article>read on</article>")]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(notice + teasers + single, "page_id long, url string, html string")).collect()}
    assert found == ({i: f"title {i}\nstory {i}" for i in range(12)} | {100 + i: f"a story of some length {i}" for i in range(12)}
                     | {200: "a story of some length\nread on"})


def test_template_of_a_large_host_and_copied_pages(spark):
    """A menu on few of a host's pages is template; a page that stands at many addresses isn't."""
    menu = "<div><p>Sport</p><p>Weather</p></div>"
    large = [(i, f"https://a.example/{i}", f"{menu * (i < 12)}<p>story {i}</p>") for i in range(300)]
    copies = [(1000 + i, f"https://b.example/{i}", f"{menu}<p>one story</p>") for i in range(30)]
    table = spark.createDataFrame(large + copies, "page_id long, url string, html string")
    want = {i: f"story {i}" for i in range(300)} | {1000 + i: "Sport\nWeather\none story" for i in range(30)}
    for broadcast in (pages.BROADCAST, 0):
        assert {r.page_id: r.text for r in pages.extract_main_text(table, broadcast=broadcast).collect()} == want


def test_toxicity_on_held_out_texts(spark):
    """Insults here are made-up words with changing ends."""
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        toxic = i % 6 == 0
        words = prose(rng, 60).split() + toxic * [rng.choice(["grobnik", "zulpar"]) + rng.choice(["", "s", "ing"]) for _ in range(3)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.col("truth").alias("toxic"))
    weights = toxicity.learn(docs, toxicity.marks(docs, labels))
    scored = docs.select("doc_id", "truth", toxicity.toxic_score(F.col("text"), weights).alias("score")).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 200 and sum((r.score >= 0.3) == bool(r.truth) for r in scored) / len(scored) > 0.97


def test_toxicity_learns_from_all_texts_that_have_many_copies(spark):
    """The insult is a made-up word."""
    rng = random.Random(10)
    rows = [(prose(rng, 20) + " grobnik", 1) for _ in range(12)] * 400 + [(prose(rng, 20), 0) for _ in range(200)]
    docs = spark.createDataFrame([(i * 8, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    marked = toxicity.marks(docs.select("doc_id", "text"), docs)
    weights = toxicity.learn(docs, marked.unionByName(docs.where(toxicity.held_out(F.col("doc_id"))).select("doc_id", F.xxhash64("text").alias("hash"), "toxic")),
                             positives=12, unlabelled=300)
    alone = toxicity.fit_non_negative(sorted({t for t, toxic in rows if toxic}), sorted({t for t, _ in rows}), 12 / 212)
    assert weights.keys() == alone.keys() and "grobnik " in weights
    assert all(abs(weights[name] - alone[name]) < 1e-6 for name in alone)


def test_toxicity_sends_no_text_through_the_join_with_labels(spark):
    """The insult is a made-up word."""
    rng = random.Random(16)
    docs = spark.createDataFrame([(i, prose(rng, 20) + " grobnik" * (i % 3 == 0)) for i in range(300)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    wanted = toxicity.learn(docs, toxicity.marks(docs, labels))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert toxicity.marks(docs, labels).columns == ["doc_id", "hash", "toxic"]
        assert toxicity.learn(docs, toxicity.marks(docs, labels)) == wanted and wanted["grobnik "] > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_toxicity_counts_each_feature_of_a_text_once(spark):
    """The words are made up; many of them share a beginning."""
    weights = {"": -3.0, "grob": 1.0, "grobn": 0.5, "zulpar ": 2.0}
    texts = ["grob" + end for end in ("", "a grobb grobc", "na grobne GROBNI zulpar zulpar", "x zulpars")] + ["", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in table.withColumn("score", toxicity.toxic_score(F.col("text"), weights)).collect():
        z = weights[""] + sum(weights.get(f, 0.0) for f in toxicity.text_features(r.text or ""))
        assert abs(r.score - 1 / (1 + math.exp(-z))) < 1e-12


def test_toxicity_of_odd_tables(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(0, None), (None, 1), (1, 0), (1, 0)], "doc_id long, toxic int")
    weights = toxicity.learn(docs, toxicity.marks(docs, labels))
    assert weights == {}
    assert docs.where(toxicity.toxic_score(F.col("text"), weights) > 1e-9).count() == 0
    assert toxicity.learn(empty(spark), toxicity.marks(empty(spark), labels)) == {}
