"""Quality rules, language, page text, shards and the whole pipeline."""

import json
import html
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bitext.llm import language, main_text, quality, sharding


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered)


def test_counts_equal_plain_counting(spark, folder, corpus):
    rows = quality.filter_quality(spark, folder).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        n = counts(corpus[r["doc_id"]])
        assert tuple(r)[1:6] == n
        assert r["base_failed"] == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert not (r["base_failed"] and r["kept"])


def test_binomial_bound_is_exact():
    for rejected, good, rate in ((0, 300, 0.01), (3, 900, 0.01), (20, 400, 0.1)):
        exact = sum(math.comb(good, i) * rate**i * (1 - rate) ** (good - i) for i in range(rejected + 1))
        assert quality.chance_of_so_few(rejected, good, rate) == pytest.approx(exact)
    assert quality.chance_of_so_few(5, 10, 0.01) == 1.0


def test_cutoffs_reject_junk_and_keep_their_promise(spark):
    """Made-up documents: good ones rarely have symbols, junk always has."""
    draw = random.Random(6)
    names = [*quality.COUNTS]
    rows = []
    for i in range(6000):
        junk = i % 10 == 0
        symbols = 60 if junk else 8 if draw.random() < 0.003 else 0
        rows.append((i, "few" if i < 100 else "many", (100, 500, symbols, 5, 0, 0, 3, 480), int(not junk)))
    kind = "struct<" + ",".join(f"{n}:long" for n in names) + ">"
    measured = spark.createDataFrame(rows, f"doc_id long, stratum string, counts {kind}, quality int")
    cutoffs = quality.choose_cutoffs(measured.drop("quality"), measured.select("doc_id", "quality"))
    limits = {r["stratum"]: r["cutoff"] for r in cutoffs.collect()}
    assert limits["few"] is None and limits["many"] <= 5
    judged = quality.judged(measured, cutoffs).where("stratum = 'many'")
    assert judged.where("quality = 0 and kept").count() == 0
    assert judged.where("quality = 1 and not kept").count() <= quality.RISK * judged.where("quality = 1").count()
    assert quality.judged(measured, cutoffs).where("stratum = 'few' and not kept").count() == 0


LANGUAGES = {"a": "the of and to in that is was for with".split(), "b": "der die und das nicht ein mit auf ist zu".split(), "c": "이 가 은 는 을 를 에서 하다 있다 없다".split()}


def test_language_of_unseen_texts(spark):
    draw = random.Random(8)
    rows = [(i, lang, " ".join(draw.choices(words, k=20))) for i, (lang, words) in enumerate(list(LANGUAGES.items()) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    odd = spark.createDataFrame([(900, None, None), (901, None, ""), (902, None, "12 !? \n"), (903, None, "THE OF AND"), (904, None, "그 " * 3000)], docs.schema)
    profiles = language.learn(docs.where("doc_id < 60").union(odd))
    found = {r["doc_id"]: r for r in language.predict(docs.union(odd).drop("lang"), profiles).collect()}
    assert all(found[i]["lang_pred"] == lang for i, lang, _ in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "a"]
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[900]["score"] == 0
    nothing = language.predict(docs.drop("lang"), language.learn(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


PAGE = """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var a = "</p>";</script></head><body>
<header><a href=/>Site</a></header><nav><ul><li><a href=/x>{menu}<li><a href=/y>More</a></ul></nav>
<div class="cookie-notice">We use cookies {menu}</div><div class=ad>{menu} buy</div>{open}<h1>{title}</h1><p>{one}<br>still one<p>{two}</p>
<div class="comments"><p>nice {menu}</p></div><form><label>Name</label><input></form>{shut}<p class=rights>All rights reserved.</p>
<aside>Related {menu}</aside><footer>&copy; Site {menu}</footer></body></html>"""


@pytest.mark.parametrize("marks", [("<article>", "</article>"), ("<div class=story>", "</div>")])
def test_pages_give_their_article(spark, marks):
    rows, expected = [], {}
    for i in range(6):
        parts = {"title": f"Title {i}", "one": f"First &amp; {i} \n  text", "two": f"Second {i}&nbsp;&nbsp;<b>bold</b>  part", "menu": f"menu {i}"}
        rows.append((i, "https://site.example/p", PAGE.format(**parts, open=marks[0], shut=marks[1])))
        expected[i] = f"Title {i}\nFirst & {i} text still one\nSecond {i} bold part"
    rows += [(90, None, None), (91, "no url", ""), (92, "https://other.example", "<p>Alone<p>unclosed <b>text")]
    expected |= {90: "", 91: "", 92: "Alone\nunclosed text"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", main_text.host_of("url"))
    found = main_text.extract(pages, main_text.learn_templates(pages))
    assert {r["page_id"]: r["text"] for r in found.collect()} == expected


def test_texts_of_few_pages_and_marked_content_are_no_template(spark):
    page = "<body><{tag}><h1>Dish {i}</h1><h2>Ingredients</h2><p>Text {i}</p>{more}</{tag}><p class=rights>All rights kept</p></body>"
    rows, expected = [], {}
    for tag, host in (("article", "a"), ("div", "b")):
        for i in [0, 0, 0, 0, *range(1, 8)]:
            more = "<blockquote>Only here</blockquote>" * (i == 0)
            rows.append((len(rows), host, page.format(tag=tag, i=i, more=more)))
            heading = ["Ingredients"] * (tag == "article")  # elsewhere it looks like any text of the template
            expected[len(rows) - 1] = "\n".join([f"Dish {i}", *heading, f"Text {i}", *["Only here"] * (i == 0)])
    pages = spark.createDataFrame(rows, "page_id long, host string, html string").repartition(4)
    found = main_text.extract(pages, main_text.learn_templates(pages))
    assert {r["page_id"]: r["text"] for r in found.collect()} == expected


def test_trees_are_matched_in_order():
    def tree(label, *children):
        return [label, 0, 1, list(children)]

    a = tree("div", tree("h1"), tree("p"), tree("ul", tree("li")), tree("p"))
    b = tree("div", tree("p"), tree("ul", tree("li"), tree("b")), tree("h1"))
    assert main_text.matching(a, b) == 4
    assert [x[0] for x in main_text.merged(a, b)[3]] in (["h1", "p", "ul", "p", "h1"], ["h1", "p", "ul", "h1", "p"])


def test_stored_pages_equal_their_articles(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").select("page_id", "html").collect()
    found = {r["page_id"]: r for r in main_text.extract_pages(spark, f"{data_root}/sf0.001").collect()}
    for page in pages:
        article = re.search(r"<article>(.*?)(</article>|$)", page["html"], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", b.replace("<br>", " "))).split()) for b in re.split(r"</?(?:p|h1)\b[^>]*>", article))
        text = "\n".join(b for b in blocks if b)
        assert (found[page["page_id"]]["text"], found[page["page_id"]]["n_chars"]) == (text, len(text))


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_one(spark, folder, corpus):
    rows = sharding.shard_documents(spark, folder).collect()
    assert len(rows) == len(corpus) and all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_weights_set_the_shares(spark):
    keys = spark.range(40_000)
    shares = {r["s"]: r["count"] for r in keys.groupBy(sharding.shard_of(F.col("id"), [1.0, 2.0, 1.0]).alias("s")).count().collect()}
    assert abs(shares[1] - 20_000) < 600 and abs(shares[0] - 10_000) < 600


def test_empty_tables(spark, empty_folder):
    for job in (quality.filter_quality, language.identify_language, sharding.shard_documents):
        assert job(spark, empty_folder).count() == 0


def test_pipeline_stages_keep_the_columns(spark, folder, empty_folder, documents):
    import corpus_pipeline

    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == documents.columns and kept.count() <= docs.count()
        docs = kept
    left = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert {0, 5, 110} <= left and not {100, 101, 200, 201, 203} & left
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == len(left)
    assert corpus_pipeline.run(spark, empty_folder).count() == 0


def test_near_copy_stage_keeps_different_texts_whatever_their_ids(spark, folder):
    import corpus_pipeline

    texts = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"}
    ids = {"a": None, "b": None, "c": None, "d": 1, "e": 1, "f": 2}
    rows = [(ids[name], text) for name, text in texts.items()]
    copies = [(None, texts["a"]), (None, texts["b"] + " end"), (1, texts["d"]), (3, texts["e"] + " end")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string")
    kept = [r["text"].removesuffix(" end") for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, folder).collect()]
    assert sorted(kept) == sorted(texts.values())


def main_texts(spark, pages):
    rows = [(i, "http://h/x", html) for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", main_text.host_of("url"))
    found = main_text.extract(table, main_text.learn_templates(table))
    return [r["text"] for r in sorted(found.collect(), key=lambda r: r["page_id"])]


def test_wrappers_decide_on_pages_without_marked_content(spark):
    """Made-up pages of one template whose classes and ids name the single page."""
    pages = [
        f"<body class='post postid-{i} no-sidebar'><div id='top{i}'>Our site</div><div>Call us today</div><div class='box b{i}'><p>Text {i} of this page</p>"
        f"<h2>Part {i}</h2><p>More {i}</p></div><div>All rights reserved</div></body>"
        for i in range(8)
    ]
    assert main_texts(spark, pages) == [f"Text {i} of this page\nPart {i}\nMore {i}" for i in range(8)]


def test_template_texts_in_long_lists_are_left_out(spark):
    """Made-up pages whose paragraphs stand beside texts of the template."""
    own = [[f"Text {i} part {j}" for j in range(3 if i == 5 else 45)] for i in range(8)]
    pages = ["<body><div><p>Tell a friend</p>" + "".join(f"<p>{t}</p>" for t in texts) + "<p>Print this page</p></div></body>" for texts in own]
    assert main_texts(spark, pages) == ["\n".join(texts) for texts in own]


def test_surroundings_stay_closed_and_content_stays_open(spark):
    story = "<article><h1>Title</h1><p class='share-price'>Shares rose.</p><div class='related'><p>A related finding.</p><a>Read this too</a></div><math><mi>x</mi></math></article>"
    around = "<section class='comments'><article><p>First!</p></article></section><aside><article><p>Teaser</p></article></aside><div class='site-nav-menu'>Menu</div>"
    deep = "<div>" * 1500 + "deep text"
    odd = ["<body class='no-sidebar'><p>Alone</p></body>", deep, "<ul>" + "<li><p>a</p><h3>b</h3></li>" * 3 + "</ul>"]
    assert main_texts(spark, [around + story + around, *odd]) == ["Title\nShares rose.\nA related finding.\nx", "Alone", "deep text", "a\nb\na\nb\na\nb"]


def test_wrappers_stay_small_and_long_pages_align_fast():
    def page(i):
        return "<div>" + "".join(f"<p class='{'xyz'[(i + j) % 3]}'>{i} {j}</p>" for j in range(1600)) + f"<div class='{chr(97 + i % 26)}{chr(97 + i // 26)}'>own</div></div>"

    tree = main_text.wrapper(main_text.Page(page(0)).root)
    for i in range(1, 400):
        tree = main_text.merged(tree, main_text.wrapper(main_text.Page(page(i)[: 400 if i > 5 else None] + page(i)[-60:]).root))
    assert len(json.dumps(tree)) < 20_000
