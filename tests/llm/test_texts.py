"""Classifiers by held-out accuracy, quality measures by hand, mixing by brute force, pages by
hand-made templates, and the whole pipeline on odd rows."""

import math
import os
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loginlens.llm import jobs
from loginlens.llm.html_text import main_text, page_blocks
from loginlens.llm.language import identify_language, learn_profiles
from loginlens.llm.mixing import mix_sources, mixed_documents
from loginlens.llm.quality import judge_quality, learn_line_model
from loginlens.llm.toxicity import learn_toxicity, toxicity_score


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


def test_languages_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    held = jobs.languages(spark, tables).where("held_out").join(docs, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_toxicity_of_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    held = jobs.toxicity(spark, tables).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted"))
    share = dict(held.collect())
    assert share[1] > 0.8 and share[0] < 0.03


def test_quality_measures_and_verdict(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    model = learn_line_model(docs)
    prose = "This is a line of plain prose with some words.\n" + "Another sentence follows here, quite unlike it.\n"
    rows = [("a b c d e f g h i a b c d e f g h",), (prose,), (prose + "Same.\nSame.\n \n \nSame.",), ("é #1 & x|",), (None,), ("",)]
    found = spark.createDataFrame(rows, "text string").select(judge_quality("text", model).alias("q")).select("q.*").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == [
        (17, 17, 0, 0, 16), (17, 78, 0, 0, 0), (20, 93, 0, 2, 0), (4, 6, 3, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0)]
    assert found[1].kept and not found[4].kept
    judged = docs.select("quality", judge_quality("text", model).getField("kept").cast("int").alias("kept"))
    share = dict(judged.groupBy("quality").agg(F.avg("kept")).collect())
    assert share[1] > 0.95 and share[0] < 0.3


def test_mix_meets_its_targets(spark):
    sizes = {"a": [5] * 40, "b": [3] * 10, "c": [7] * 9, None: [2] * 4}
    rows = [(i, " ".join("w" * n), s) for i, (s, n) in enumerate((s, n) for s, own in sizes.items() for n in own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, rows_in_range=7).groupBy("target").agg(F.sum("taken").alias("n"), F.max(F.col("taken") / F.col("size")))
    # 301 words; b and the source without a name stop at 3 times their 30 and 8, the rest is shared 5 to 1.
    total, capped = 301, 24
    shares = {"a": (total - capped - 90) * 5 / 6, "b": 90.0, "c": (total - capped - 90) / 6, None: 24.0}
    if (total - capped) * 2 / 8 <= 90:
        shares = {"a": (total - capped) * 5 / 8, "b": (total - capped) * 2 / 8, "c": (total - capped) / 8, None: 24.0}
    got = {round(r.target, 6): r.n for r in found.collect()}
    assert got == {round(t, 6): int(t) for t in shares.values()}
    assert mix_sources(docs).exceptAll(mix_sources(docs)).isEmpty()


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
      <nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div><article><h1>Head {0}</h1>
      <p>One &amp; two\n  <b>three</b>{0}<p>Four<br>five<form><input>Send</form><div id="comments"><p>First!</div></article>
      <aside>More</aside><footer>&copy; us"""
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(4)]
    rows += [(9, None, None), (10, "http://h.example/x", ""), (11, "http://one.example/", "<p>Only <i>this</i></p> text")]
    out = {r.page_id: (r.text, r.n_chars) for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    expected = {i: f"Head {i}\nOne & two three{i}\nFour five" for i in range(4)} | {9: "", 10: "", 11: "Only this\ntext"}
    assert out == {i: (t, len(t)) for i, t in expected.items()}


def _main_texts(spark, pages):
    """Main text of made-up pages of one host."""
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()]


def test_template_decides_what_ends_an_article(spark):
    page = """<nav>Menu</nav><article><header class="post-header"><h1>Head {0}</h1></header><p>Text {0}</p>{1}
      <div class="share">Send</div></article><section class="comments"><article>First {0}</article></section>
      <article class="comment">Second {0}</article>"""
    own = {1: '<section id="related-work">Others</section>', 2: '<div class="market-share">Half</div>', 3: "<aside>By the way</aside>"}
    kept = {1: "\nOthers", 2: "\nHalf", 3: "\nBy the way"}
    found = _main_texts(spark, [page.format(i, own.get(i, "")) for i in range(6)])
    assert found == [f"Head {i}\nText {i}{kept.get(i, '')}" for i in range(6)]


def test_fixed_texts_despite_other_pages(spark):
    page = "<div class=box>All rights reserved</div><div class=story>Text {0}</div>"
    pages = [page.format(i) for i in range(5)]
    others = [f"<div class=photo>Photo {i}</div>" for i in range(3)]
    found = _main_texts(spark, [*pages, pages[0], None, "", *others])
    assert found == [*[f"Text {i}" for i in range(5)], "Text 0", "", "", *[f"Photo {i}" for i in range(3)]]
    assert _main_texts(spark, [pages[0]] * 4) == ["All rights reserved\nText 0"] * 4


def test_language_without_labels(spark, odd_rows):
    profiles = learn_profiles(odd_rows.withColumn("lang", F.lit(None).cast("string")))
    found = odd_rows.select(identify_language("text", profiles).getField("lang").alias("l")).distinct().collect()
    assert [r.l for r in found] == ["und"]


def test_pipeline_on_odd_rows_and_none(spark, odd_rows, tmp_path):
    docs = odd_rows
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == odd_rows.columns, name
    out = corpus_pipeline.encode(spark, docs, "").collect()
    assert out and all(r.intact for r in out) and {r.doc_id for r in out} <= {None, 2, 8}
    odd_rows.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_mixed_documents_repeat_whole_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c " * 90, "y")], "doc_id long, text string, source string")
    copies = dict(mixed_documents(docs).groupBy("doc_id").count().collect())
    assert copies == {1: 3, 2: 1}


@pytest.mark.parametrize("page", ["a<b " * 250_000, "<div>" * 100_000 + "x" + "</p></div>" * 100_000, "<!x" * 300_000,
                                  "<script>" + "</script" * 100_000, "<a '" * 200_000 + ">", "<!--" * 200_000])
def test_broken_pages_take_time_by_their_length(page):
    start = time.process_time()
    page_blocks(page)
    assert time.process_time() - start < 10


def test_tags_that_never_end_are_text():
    assert [b["text"] for b in page_blocks("<p>1 <b>is</b> <2 and a<b") if "text" in b] == ["1 is <2 and a<b"]
    assert [b["text"] for b in page_blocks("<p>one</p> two <!-- three <p>") if "text" in b] == ["one", "two"]
    assert page_blocks("") == []


def test_toxicity_without_labelled_documents(spark, odd_rows):
    language = F.lit("en")
    model = learn_toxicity(odd_rows.limit(0).withColumn("toxic", F.lit(1)), language)
    scores = {r[0] for r in odd_rows.select(toxicity_score("text", language, model)).collect()}
    assert len(scores) == 1 and odd_rows.limit(0).select(toxicity_score("text", language, model)).count() == 0


def test_toxicity_shares_a_worker_with_the_language(spark, odd_rows, capsys):
    language = identify_language("text", learn_profiles(odd_rows)).getField("lang")
    model = learn_toxicity(odd_rows.limit(0).withColumn("toxic", F.lit(1)), language)
    odd_rows.select(toxicity_score("text", language, model)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("few", [False, True])
def test_labels_reach_their_documents(spark, monkeypatch, few):
    """As in a join, with ids that are missing or repeated on either side, and with shared slots."""
    if few:
        monkeypatch.setattr("loginlens.llm.rows.SLOTS", 1 << 4)
        monkeypatch.setattr("loginlens.llm.rows.PAGE", 1 << 4)
    docs = spark.createDataFrame([(i % 90 if i else None, f"t{i}") for i in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 50 if i else None, i % 3 % 2 if i % 7 else None) for i in range(0, 130, 2)],
                                   "doc_id long, toxic int")
    joined = docs.join(labels.where("toxic IS NOT NULL"), "doc_id").select("doc_id", "text", "toxic").collect()
    found = jobs._labelled(docs, labels).select("doc_id", "text", "toxic")
    assert sorted(found.collect()) == sorted(joined) and joined


def test_toxicity_threshold_of_each_language(spark, odd_rows):
    model = learn_toxicity(odd_rows.limit(0).withColumn("toxic", F.lit(1)), F.lit("en"))
    model.thresholds = {None: 0.0, "en": -2.0, "de": 40.0}
    named = spark.createDataFrame([("x", "en"), ("x", "de"), ("x", "fr"), (None, None)], "text string, lang string")
    scores = [r[0] for r in named.select(toxicity_score("text", "lang", model)).collect()]
    assert scores == pytest.approx([1 / (1 + math.exp(-2)), 1 / (1 + math.exp(30)), 0.5, 0.5])


def test_toxicity_learns_from_every_labelled_document(spark):
    """2,500 insults made up for the test, each in three of 15,000 documents."""
    ids = spark.range(15_000).withColumnRenamed("id", "doc_id")
    insult = F.translate(F.lpad((F.col("doc_id") % 2500).cast("string"), 4, "0"), "0123456789", "abcdefghij")
    toxic = (F.col("doc_id") < 7500).cast("int")
    docs = ids.select("doc_id", toxic.alias("toxic"), F.when(toxic == 1, F.concat(F.lit("you "), insult)).otherwise("you there").alias("text"))
    model = learn_toxicity(docs, F.lit("en"))
    found = docs.groupBy("toxic").agg(F.avg((toxicity_score("text", F.lit("en"), model) >= 0.5).cast("int")))
    share = dict(found.collect())
    assert share[1] > 0.85 and share[0] == 0


def test_toxicity_of_texts_in_many_shards(spark, tables, monkeypatch):
    monkeypatch.setattr("loginlens.llm.toxicity.SHARD_BYTES", 1 << 20)
    test_toxicity_of_held_out_documents(spark, tables)
