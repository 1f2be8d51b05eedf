"""Page texts, and the pipeline from raw documents to shards."""

import corpus_pipeline
from pyspark.sql import functions as F

from strata.llm.common import stored
from strata.llm.html_extraction import extract_text
from strata.llm.html_text import Page


def test_article_text_without_what_surrounds_it():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
      <header><h1>Site</h1></header><div id="cookie-notice">We use</div><nav><a>Home</a></nav>
      <article class="post"><header><h1>Title</h1></header><div class="ad-slot">Buy</div><!-- note --><p>One &amp; <b>two<br>more
      <p>three&nbsp;four<ul><li>a<li>b</ul><form><input>Send</form><section id=comments><article>Nice!</article></section>
      </article><aside>side</aside><footer>foot"""
    assert Page(page).main_text(frozenset()) == "Title\n\nOne & two more\n\nthree four\n\na\n\nb"
    assert [Page(t).main_text(frozenset()) for t in ("", "a < b", "<p>open", "<<>>" * 3)][:3] == ["", "a < b", "open"]


def test_an_article_outlives_the_names_of_what_encloses_it():
    article, aside = "<article><h1>T</h1><p>The whole story</article>", "<div class=sidebar><article>Tip</article></div>"
    comments = "<section id=comments><article>A comment longer than the story itself</article></section>"
    text = lambda body: Page(f"<body>{body}</body>").main_text(frozenset())
    for wrap in ("content-sidebar-wrap", "layout no-sidebar", "comments-open"):
        assert text(f"<div>Menu</div><div class='{wrap}'><div id=search-page>{article}</div>{aside}</div>") == "T\n\nThe whole story"
    assert text(f"<div class='no-sidebar'>{article}{comments}</div>") == "T\n\nThe whole story"
    assert text(f"<div class='no-sidebar'><main>The whole story</main>{aside}</div>") == "The whole story"
    assert text(f"<div>The whole story</div>{aside}") == text(f"{article}{comments}{aside}")[3:] == "The whole story"


def test_recurring_subtrees_go_and_repeated_paragraphs_stay(spark):
    html = "<body><div><ul><li>Start<li>Team</ul></div><div><h1>T{0}</h1><p>Same line</p><p>text {0}</p></div><div>Call us</div></body>"
    pages = [(i, f"https://A.example/{i}", html.format(i)) for i in range(8)] + [(8, None, None), (9, "odd", ""), (10, "http://b.example", "<div>Call us</div>")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))
    for part_rows in (1000, 1):
        found = {r.page_id: r.text for r in extract_text(rows, part_rows=part_rows).collect()}
        assert found == {i: f"T{i}\n\nSame line\n\ntext {i}" for i in range(8)} | {8: "", 9: "", 10: "Call us"}
    assert extract_text(rows.limit(0)).collect() == []


def test_a_menu_of_one_section_goes_on_a_large_host(spark):
    menu = "<div><ul><li>Section start<li>Section team</ul></div>"
    pages = [(i, f"https://a.example/{i}", f"<body>{menu * (i < 12)}<div><h1>T{i}</h1><p>text {i}</p></div></body>") for i in range(300)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    for part_rows in (1000, 0):
        assert {r.page_id: r.text for r in extract_text(rows, part_rows=part_rows).collect()} == {i: f"T{i}\n\ntext {i}" for i in range(300)}


def test_pipeline_keeps_clean_documents_and_clashing_columns(spark, tmp_path):
    prose = [" ".join(f"{'abcdefgh'[(i * k) % 8]}{(i * 31 + k * k) % 97}" for k in range(60)) + "." for i in range(40)]
    texts = prose + [prose[0], prose[1] + " more"] + [t.upper().replace(" ", "!! ") for t in prose[:30]] + [None, ""]
    rows = [(i, t, "en", "s1" if i % 2 else None, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 42)) for i in range(72)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    leak = " ".join(prose[5].split()[10:30])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, steps = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        steps[name] = kept = stored(stage(spark, kept, str(tmp_path)), "stage")
    good = {r.doc_id for r in steps["quality classifier"].collect()}
    assert set(range(42)) <= good and not good & set(range(42, 72))
    assert {r.doc_id for r in steps["near duplicates"].collect()} == good - {40, 41}
    assert {r.doc_id for r in steps["benchmark decontamination"].collect()} == good - {40, 41, 5}
    assert steps["source mixing"].columns == docs.columns and steps["sharding"].columns == [*docs.columns, "shard", "slot"]
    assert steps["sharding"].count() == steps["source mixing"].count() > 0
