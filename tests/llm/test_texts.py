"""Languages, boilerplate lines, licences, page texts and the whole pipeline."""

import os
import textwrap

from taxiflow.llm import language_id, queries
from taxiflow.llm.labelled_pages import labelled_pages
from taxiflow.llm.language_id import identify_languages, shuffled_letters, train_language_model, with_known_language
from taxiflow.llm.licence_scan import licences_found
from taxiflow.llm.line_dedup import without_boilerplate
from taxiflow.llm.page_blocks import page_blocks
from taxiflow.llm.page_text import page_texts, train_block_model


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(labels, "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert sum(r.accepted for r in rows) >= 0.97 * len(rows)


def test_clean_documents_stay_and_noise_goes(spark, data_root):
    """The noise is made up for the test: documents with their letters shuffled."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text", "lang")
    held_out = docs.filter("doc_id % 3 = 1 AND text RLIKE '[a-zA-Z]'")
    model = train_language_model(docs.filter("doc_id % 3 != 1"))
    assert with_known_language(held_out, model).count() == held_out.count()
    noise = [(i, shuffled_letters(r.text)) for i, r in enumerate(held_out.filter("length(text) > 200").limit(500).collect())]
    kept = with_known_language(spark.createDataFrame(noise, "doc_id bigint, text string"), model).count()
    assert kept < 0.3 * len(noise), kept


def test_copies_do_not_crowd_out_other_texts_in_training(spark):
    texts = spark.range(60_000).selectExpr("'en' AS lang", "IF(id < 400, concat('text ', id), 'copied') AS text")
    assert language_id._training_rows(texts).filter("NOT noise").count() == 401


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)] * 8,
                                     "text string, lang string")
    model = train_language_model(labelled)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "42 !?"), (4, "the dog"), (4, "die Katze")], "doc_id bigint, text string")
    rows = [(r.doc_id, r.lang_pred, r.accepted) for r in identify_languages(docs, model).collect()]
    assert rows[:3] == [(1, "und", False), (2, "und", False), (3, "und", False)] and {r[1] for r in rows[3:]} == {"en", "de"}
    assert not identify_languages(docs, train_language_model(labelled.where("false"))).filter("accepted").count()


def test_rows_in_a_known_language_stay_whatever_their_ids(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 8, "text string, lang string")
    docs = spark.createDataFrame([(None, "the cat and the dog"), (1, "the cat and the dog"), (1, "the cat and the dog"), (1, "42"), (None, None)],
                                 "doc_id bigint, text string")
    kept = with_known_language(docs, train_language_model(labelled)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(i, "the cat and the dog") for i in (0, 1, 1)]


def test_lines_that_a_site_repeats_are_dropped(spark):
    pages = [(i, f"Menu \nown line {i}\n\nMenu", "a") for i in range(40)] + [(40 + i, f"Menu\nother {i}", "b") for i in range(4)]
    pages += [(50, None, "a"), (51, "Menu", None), (51, "Menu", None)]
    docs = spark.createDataFrame(pages, "doc_id bigint, text string, source string").selectExpr("*", "1 AS site", "2 AS lines")
    rows = sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in without_boilerplate(docs).collect())
    assert rows[:40] == [(i, f"own line {i}\n", 4, 2) for i in range(40)]
    assert rows[40:] == [*((40 + i, f"other {i}", 2, 1) for i in range(4)), (50, "", 1, 0), (51, "Menu", 1, 0), (51, "Menu", 1, 0)]


def test_licences_by_text_and_by_line(spark):
    from importlib.resources import files
    isc = files("taxiflow.llm").joinpath("licences/ISC.txt").read_text().replace("<year>", "2020").upper()
    texts = [isc, "Some prose.\nreleased under MIT licence!\nmore", "A MIT License is named inside this sentence.", None, "",
             "Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS digest", "2 AS licences")
    rows = {r.doc_id: (r.text_licence, r.licences) for r in licences_found(docs).collect()}
    assert rows == {0: ("ISC", ["ISC"]), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, []),
                    5: (None, ["CC-BY-NC-4.0", "GPL-3.0"])}


def test_long_licences_are_known_by_their_whole_text(spark):
    from importlib.resources import files
    names = ["Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"]
    texts = [files("taxiflow.llm").joinpath(f"licences/{name}.txt").read_text("utf-8") for name in names]
    terms_only = texts[0].split("APPENDIX")[0].replace("http:", "https:")
    docs = spark.createDataFrame(list(enumerate([*texts, terms_only, texts[0] + " more"])), "doc_id bigint, text string")
    found = {r.doc_id: r.text_licence for r in licences_found(docs).collect()}
    assert [found[i] for i in range(len(found))] == [*names, "Apache-2.0", None]


def wrapped(text, width):
    """``text`` with new line breaks inside its paragraphs."""
    parts = [" ".join(part.split()) for part in text.strip().split("\n\n")]
    return "\n\n".join(textwrap.fill(part, width, break_long_words=False, break_on_hyphens=False) if width else part for part in parts)


def test_line_breaks_do_not_hide_a_licence(spark):
    from importlib.resources import files
    texts = {path.name: path.read_text("utf-8") for path in files("taxiflow.llm").joinpath("licences").iterdir() if path.name.endswith(".txt")}
    copies = [(name, wrapped(text, width)) for name, text in texts.items() for width in (60, 72, 80, 100, 0)]
    changed = [(None, wrapped(text, 72) + " Not for use on Sundays.") for text in texts.values()]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(copies + changed)], "doc_id bigint, text string")
    found = {r.doc_id: r.text_licence for r in licences_found(docs).collect()}
    assert [found[i] for i in range(len(found))] == [name and name.removesuffix(".txt").removesuffix("-header") for name, _ in copies + changed]


def test_every_language_is_learned(spark):
    """300 made-up languages, each with words of its own."""
    words = ["".join(chr(97 + (i * 7 + k * k * (i % 11 + 1)) % 26) for k in range(6)) + chr(97 + i % 26) + chr(97 + i // 26) for i in range(300)]
    labelled = spark.createDataFrame([(f"{word} {word}{k} " * 4, f"l{i}") for i, word in enumerate(words) for k in range(3)], "text string, lang string")
    assert len(train_language_model(labelled).languages) == 300


def test_a_head_may_end_in_three_ways():
    rest = "<p>The text.</p></body></html>"
    heads = ["<html><head><title>T</title></head><body>", "<html><head><title>T</title><body>", "<html><head><title>T</title><script>x</script>"]
    assert [[text for text, *_ in page_blocks(head + rest)] for head in heads] == [["The text."]] * 3


def test_page_texts(spark):
    model = train_block_model(labelled_pages(300))
    html = """<body><nav><a href=/a>Home</a></nav><div class="ad">Buy this.</div><article><h1>The &amp; title</h1>
        <p><b>First   part<br>goes on.<p>Second.</p><script>var t="</p>";</script></article>
        <section class="comments"><p>I do not agree with this.</p></section><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav>")],
                                  "page_id bigint, url string, html string")
    rows = {r.page_id: r for r in page_texts(pages, model).collect()}
    assert rows[1].text == "The & title First part goes on. Second." and rows[1].n_chars == len(rows[1].text)
    assert [rows[i].text for i in (2, 3, 4)] == ["", "", ""]


def test_pipeline_packs_what_the_stages_keep(spark, sf_small):
    import corpus_pipeline
    rows = corpus_pipeline.run(spark, sf_small)
    kept = rows.select("doc_id").distinct().count()
    assert 0.5 * spark.read.parquet(f"{sf_small}/documents.parquet").count() < kept
    assert rows.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").count() == 0
