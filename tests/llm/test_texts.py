"""Language, pieces, mixing, page text and quality operators."""

from __future__ import annotations

import os
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickframe.llm import language_id, mixing, page_text, pieces, quality_classifier, quality_rules, queries, text_stats


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    scored = found.join(truth, "doc_id").where("lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert scored.first()[0] > 0.97


def test_a_text_in_two_languages_has_both(spark, documents):
    learned = language_id.learn(documents)
    first = {r.lang: r.text for r in documents.where("lang IS NOT NULL AND length(text) BETWEEN 500 AND 3000")
             .orderBy("doc_id").collect()}
    one, two = sorted(first)[:2]
    # A made-up text: the beginnings of two documents in different languages.
    mixed = spark.createDataFrame([(1, first[one][:500] + " " + first[two][:400])], "doc_id bigint, text string")
    found = language_id.identify(mixed, learned).first()
    assert {part.lang for part in found.languages} == {one, two}
    assert found.score == pytest.approx(sum(p.share for p in found.languages if p.lang == found.lang_pred))


def test_language_of_odd_rows(odd_docs, no_docs):
    learned = language_id.learn(odd_docs)
    found = {r.doc_id: r for r in language_id.identify(odd_docs, learned).collect()}
    assert {d for d, r in found.items() if r.lang_pred == "und"} == {2, 3, 4, 7}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify(no_docs, learned).count() == 0
    assert {r.lang_pred for r in language_id.identify(odd_docs, language_id.learn(no_docs)).collect()} == {"und"}


def test_only_letters_count_and_all_of_them(spark, documents):
    learned = language_id.learn(documents)
    texts = ["a 1 2", "\U0001F30A\U0001F600", "1 2 3", "\U00020000", "1 2 b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for parts in (1, len(texts)):
        found = {r.doc_id for r in language_id.identify(docs.repartition(parts, "doc_id"), learned).collect() if r.lang_pred == "und"}
        assert found == {1, 2}
    for text in ("a", "1 a", "a 1"):
        assert len(language_id._trigrams([text])[0]) == 1


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


def test_pieces_are_the_models_own(documents, model_file):
    coder = SentencePieceProcessor(model_file=model_file)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in pieces.encode_texts(documents, model_file).collect():
        assert row.ids == coder.encode(texts[row.doc_id]) and row.round_trip


def test_pieces_of_odd_rows(odd_docs, no_docs, model_file):
    coder = SentencePieceProcessor(model_file=model_file)
    found = pieces.encode_texts(odd_docs, model_file).collect()
    assert len(found) == odd_docs.count() and all(r.round_trip for r in found)
    assert {r.doc_id for r in found if not r.n_pieces} == {2, 3}
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(r.ids == coder.encode(texts[r.doc_id]) for r in found if r.doc_id != 6)
    assert pieces.encode_texts(no_docs, model_file).count() == 0


def shared_out(sizes: dict, weights: dict, limit: float = 3.0) -> dict:
    """Targets by giving the excess of full sources to the others until none is above its limit."""
    full: dict = {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        left = sum(sizes.values()) - sum(full.values())
        targets = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: limit * sizes[s] for s in rest if targets[s] > limit * sizes[s]}
        if not over:
            return full | targets
        full |= over


def test_mix_meets_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = queries.source_mix(spark, sf001).collect()
    assert len(rows) == docs.count()
    sizes: Counter = Counter()
    taken: Counter = Counter()
    longest: Counter = Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
        assert r.taken <= 3 * r.size
    order = sorted(sizes, key=lambda s: (s is None, s))
    expected = shared_out(sizes, {s: (1, 2, 3)[k % 3] for k, s in enumerate(order)})
    assert {r.source: r.target for r in rows} == pytest.approx(expected)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 2 * longest[source] + 1
    again = queries.source_mix(spark, sf001).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix(odd_docs, mixing.alternating_weights(odd_docs))
    assert mixed.count() == odd_docs.count()
    assert mixed.where("size = 0 AND target > 0 AND source IS NULL").count() == 1
    out = mixing.emit(odd_docs, mixed)
    assert out.columns == odd_docs.columns and out.count() > 0
    assert mixing.emit(no_docs, mixing.mix(no_docs, mixing.alternating_weights(no_docs))).count() == 0


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    inside = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(inside))


def test_text_statistics_equal_brute_force(documents, odd_docs):
    for docs in (documents, odd_docs):
        found = text_stats.with_statistics(docs).select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
        expected = [(r.doc_id, *counts(r.text)) for r in docs.collect()]
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_rules_outvote_a_single_bad_sign(spark, sf001):
    judged = queries.quality_verdicts(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    right = judged.where("NOT base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    shares = dict(right.collect())
    assert shares[1] > 0.95 and shares.get(0, 0) < shares[1]


def test_rules_on_odd_rows(odd_docs, no_docs):
    judged = quality_rules.judge(text_stats.with_statistics(odd_docs)).collect()
    assert len(judged) == odd_docs.count()
    assert all(r.base_failed and not r.kept for r in judged if r.doc_id in (2, 3, 4))
    assert quality_rules.judge(text_stats.with_statistics(no_docs)).count() == 0


def test_classifier_on_held_out_labels(spark, sf001):
    scores = queries.quality_scores(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    rows = scores.join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins / (len(good) * len(bad)) > 0.9


def test_classifier_on_odd_rows(spark, odd_docs, no_docs):
    features = quality_classifier.with_features(text_stats.with_statistics(odd_docs))
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (5, 1), (4, 0)], "doc_id bigint, label int")
    for known in (labels, labels.where("label = 1"), labels.limit(0)):
        scored = features.select("doc_id", quality_classifier.fit(features, known).score().alias("score")).collect()
        assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)


def page(number: int, body: str) -> str:
    """A made-up page: one host's template around ``body``."""
    return (f"<html><head><title>Page {number}</title><style>p {{}}</style></head><body><nav><a>Home</a></nav>"
            f"<div class='cookie-notice'>We use cookies</div><div id='content'>{body}</div>"
            f"<div class='sidebar'><p>Most read {number}</p></div><script>var a = '<p>no</p>';</script>"
            "<div class='comments'><p>Nice read!</p></div><footer>All rights reserved</footer></body></html>")


def test_articles_leave_the_template_behind(spark):
    bodies = {k: (f"<h1>Title {k}</h1><p>The  river\n<b>rose</b> &amp; fell {k} times, caf&eacute;.</p><ul><li>one</li><li>two</li></ul>",
                  f"Title {k} The river rose & fell {k} times, café. one two") for k in range(12)}
    rows = [(k, f"http://Example.test/{k}", page(k, html)) for k, (html, _) in bodies.items()]
    rows += [(20, "http://example.test/none", None), (21, None, ""), (22, None, "plain text < 3"), (23, "x", "<div><p>open"),
             (24, "http://example.test/other", "<body><p>No slot here</p></body>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("host", F.lit("h")).withColumn("slot", F.lit(1))
    found = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert found == {k: text for k, (_, text) in bodies.items()} | {
        20: "", 21: "", 22: "plain text < 3", 23: "open", 24: "No slot here"}
    assert page_text.extract(pages.limit(0)).count() == 0


def articles(spark, *bodies: str) -> list[str]:
    """The article of each body, all of them pages of one host."""
    rows = [(k, f"http://example.test/{k}", body) for k, body in enumerate(bodies)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_articles_keep_all_their_parts(spark):
    items = "".join(f"<li>item {k} of list #</li>" for k in range(9))
    rows = "".join(f"<tr><td>cell {k} of table #</td></tr>" for k in range(9))
    listed, tabled = (" ".join(f"{word} {k} of {kind} #" for k in range(9)) for word, kind in (("item", "list"), ("cell", "table")))
    made = [(f"<article><h1>Title #</h1><p>Opening #</p>{part}<p>End #</p></article>", f"Title # Opening # {text} End #")
            for part, text in (
                (f"<ul>{items}</ul>", listed), (f"<table>{rows}</table>", tabled),
                (f"<section><p>Short #</p></section><section><ul>{items}</ul></section>", f"Short # {listed}"),
                (f"<div>Intro #</div><div id='body'><table>{rows}</table></div>", f"Intro # {tabled}"))]
    for html, text in made:
        assert articles(spark, *[html.replace("#", str(n)) for n in range(4)]) == [text.replace("#", str(n)) for n in range(4)]


def test_a_word_or_a_form_around_the_article_does_not_silence_it(spark):
    story = "<h1>The river</h1><p>It rose in spring and fell in autumn, as it does in most years.</p>"
    text = "The river It rose in spring and fell in autumn, as it does in most years."
    notice = "<div class='cookie-notice'>We use cookies</div><form><p>Search here</p></form>"
    found = articles(spark, *[f"<body>{start}{notice}{story}{end}</body>" for start, end in (
        ("<div class='page no-sidebar'>", "</div>"), ("<article class='post category-social'>", "</article>"),
        ("<form id='page'>", "</form>"), ("<div class='with-menu'><form><main role='search'>", "</main></form></div>"))])
    assert found == [text] * 4
    thread = "".join(f"<article class='comment'><p>Comment {k} says a lot about the river.</p></article>" for k in range(3))
    assert articles(spark, f"<article>{story}</article><div id='comments'>{thread}</div>") == [text]


def test_parts_that_say_the_same_on_all_pages_are_left_out(spark):
    bodies = [f"<body><div>Your daily paper</div><div id='a'><h1>Title {k}</h1><div><h2>Summary</h2></div><p>Story {k}</p></div>"
              f"<div><p>Write to us</p></div></body>" for k in range(3)]
    wanted = [f"Title {k} Summary Story {k}" for k in range(3)]
    assert articles(spark, *bodies) == wanted
    assert articles(spark, *bodies[:2]) == wanted[:2]
    # A page that was cut off before a part says nothing about that part.
    assert articles(spark, *bodies, bodies[0][:bodies[0].index("<p>Story")]) == [*wanted, "Title 0 Summary"]
    # Copies of one page show no template.
    assert articles(spark, *bodies[:1] * 4) == ["Your daily paper Title 0 Summary Story 0 Write to us"] * 4


@pytest.mark.parametrize("pages", [1, 2, 3, 5])
def test_shared_headings_and_telling_names_stay(spark, pages):
    bodies = [f"<article><h1>Title {k}</h1><h2>Summary</h2><div class='social-history'><p>Past {k}</p></div>"
              "<section id='related-work'><p>Others</p></section></article>" for k in range(pages)]
    assert articles(spark, *bodies) == [f"Title {k} Summary Past {k} Others" for k in range(pages)]


@pytest.mark.parametrize("thread", ["<p>#</p>", "<article><p>#</p></article>", "<div class='comment'><h3>#</h3></div>"])
def test_comments_stay_out_however_long(spark, thread):
    comments = "".join(thread.replace("#", f"Comment {k} says much more than the article.") for k in range(200))
    for name in ("id='comments'", "class='comment-list'", "id='readerComments'"):
        assert articles(spark, f"<article><h1>Short</h1><p>News.</p></article><div {name}>{comments}</div>") == ["Short News."]


def test_pages_without_an_article_are_empty(spark):
    notice = "<div class='cookie-notice'>We use cookies</div>"
    assert articles(spark, notice, notice + "<nav>Home</nav>", "<form><p>Search</p></form>") == [""] * 3


def test_deeply_nested_pages_take_little_time():
    for tag in ("<div>", "<div class='menu'>", "<form>", "<article>", "<div></section>", "<div><h1>a</h1>"):
        started = time.process_time()
        parsed = page_text._Page()
        parsed.feed(tag * 20_000 + "end")
        parsed.close()
        assert time.process_time() - started < 2
