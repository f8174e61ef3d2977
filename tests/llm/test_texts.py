"""Page text, document quality, personal data and the staged pipeline."""

import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexitally.llm import page_text, personal_data
from lexitally.llm.additive_model import AdditiveModel
from lexitally.llm.quality import score_quality, train_quality_model
from lexitally.llm.tagger import SpanTagger

STORY = "The house at the end of the road was old, and it had a garden that nobody looked after for many years."
#: Made up for the test: a page with everything that stands around an article.
PAGE = f"""<!DOCTYPE html><html><head><title>Home &amp; News</title><style>p{{}}</style></head><body class="has-sidebar">
<header><a href="/">Home</a><p>{STORY}</p></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div id="cookie-notice">We use cookies. {STORY}</div><script>var t="</p>";</script><!-- <p>no</p> -->
<article><header><h1>Old &lt;house&gt;</h1></header><p>Short.<p>{STORY}<br>Next&nbsp;line <b>bold</b>
  text.</p><div class="ad">{STORY}</div><ul><li>One</li></ul><section class="comments"><p>{STORY}</p></section></article>
<aside>{STORY}</aside><form><p>Name</p></form><footer>&copy; {STORY}</footer></body>"""


def test_only_the_article_is_left_of_a_page():
    assert page_text.main_text(PAGE) == f"Old <house>\nShort.\n{STORY} Next line bold text.\nOne"


@pytest.mark.parametrize("html", [None, "", "<", "<p", "<a href='x>", "&amp", "<nav>a</nav>", "</p></div><div>" * 50])
def test_odd_pages_do_not_fail(html):
    assert page_text.main_text(html) in ("", "<", "<p", "<a href='x>", "&")


def test_blocks_without_containers_follow_their_neighbours():
    links = "<p>" + '<a href="/x">more stories of this kind to read</a> ' * 4 + "</p>"
    assert page_text.main_text(f"{links}<p>menu</p>{links}<p>{STORY}</p><p>Yes.</p><p>{STORY}</p>") == f"{STORY}\nYes.\n{STORY}"


def test_code_names_and_other_languages_follow_their_neighbours():
    code = "for (i = 0; i < n; i++) { total[i] += weight[i] * value[i]; emit(total[i]); } return total;"
    names = "Abara Adeyemi, Ilse Brandt, Chidi Okafor, Mirek Nowak, Sanna Virtanen, Tomas Novotny, Yuki Tanaka"
    polish = "Dom na końcu drogi był stary i miał ogród, o który od wielu lat nikt już nie dbał, choć rosły tam jabłonie."
    links = "<p>" + '<a href="/x">more stories of this kind to read</a> ' * 4 + "</p>"
    page = f"{links}<pre>{code.replace('<', '&lt;')}</pre><p>{STORY}</p><p>{names}</p><p>{STORY}</p><p>{polish}</p><p>{polish}</p>"
    assert page_text.main_text(page).split("\n")[-5:] == [STORY, names, STORY, polish, polish]
    assert code in page_text.main_text(page.replace(links, ""))


@pytest.mark.parametrize("name", ["share-price", "comment-free", "has-sidebar", "advert2020"])
def test_names_that_only_begin_like_a_mark_hide_nothing(name):
    assert page_text.main_text(f'<p>{STORY}</p><div class="{name}">{STORY} 2</div>') == f"{STORY}\n{STORY} 2"
    for mark in ("share-buttons", "site-footer", "post sidebar"):
        assert page_text.main_text(f'<p>{STORY}</p><div class="{mark}">{STORY} 2</div>') == STORY


@pytest.mark.parametrize("part", ["<script ", "<div>", '<div class="ad">', "<p", '<a href="', "<!--", "</p></b>", "<title>", "<div></p>"])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    begun = time.process_time()
    page_text.main_text(part * (1_000_000 // len(part)))
    page_text.main_text(part * (1_000_000 // len(part)) + ">end")
    assert time.process_time() - begun < 30


def test_pages_in_other_languages_keep_their_text():
    story = "Dom na końcu drogi był stary i miał ogród, o który od wielu lat nikt już nie dbał, choć rosły tam jabłonie."
    links = '<p><a href="/x">Więcej takich opowiadań znajdziesz na tej stronie, jeśli tylko chcesz je czytać.</a></p>'
    assert page_text.main_text(f"<h1>Dom</h1><p>{story}</p>{links}<p>{story}</p>") == f"Dom\n{story}\n{story}"


def test_class_names_do_not_hide_what_holds_the_article():
    side, other = f'<div class="sidebar"><p>{STORY}</p></div>', f'<div class="related"><article><p>{STORY}</p></article></div>'
    for tag in ("article", "main"):
        page = f'<div class="layout with-sidebar"><p>{STORY} 1</p>{side}<{tag}><p>{STORY} 2</p></{tag}></div>{other}'
        assert page_text.main_text(page) == f"{STORY} 1\n{STORY} 2"
    inner = f'<main><div class="with-sidebar"><article><p>{STORY}</p></article>{side}</div>{other}</main>'
    assert page_text.main_text(other + inner) == STORY


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, None)], "page_id bigint, html string, text string")
    found = page_text.extract_main_text(pages).orderBy("page_id").collect()
    assert found[0].text.startswith("Old <house>") and found[1].text == "" and pages.count() == len(found)


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = AdditiveModel().fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert 0 < AdditiveModel().fit(x[:0], y[:0]).scores(x[:1])[0] < 1


def test_quality_is_learned_from_labels(spark):
    draw = random.Random(3)
    good = [" ".join(draw.choice(["the", "house", "of", "garden", "and", "old", "it"]) for _ in range(60)) for _ in range(120)]
    bad = [" ".join(draw.choice(["BUY!!", "NOW!!", "$$$"]) for _ in range(60)) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(good + bad + [None, ""])), "doc_id bigint, text string")
    labels = docs.where("doc_id < 240 and doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality"))
    found = score_quality(docs, train_quality_model(docs, labels)).orderBy("doc_id").collect()
    assert all((r.score > 0.5) == (r.doc_id < 120) for r in found[:240])
    assert found[240].score == found[241].score


#: Plain statements of the rules; the parts are made up for the test.
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["@", "a", ".", "b-", "1", "22", "255", "300", " ", "+", "_", "(", ")", "4111111111111111", "x@y.z", "é", "+1 555 0100"]


def holds(kind, text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    return {
        "email": True,
        "ip": kind == "ip" and max(map(int, text.split("."))) <= 255,
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_rules_find_leftmost_matches():
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randint(0, 25)))
        expected = [(k, *m.span()) for k, p in RULES.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert [(personal_data.KINDS[k], s, e) for k, s, e in personal_data.spans_by_rule(text)] == expected


def test_personal_data_is_found_and_replaced(spark):
    draw = random.Random(8)
    texts = [f"{'mail to ' * 9}é{draw.randint(10, 99)} me{k}@mail.example or call +1 555 0100 {k:03} from 10.0.{k}.1 now" for k in range(90)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", "nothing here"])), "doc_id bigint, text string")
    tagger = personal_data.train_tagger(docs)
    found = personal_data.find_personal_data(docs, tagger, redacted="hidden")
    rows = found.orderBy("doc_id").collect()
    assert re.fullmatch(r"(mail to )+é\d\d <EMAIL> or call <PHONE> from <IP> now", rows[0].hidden)
    assert [(r.hidden, r.spans) for r in rows[90:]] == [(None, []), ("", []), ("nothing here", [])]
    tagged = tagger.tag([personal_data.classes_of(t) for t in texts[:20]])
    assert np.mean([len(personal_data.spans_of(t)) >= 2 for t in tagged]) > 0.8


def test_personal_data_side_by_side_is_found_and_replaced(spark):
    # All numbers are made up for the test.
    draw = random.Random(9)
    kinds = ["4845168114407329", "7536784127813050", "+1 (826) 555-4081", "190.137.223.204", "me@mail.example"]
    words = ["the", "house", "of", "garden,", "and", "old.", "it"]

    def around(middle):
        return " ".join([*draw.choices(words, k=14), middle, *draw.choices(words, k=14)])

    alone = [around(draw.choice(kinds)) for _ in range(400)]
    tagger = personal_data.train_tagger(spark.createDataFrame(list(enumerate(alone)), "doc_id bigint, text string"))
    rows = {
        "7536784127813050 4845168114407329": "<CARD> <CARD>",
        "2353820953013749 4550997810720808": "2353820953013749 <CARD>",  # the first fails the checksum
        "+1 (826) 555-4081 190.137.223.204": "<PHONE> <IP>",
        "+1 (843) 555-7672 170.106.47.218": "<PHONE> <IP>",
    }
    docs = spark.createDataFrame([(k, around(row)) for k, row in enumerate(rows)], "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs, tagger, redacted="text").orderBy("doc_id")
    hidden = [r[0] for r in found.select("text").collect()]
    assert [" ".join(text.split()[14:-14]) for text in hidden] == list(rows.values())


def test_pipeline_stages_keep_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, tables)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()


def test_personal_data_of_long_texts_takes_time_in_proportion():
    # Made up for the test: a server log with an address in every line, and a long row of digits.
    log = "".join(f"10.{k % 256}.7.{k // 256 % 256} GET /page/{k} mail me{k}@example.org\n" for k in range(3_000))
    tagger = SpanTagger(len(personal_data.KINDS))
    tracemalloc.start()
    (found, digits) = personal_data.find_spans([log, "7" * 100_000], tagger)
    hidden = personal_data.redact(log, found)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert hidden.count("<IP>") == hidden.count("<EMAIL>") == 3_000
    assert most < 120 << 20
