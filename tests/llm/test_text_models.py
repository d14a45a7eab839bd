"""Encoding, scoring and extraction functions on small texts made up for the tests."""

import os
import re

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quiltline.llm import byte_bpe, html_text, imatch, language, packing, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BPE = byte_bpe.load_bpe(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
EXACT = tiktoken.Encoding("exact", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=BPE.ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab e'st\n\t1²é日　\x1c.🙂") | st.text(), max_size=5))
def test_byte_bpe_gives_the_exact_ids_and_the_bytes_back(texts):
    for text, packed in zip(texts, BPE.encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == EXACT.encode_ordinary(text)
        assert BPE.decode(packed) == text.encode("utf-8")


@pytest.mark.parametrize("text", ["a" * 20_000, "ab" * 9_999, "=" * 5_000 + "x"])
def test_byte_bpe_long_pretokens(text):
    assert np.frombuffer(BPE.encode([text])[0], "<u4").tolist() == EXACT.encode_ordinary(text)


def test_rank_queue_gives_lowest_rank_first():
    queue = byte_bpe.RankQueue(50_000)
    queue.push(np.array([40_000, 3, 64, 3]), np.array([1, 2, 3, 4]))
    assert [(rank, places.tolist()) for rank, places in iter(queue.pop, None)] == [
        (3, [2, 4]), (64, [3]), (40_000, [1])]


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="aB É'1.\n<|>endoftxt日Σ") | st.text(alphabet="abesß àí÷øÿ\u0301.,?") | st.text())
def test_word_tokenizer_equals_whole_text_encoding(text):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    found = np.frombuffer(packing.load_tokenizer(path).encode([text])[0], "<u4").tolist()
    assert found == whole.encode(text, add_special_tokens=False).ids


def test_best_fit_keeps_capacity_and_leaves_no_gaps():
    sizes = np.random.default_rng(0).integers(1, 101, 500)
    bins, offsets, filled = packing.best_fit(sizes, 100)
    for own in range(len(filled)):
        held = sorted(zip(offsets[bins == own], sizes[bins == own]))
        assert [o for o, _ in held] == np.cumsum([0, *(s for _, s in held)])[:-1].tolist()
        assert sum(s for _, s in held) == filled[own] <= 100
    least = max(np.ceil(sizes.sum() / 100), (sizes > 50).sum())  # no packing needs fewer
    assert len(filled) <= 11 / 9 * least + 1  # what best-fit decreasing guarantees


def test_toxic_sentence_is_learned_from_document_labels():
    clean = [f"The garden has {n} trees. It rains in spring. We walk home." for n in range(60)]
    toxic = [f"The garden has {n} trees. You are a gnarf. We walk home." for n in range(30)]
    model = toxicity.fit(clean + toxic, [0] * 60 + [1] * 30)
    text = "It rains. What a gnarf he is! We walk home."
    assert model.score(text) > 0.7 > 0.3 > model.score("It rains in the garden.")
    assert [text[s["begin"]:s["end"]].strip() for s in model.locate(text, 0.7)] == ["What a gnarf he is"]
    assert model.score("") == 0
    assert 0 < toxicity.fit(["a"], [0]).score("b") < 1


def test_length_alone_is_not_toxic():
    model = toxicity.SentenceModel({"gnarf$": 10.0, "gar": 3.0}, -8.0)
    book = "It rains in spring. We walk home to the garden. " * 40_000
    assert model.score(book) < 0.1 and model.score(book + "You gnarf!") > 0.7
    unsure = toxicity.fit(["a b", "a b", "a b"], [0, 0, 1])
    assert unsure.score("We walk. " * 1000) == unsure.score("We walk.") < 0.7


SENTENCE = "The house is on the hill, and it was built for a man who had come from the sea in the year of the storm"
#: Whole pages made up for the test; each must give its whole article.
ODD_PAGES = {
    "no end of the head": f"<head><title>T</title><h1>A house</h1><p>{SENTENCE}.</p>",
    "head without body tag": f"<html><head><meta charset=utf-8><p>{SENTENCE}.</p><p>It was old.",
    "open anchor": f"<body><a name='top'><h1>A house</h1><p>{SENTENCE}.</p><p>It was old.</p>",
    "open link": f"<body><article><p><a href='/x'>See</a> this.</p><p>So <a href=/y>it is</p><p>{SENTENCE}.</p></article>",
    "wrapper named search": f"<body><div class='search-page'><article><h1>A house</h1><p>{SENTENCE}.</p></article></div>",
    "wrapper named menu": f"<body><div id=menu-page><h1>A house</h1><p>{SENTENCE}.</p></div><div class=ad>Buy it.</div>",
    "names inside": f"<body><article><div class=life-form><p>{SENTENCE}.</p></div><div class=market-share>Up by one.</div></article>",
    "linked sentence": f"<body><article><p>{SENTENCE}.</p><ul><li><a href=/a>The old mill by the river is near</a>.</ul></article>",
    "formula": f"<body><article><p>{SENTENCE}.</p><p><math><mi>E</mi><mo>=</mo><mi>m</mi></math></p></article>",
    "other language": "<body><div><h1>Talo</h1><p>" + "Vanha talo seisoi korkealla mäellä, josta avautui näkymä merelle. " * 4 + "</p></div>",
}


@pytest.mark.parametrize("name", ODD_PAGES)
def test_odd_pages_keep_their_article(name):
    shown = re.sub(r"<title>.*?</title>|<div class=ad>.*?</div>", "", ODD_PAGES[name])
    shown = re.sub(r"</?(a|math|mi|mo)\b[^>]*>", "", shown)
    blocks = [" ".join(b.split()) for b in re.split(r"<[^>]*>", shown)]
    assert html_text.main_text(ODD_PAGES[name]) == "\n".join(filter(None, blocks))


def test_boilerplate_by_name_and_reader_comments_go():
    page = (f"<body><div class=site-footer>{SENTENCE}.</div><article><p>{SENTENCE}.</p><p>Yes.</p></article>"
            f"<div class='comment-list'><p>{SENTENCE}, I think.</p></div><div class=notice>{SENTENCE}.</div>")
    assert html_text.main_text(page) == f"{SENTENCE}.\nYes."


def test_language_gradients_match_differences():
    net = language.ByteNetwork(["a", "b"], units=3, seed=1)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    data, filled = (np.concatenate(x) for x in zip(*(
        language.windows(language.text_bytes(t)) for t in ("abc de", "xyz"))))
    label = np.array([0, 1])

    def loss():
        p = net.positions(data, filled)
        counted = (language.IN_WORD[data] & filled).T
        return -(np.log(p[:, np.arange(2), label]) * counted).sum() / counted.sum()

    found = language.gradients(net, data, filled, label)
    for name, place in (("out", (0, 1)), ("gates_f", (1, 2)), ("state_b", (0, 1)), ("table_f", (ord("b"), 7))):
        net.weights[name][place] += 1e-2
        up = loss()
        net.weights[name][place] -= 2e-2
        down = loss()
        net.weights[name][place] += 1e-2
        assert found[name][place] == pytest.approx((up - down) / 2e-2, abs=2e-3)


def test_languages_are_told_apart():
    rng = np.random.default_rng(2)
    draw = lambda words: " ".join(rng.choice(words.split(), 30))
    english, german = "the and house with water green", "der und haus mit wasser grün"
    net = language.fit([draw(english) for _ in range(40)] + [draw(german) for _ in range(40)],
                       ["en"] * 40 + ["de"] * 40, steps=80, batch=64)
    labels, scores = language.predict_texts(net, [draw(english), draw(german).upper(), None, "", "12 + 3"])
    assert labels == ["en", "de", "und", "und", "und"] and min(scores[:2]) > 0.5 and scores[2:] == [0, 0, 0]


PAGE = """<html><head><title>T</title><body><nav><a href=/>Home</a></nav><header>Site name</header>
<div class="ad">Buy the best of all the beds in the world, and get it for the price of one.</div>
<article><h1>Bed &amp; bath</h1><script>var t = "</p>";</script><p>The <b>bed</b>  is in the room that
has a view of the sea.<br>It is old.<p>Yes.</article>
<aside>The most read of the week is on this list</aside><section class=comments><p>I am of the view that it is
not the best of all the beds that there are in the world.</p></section><footer>&copy; Us</footer>"""


def test_article_text_without_what_surrounds_it():
    assert html_text.main_text(PAGE) == "Bed & bath\nThe bed is in the room that has a view of the sea. It is old.\nYes."
    assert html_text.main_text(None) == html_text.main_text("<p></p>") == ""


def test_fingerprints_are_equal_for_equal_texts_and_near_for_edited_ones():
    words = [f"w{n}" for n in range(400)]
    band, terms = np.ones(1 << imatch.SKETCH_BITS, bool), imatch.Terms()
    of = lambda text: imatch.fingerprint(terms.of(text), band)
    whole, edited, other = " ".join(words), " ".join(words[:360]), " ".join(f"v{n}" for n in range(400))
    assert imatch.likeness(of(whole), of(whole)) == 1
    assert imatch.likeness(of(whole), of(edited)) > 0.6 > 0.1 > imatch.likeness(of(whole), of(other))
    assert of("") == of("?!") == "ff" and imatch.likeness("ff", of(whole)) == 0


def test_language_is_learned_from_long_texts_only(spark):
    english, german = "the house is on the hill and it was old. ", "das haus steht auf dem berg und es war alt. "
    rows = [(n, (german if n % 2 else english) * 700 + " " * n, "de" if n % 2 else "en") for n in range(60)]
    rows += [(None, None, "en"), (61, "", "de"), (62, "12 + 3", None)]
    net = language.fit_on_sample(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    labels, scores = language.predict_texts(net, [german * 3, english.upper(), "½ ² ١", "½ haus steht auf dem berg"])
    assert labels == ["de", "en", "und", "de"] and scores[2] == 0
