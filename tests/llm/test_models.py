"""Pages, toxicity, pieces and neighbours, on small inputs made up for the tests."""

from collections import Counter
import os
from itertools import product
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rivulet.llm.memory import worker_memory
from rivulet.llm.neighbours import ForestSettings, nearest_neighbours
from rivulet.llm.pages import extract_main_text, main_text, page_lines, shared_lines
from rivulet.llm.pieces import MARK, MODEL_FILE, PieceLattice, encode_texts, ship_model
from rivulet.llm.toxicity import Automaton, ToxicityModel, batch_hits, score_toxicity, train_toxicity


def test_page_lines_leave_out_furniture():
    html = """<html><head><title>t</title></head><body><nav>menu</nav><div class="ad">buy</div>
      <article><h1>Head &amp; tail</h1><p>One <b>two<br>three</p><script>x("</p>")</script>
      <form>ask</form><ul><li>item</li></ul><section id="comments">me too</section></article><footer>f</footer></body>"""
    assert page_lines(html) == [("Head & tail", True), ("One two three", True), ("item", True)]
    assert page_lines(None) == page_lines("") == []


@pytest.mark.parametrize("html, lines", [
    ('<p class="notice">x<p>Real text<p>More', ["Real text", "More"]),
    ('<p class="ad">x <b>y<div>Real text</div>', ["Real text"]),
    ('<ul><li class="ad">x<ul><li>y</ul>z<li>Real<li>More</ul>', ["Real", "More"]),
    ('<dl><dt class="ad">x<dd>Real</dl>', ["Real"]),
    ('<table><tr><td class="ad">x<td>Real<tr class="ad"><td>x<tr><td>More</table>', ["Real", "More"]),
    ('<section class="related-work"><p>Real</section><div class="related-posts">x</div><div id="site_header">x</div>', ["Real"]),
    ('<div class="wide cookie-banner">x</div><h2>Real</h2>', ["Real"]),
])
def test_furniture_ends_where_html_ends_it(html, lines):
    assert page_lines(f"<article>{html}</article>") == [(line, True) for line in lines]


def test_odd_pages(spark):
    rows = [(1, "u", None), (1, "u", None), (None, None, "<p>" + "long " * 200_000), (2, "u", "<b"), (3, "u", "a < b &amp; c")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("old"))
    got = sorted((r["page_id"] or 0, r["text"]) for r in extract_main_text(df).collect())
    assert got == [(0, ("long " * 200_000).strip()), (1, ""), (1, ""), (2, "<b"), (3, "a < b & c")]
    assert extract_main_text(df.limit(0)).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    assert shared_lines("abcbdab", "bdcaba") and len(shared_lines("abcbdab", "bdcaba")) == 4
    assert shared_lines("abc", "") == set() and shared_lines("abc", "abc") == {0, 1, 2}


def test_lines_shared_with_the_nearest_page_go(spark):
    page = "<div>Our site</div><p>Story {0} is about {0} and nothing but {0}.</p><div>Call us</div>"
    rows = [(i, f"http://h.example/{i}", page.format(w)) for i, w in enumerate(["frogs", "toads", "newts"])]
    rows += [(9, None, None), (10, "", "")]
    got = {r["page_id"]: r["text"] for r in
           extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "Story frogs is about frogs and nothing but frogs.", 1: "Story toads is about toads and nothing but toads.",
                   2: "Story newts is about newts and nothing but newts.", 9: "", 10: ""}


def test_short_texts_lose_long_menus_and_copies_stay():
    menu = ["Home, news, sport, weather, travel and everything else", "We keep small files on your device"]

    def text(page, *neighbours):
        return main_text([{"line": line, "main": False} for line in page], page, neighbours)
    frogs, toads, newts = ([*menu, f"All {w}."] for w in ("frogs", "toads", "newts"))
    assert text(toads, frogs, newts) == text(toads, None, newts) == text(toads, toads, newts) == "All toads."
    assert text(toads, toads, None) == "\n\n".join(toads)
    story = ["A long story about a toad that lived under a stone by the river", "It slept there all winter"]
    assert text([menu[1], *story, "Monday"], [menu[1], *story, "Sunday"], frogs) == "\n\n".join([*story, "Monday"])


def test_sentences_that_articles_share_stay(spark):
    page = "<div>Our site</div><article><p>All about {0}.</p><p>To be continued.</p></article>"
    rows = [(i, f"http://h.example/{i}", page.format(w)) for i, w in enumerate(["frogs", "toads"])]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id")
    assert [r["text"] for r in got.collect()] == [f"All about {w}.\n\nTo be continued." for w in ("frogs", "toads")]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_terms_within_one_edit():
    terms = ["abcabc", "bacab", "cab"]
    automaton = Automaton(terms)
    for letters in product("abc", repeat=6):
        for word in ("".join(letters), "".join(letters)[:5]):
            # The first letter must be right, and short terms have no misspellings.
            found = automaton.match(word)
            near = [edits(word, t) for t in terms if len(t) > 3 and word[0] == t[0] and edits(word, t) <= 1]
            assert (found is not None) == bool(near), (word, found, near)
    assert Automaton(["vile*"]).match("vileness") == ("vile*", 0)


@pytest.mark.parametrize("word, found", [
    ("1diot", ("idiot", 1)), ("1idiot", ("idiot", 1)), ("1di0t", None), ("pidiot", None), ("idio", ("idiot", 1)),
    # The short term has no misspellings, though a longer one begins with it.
    ("ide", None), ("idio7s", ("idiots", 1))])
def test_digits_stand_for_first_letters(word, found):
    assert Automaton(["idiot", "idi", "idiots"]).match(word) == found


def test_toxicity_learns_terms_and_catches_misspellings(spark):
    clean = [f"plain words number {i} about rivers and lakes" for i in range(300)]
    toxic = [f"you are a dreadful person number {i} of rivers" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 300).cast("int").alias("toxic"))
    model = train_toxicity(docs, labels)
    probes = ["what a dreadful thing", "what a dreadfull thing", "rivers and lakes", None, ""]
    got = score_toxicity(spark.createDataFrame(list(enumerate(probes)), "i long, text string"), model)
    assert [r["toxicity"] >= 0.5 for r in got.orderBy("i").collect()] == [True, True, False, False, False]


def test_scoring_holds_a_small_part_of_a_batch():
    texts = pa.array([None, "", *(f"dreadful {'-' * 6000} {i}" for i in range(5000))])
    tracemalloc.start()
    try:
        hits = [row for part in batch_hits(ToxicityModel(("dreadful",)), iter([texts])) for row in part.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert hits == [[0, 0, 0]] * 2 + [[1, 0, 0]] * 5000
    assert peak < texts.nbytes / 2


def test_a_worker_remembers_for_one_operator_only():
    first = worker_memory("first", 1)
    first["word"] = 1
    assert worker_memory("first", 1) is first and first
    assert worker_memory("second") == {} and not first


@pytest.fixture(scope="module")
def lattice():
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return PieceLattice(SentencePieceProcessor(model_file=model), n_best=3)


@pytest.mark.parametrize("word", [f"{MARK}the", "there", "é1", f"{MARK}{MARK}ab", "a\nb"])
def test_search_agrees_with_all_segmentations(lattice, word):
    model = lattice.processor
    every = []
    for cuts in product([0, 1], repeat=len(word) - 1):
        parts, start = [], 0
        for at, cut in enumerate([*cuts, 1], 1):
            if cut:
                parts.append(word[start:at])
                start = at
        scores = []
        for part in parts:
            known = list(lattice._pieces.iter(part)) if part in lattice._pieces else []
            exact = [s for _, (n, s, _) in known if n == len(part)]
            if not exact and len(part) > 1:
                break
            scores.append(exact[0] if exact else lattice._byte_score * len(part.encode()))
        else:
            every.append(sum(scores))
    assert model.vocab_size() and [s for s, _ in lattice.search(word, 3)] == pytest.approx(sorted(every, reverse=True)[:3])


@pytest.mark.parametrize("text", ["the cat, there", "a b", "é1 ab", "x"])
def test_every_segmentation_has_its_pieces(lattice, text):
    whole = lattice.search(MARK + text.replace(" ", MARK), 3)
    got = lattice.encode(text)
    assert [s for s, _ in got] == pytest.approx([s for s, _ in whole])
    assert len({tuple(ids) for _, ids in got}) == len(got) > 1
    for score, ids in got:
        assert lattice.decode(ids) == text
        assert score == pytest.approx(sum(
            lattice._byte_score if lattice.processor.is_byte(i) else lattice._pieces.get(lattice.processor.id_to_piece(i))[1]
            for i in ids.tolist()))


def test_parts_gone_through_together_are_segmented_as_if_alone(lattice):
    parts = [f"{MARK}{a}{b}" for a in ("", "the", "Over", "ñand", "xqz") for b in ("s", "there", "ing", "qqv", "ation")]
    for part, (ids, score, loss) in zip(parts, lattice.best_ways(parts), strict=True):
        (best, pieces), (second, _) = lattice.search(part, 2)
        assert score == best and loss == pytest.approx(best - second)
        assert loss < 1e-9 or np.frombuffer(ids, np.int32).tolist() == list(pieces)


def test_few_parts_of_a_text_are_searched_alone(lattice, monkeypatch):
    searched = []
    search = PieceLattice.search
    monkeypatch.setattr(PieceLattice, "search", lambda self, part, n: searched.append(part) or search(self, part, n))
    words = ["".join(letters) for letters in product("bdgkm", "aeo", "lnrst", "iu", "fpx")]
    assert lattice.decode(lattice.encode(" ".join(words))[0][1]) == " ".join(words)
    assert len(searched) < len(words) / 10


def test_parts_in_use_stay_remembered(lattice, monkeypatch):
    monkeypatch.setattr("rivulet.llm.pieces.REMEMBERED", 8)
    monkeypatch.setattr(lattice, "_known", {})
    texts = [f"often {word}" for word in ("one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten")]
    alone = [lattice.encode(text)[0][1].tolist() for text in texts]
    known = lattice._known["recent"] | lattice._known["older"]
    assert f"{MARK}often" in known and f"{MARK}one" not in known and len(known) <= 8
    assert [found[0][1].tolist() for found in lattice.encode_all(texts)] == alone


def test_documents_get_the_pieces_of_their_second_best_segmentation(spark, lattice):
    row = encode_texts(spark.createDataFrame([("over there",)], "text string"), ship_model(spark)).first()
    assert len(row["scores"]) == 2 and len(row["other_pieces"]) == 1 and row["other_pieces"][0] != row["pieces"]
    assert lattice.decode(row["other_pieces"][0]) == "over there"


def test_pieces_give_back_any_text(spark):
    texts = ["Plain words.", " two  spaces ", "tabs\tand\r\nlines\x00", "中文 ñandú 🦊", "", None, "▁mark", "x" * 5000]
    got = encode_texts(spark.createDataFrame(list(enumerate(texts)), "i long, text string"), ship_model(spark))
    rows = got.orderBy("i").collect()
    # The word mark itself stands for a space, so a text that holds it comes back with spaces.
    assert [r["restored"] for r in rows] == [True, True, True, True, True, None, False, True]
    assert rows[4]["pieces"] == [] and rows[5]["pieces"] is None


def test_neighbours_agree_with_brute_force_on_few_vectors(spark):
    random = np.random.default_rng(0)
    points = random.standard_normal((300, 8))
    points[10:40] = points[10]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0, 10).collect()
    points = points.astype(np.float32).astype(float)
    for q in range(0, 300, 20):
        distances = np.sqrt(((points - points[q]) ** 2).sum(1))
        expected = [i for i in np.lexsort((np.arange(300), distances)) if i != q][:10]
        mine = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == q)
        assert [v for _, v in mine] == expected
    assert len(got) == 150


def test_walk_through_split_trees_finds_most_neighbours(spark):
    random = np.random.default_rng(1)
    points = random.standard_normal((3000, 24)).astype(np.float32).astype(float)
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    # Small leaves and groups, so that trees are deep and leaves meet their queries in several tasks.
    settings = ForestSettings(leaf_size=50, group_rows=20)
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0, 10, settings=settings).collect()
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in got}
    true = {(q, int(i)) for q in range(0, 3000, 20)
            for i in np.argsort(((points - points[q]) ** 2).sum(1), kind="stable")[1:11]}
    assert len(got) == len(found) == len(true) and len(true & found.keys()) >= 0.9 * len(true)
    assert all(score == pytest.approx(np.linalg.norm(points[q] - points[i])) for (q, i), score in found.items())


@pytest.mark.parametrize("rows, expected", [
    ([], []), ([(1, None), (2, [0.0, 0.0])], []), ([(20, [1.0, 2.0])], []),
    # The vector of another length takes no part; the repeated row counts once.
    ([(20, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (3, [4.0, 4.0]), (40, [1.0])], [(20, 1, 1, 1.0), (20, 2, 3, 5.0)]),
])
def test_few_or_no_vectors(spark, rows, expected):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect())) == expected


def test_most_pieces_are_those_of_the_tokenizer(lattice):
    text = ("The international conference on water and energy will take place in the northern part of the country. "
            "Many people have said that they would like to see more of these meetings, because good ideas need time. "
            "Die Stadt hat im letzten Jahr mehrere neue Schulen gebaut. Le projet a commencé avec une petite équipe.")
    own, given = lattice.encode(text)[0][1].tolist(), lattice.processor.encode(text)
    assert lattice.encode("The international")[0][1].tolist() == lattice.processor.encode("The international")
    assert sum((Counter(own) & Counter(given)).values()) >= 0.85 * max(len(own), len(given))
