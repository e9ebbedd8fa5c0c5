"""Text extraction on small made-up pages."""

from __future__ import annotations

import random

import pytest

from tablelens.llm import page_text
from tablelens.llm.page_text import RUN, covered_tokens, main_text, page_blocks

ARTICLE = ("<nav><a href='/'>Home</a></nav><article><header><h1>A &amp; B</h1></header><p>one<b>two</b>\n three&nbsp;four"
           "<br>five<p>six<div class='reader-comments'>nice!</div><p>seven</article><footer>end</footer>")
NOTICE = "Our shop is closed on the first Monday of every month."


def _text(spark, rows):
    df = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, text string")
    got = main_text(df).orderBy("page_id").collect()
    assert all(r.n_chars == len(r.text) for r in got)
    return [r.text for r in got]


def test_article_wins_however_often_it_is_copied(spark):
    text = "A & B\nonetwo three four five\nsix\nseven"
    assert _text(spark, [("http://a.example/1", ARTICLE), ("http://a.example/2", ARTICLE), (None, ARTICLE)]) == [text] * 3


def test_repeated_runs_go_from_pages_without_an_article(spark):
    pages = [("http://a.example/1", f"<p>{NOTICE}</p><p>First story.</p>"),
             ("http://A.example/2", f"<div><p>Second story.<p>{NOTICE} Extra words.</div>"),
             ("http://b.example/1", f"<p>{NOTICE}</p>"), ("http://b.example/1", f"<p>{NOTICE}</p>")]
    assert _text(spark, pages) == ["First story.", "Second story.\nExtra words.", NOTICE, NOTICE]


def test_a_short_article_does_not_hide_the_story_beside_it(spark):
    page = "<div>The story {0} begins.</div><article><h2>Teaser</h2><p>Read more.</article><div>The story ends {0}.</div><p>" + NOTICE
    assert _text(spark, [(f"http://a.example/{i}", page.format(i)) for i in range(2)]) == [
        f"The story {i} begins.\nTeaser\nRead more.\nThe story ends {i}." for i in range(2)]


@pytest.mark.parametrize("shard_pages", [1, 3, 20_000])
def test_shards_of_a_host_change_nothing(spark, monkeypatch, shard_pages):
    monkeypatch.setattr(page_text, "SHARD_PAGES", shard_pages)
    # Made-up pages: each notice stands on two of them only, and one page repeats a line of its own.
    notices = [" ".join(f"n{n}w{w}" for w in range(RUN + 2)) for n in range(6)]
    own = " ".join(f"own{w}" for w in range(RUN))
    pages = [(f"http://a.example/{i}", f"<p>{notices[i % 6]}</p><p>Story{i} ends.</p>" + f"<p>{own}</p>" * 2 * (i == 4)) for i in range(12)]
    assert _text(spark, pages) == [f"Story{i} ends." + f"\n{own}" * 2 * (i == 4) for i in range(12)]


def test_covered_tokens_equal_a_plain_search():
    pick = random.Random(6)
    pages = [[" ".join(pick.choices("abc", k=pick.randint(1, 12))) for _ in range(pick.randint(0, 4))] for _ in range(25)]
    streams = [[t for block in page for t in (*block.split(" "), "\n")] for page in pages]
    runs = [{tuple(s[i:i + RUN]) for i in range(len(s) - RUN + 1)} for s in streams]
    for page, (stream, covered) in enumerate(zip(streams, covered_tokens(pages))):
        wanted = [False] * len(stream)
        for i in range(len(stream) - RUN + 1):
            if any(tuple(stream[i:i + RUN]) in r for other, r in enumerate(runs) if other != page):
                wanted[i:i + RUN] = [True] * RUN
        assert covered.tolist() == wanted


def test_odd_pages(spark):
    odd = [None, "", "   ", "<p>cut <b>off & <a hre", "a < b", "<!-- never closed", "<script>var t = '</p>';</script>x",
           "<div title='a > b' class=ad>buy</div>kept", "<p>" * 3000 + "deep", "<div>" * 3000 + "deep"]
    assert _text(spark, [(None, h) for h in odd]) == ["", "", "", "cut off &", "a < b", "", "x", "kept", "deep", "deep"]
    assert _text(spark, []) == []
    assert page_blocks("<ul><li>a<li>b</ul>")[2] == ["a", "b"]


def test_telling_words_around_an_article_do_not_hide_it():
    assert page_blocks("<body class='has-sidebar'><article class='post comments-open'><div class='entry-header'><h1>Title</h1>"
                       "</div><p>text<div class='comments'><article>nice!</article></div></article>")[0] == ["Title", "text"]
    around = "<div class='with-sidebar'>intro<main>text</main>more</div><div class='sidebar'>links</div>"
    assert page_blocks(around) == (["text"], [1], ["intro", "more", "links"], [False, False, True])
    assert page_blocks("<div class='page-header'>name</div><p>text")[3] == [True, False]
