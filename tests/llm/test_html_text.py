import pytest

from boardwalk.llm.html_text import extract, main_text

PROSE = "A long sentence, with commas, tells the reader something about stones."


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        ("plain words", "plain words"),
        (f"<body><nav><a>Home</a></nav><article><h1>Caf&eacute; &amp;amp; co</h1><p><b>{PROSE}<br><p>Two\n  <i>par</i>ts&nbsp;x<br>y.</article><footer>f</footer>", f"Café &amp; co\n{PROSE}\nTwo parts x y."),
        (
            f"<div class='site-header'><h2>Site</h2></div><div id=wrap><div class=title><h1>T</h1></div><div class=body><p>{PROSE}</p><p>Short.</p><form>f</form></div>"
            f"<div class='sidebar'><p>{PROSE}</p></div><div id='comments'><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div></div>",
            f"T\n{PROSE}\nShort.",
        ),
        (f"<main><section><p>{PROSE}</p></section><aside>x</aside><section><ul><li>one<li>two</ul></section></main>", f"{PROSE}\none\ntwo"),
        (f"<article><header><h1>T</h1></header><script>var a='<p>no</p>'</script><!-- no --><div class='cookie-notice'>c</div><p>{PROSE}</article>", f"T\n{PROSE}"),
        (f"<table><tr><td>{PROSE}<td>b</table><ul class=related><li><a href='x>y'>{PROSE}</a></ul>", f"{PROSE}\nb"),
    ],
)
def test_articles(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<body><form action='x.aspx'><div class=nav><a>Home</a></div><div><p>{PROSE}</p><p>{PROSE}</p></div></form>", f"{PROSE}\n{PROSE}"),
        (f"<html><head><meta charset=utf-8><title>t</title><body><p>{PROSE}</p>", PROSE),
        (f"<head><link rel=x><p>{PROSE}</p>", PROSE),
        (f"<head><title>t</title>{PROSE}", PROSE),
        (
            f"<article><p>{PROSE}</p><h2 id='related-work'>Related</h2><p>{PROSE}</p><section id='discussion'><p>{PROSE}</p></section></article>",
            f"{PROSE}\nRelated\n{PROSE}\n{PROSE}",
        ),
        (f"<div><p>{PROSE}</p><p>See <a title='the hidden door' href=x>this door</a> now.</p><p hidden>no</p><p class='a hidden'>no</p></div>", f"{PROSE}\nSee this door now."),
        (f"<div id=discussion><p>{PROSE}</p><p>{PROSE}</p></div>", f"{PROSE}\n{PROSE}"),
        # Long comments below a short article, whose class tells of a sidebar beside it.
        (f"<div class='content has-sidebar'><p>{PROSE}</p></div><div class=comments>{f'<p>{PROSE} Yes.</p>' * 9}</div>", PROSE),
        (f"<div class=comments>{f'<p>{PROSE}</p>' * 9}</div><div>Short.</div>", "Short."),
        (f"<div>{f'<p>{PROSE}</p>' * 9}</div><div>That was all there is to say.</div>", "\n".join([PROSE] * 9 + ["That was all there is to say."])),
        (
            f"<article><p>{PROSE}</p><div class='share-price'>The price of a share rose.</div><div class='social history'>Towns grew, says the author.</div>"
            "<div class='social'><a href=x>Post</a> <a href=y>Send</a></div></article>",
            f"{PROSE}\nThe price of a share rose.\nTowns grew, says the author.",
        ),
        (f"<article><ul><li><a href=x>Home</a><li><a href=y>News</a></ul><p>{PROSE}</p><ul><li>one</ul></article>", f"{PROSE}\none"),
    ],
)
def test_text_survives_tags_and_names_of_surroundings(page, text):
    assert main_text(page) == text


def test_deep_and_broken_pages():
    assert main_text("<div>" * 5000 + PROSE) == PROSE
    assert main_text('<p title="' * 2000) is not None
    assert main_text("</p></div><" + PROSE) == "<" + PROSE


def test_columns_stay(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "old", 3), (2, None, None, None)], "page_id long, html string, text string, n int")
    rows = extract(pages).collect()
    assert sorted(map(tuple, rows)) == [(1, 3, "a"), (2, None, "")]
