"""Main text of made-up pages: layouts that hosts share, odd markup and odd rows."""

import random

import pytest

from streamkeep.llm.main_text import extract_main_text, text_within

LAYOUTS = {
    "a.example": '<html><body class="p{n}"><div id="top"><a href="/">Home</a></div><div class="wrap"><div class="col-{n} story">{main}</div>'
                 '<div class="col-{n} side"><p>{aside}</p></div></div><div class="legal">Rights</div></body></html>',
    "b.example": "<html><body><header><h2>Site</h2></header><nav><ul><li>One<li>Two</ul></nav><main><article>{main}"
                 '<section class="comments"><p>{aside}</p></section></article></main><footer>End</footer></body></html>',
}


def prose(rng, n):
    return " ".join(rng.choice(["rain", "falls", "over", "quiet", "hills", "and", "rivers", "rise"]) for _ in range(n)) + "."


def page(host, n, rng):
    """A page of the host and its main text. Every fifth article is shorter than what stands beside it."""
    words = 6 if n % 5 == 0 else 60
    blocks = [f"Title {n}", *(prose(rng, words) for _ in range(1 if n % 5 == 0 else 3))]
    main = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}</p>" for b in blocks[1:])
    return LAYOUTS[host].format(n=n, main=main, aside=prose(rng, 12)), "\n".join(blocks)


def test_pages_of_a_host_agree(spark):
    rng = random.Random(5)
    rows = [(n, f"https://{host}/{n}", *page(host, n, rng)) for host in LAYOUTS for n in range(1, 31)]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    found = {(r["page_id"], r["url"]): r["text"] for r in extract_main_text(pages).collect()}
    assert found == {r[:2]: r[3] for r in rows}


@pytest.mark.parametrize("html, text", [
    ("<p>a &amp; b&nbsp;c &#233; &lt;i&gt;</p>", "a & b c é <i>"),
    ("<div>one<br>two  <b>th</b>ree\n four</div>", "one two three four"),
    ("<p>first<p>second<ul><li>x<li>y</ul>", "first\nsecond\nx\ny"),
    ("<p>keep<script>if (a < b) { x('</p>') }</script><style>p{}</style></p><!-- <p>gone</p> -->", "keep"),
    ("<p>cut <b>off", "cut off"),
    ("<p>5 < 6 and 7 > 3</p>", "5 < 6 and 7 > 3"),
    ("<form><p>name</p></form>", ""),
    ("no markup at all", "no markup at all"),
    ("", ""),
])
def test_markup(html, text):
    assert text_within(html, []) == text


def test_odd_rows(spark):
    long = "<p>" + "word " * 200_000 + "</p>"
    rows = [(1, None, None), (2, "not an address", "<p>a</p>"), (None, "https://h.example/", "<p>b</p>"), (3, "https://h.example/", long),
            (4, "https://h.example/", ""), (2, "not an address", "<p>a</p>")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, host int")
    found = [(r["page_id"], r["url"], r["text"]) for r in extract_main_text(pages).collect()]
    texts = ["", "a", "b", ("word " * 200_000).strip(), "", "a"]
    assert sorted(found, key=str) == sorted(((*r[:2], t) for r, t in zip(rows, texts)), key=str)
    assert extract_main_text(pages.limit(0)).collect() == []
