"""Main text of made-up pages with and without telling markup."""

from lendlake.llm import webpage

STORY = ["A headline", "The first part, which is long enough, says a lot. It has marks.", "Short end."]
AROUND = {
    "article": "<nav><ul><li><a href=/>Home</a></ul></nav><div class='ad'>Buy now, cheap, today.</div><article>{}"
               "<section class='comments'><p>Great, thanks, bye.</p></section></article><footer>&copy; us, 2024.</footer>",
    "plain": "<div id=top-menu><a href=/>Home</a> <a href=/x>News</a></div><div class=content>{}</div>"
             "<div><a href=1>One</a> | <a href=2>Two</a></div><div class='cookie-notice'>We use cookies, yes.</div>"
             "<form>Search: <input></form>",
}
BODIES = [
    "<h1>A headline</h1><p>The <b>first</b> part,\n which is long&nbsp;enough, says a lot. It has marks.</p><p>Short end.</p>",
    "<h2>A headline</h2><p>The first part, which is<br>long enough, says a lot. It has marks.<p>Short end.<script>x='</p>'</script>",
]


def test_article_is_kept_and_the_rest_left_out():
    for around in AROUND.values():
        for body in BODIES:
            page = f"<html><head><title>No</title><style>p{{}}</style></head><body>{around.format(body)}</body></html>"
            assert webpage.main_text(page) == "\n\n".join(STORY)


def test_names_of_the_layout_do_not_hide_the_article():
    aside = "<div class=sidebar><p>Other news, in short.</p></div><div id=comments><p>Great, thanks, bye.</p></div>"
    for name in ("has-sidebar", "no-sidebar", "content with-sidebar", "comments-open", "sidebar-layout", "widget"):
        for tag in ("article", "main", "div"):
            page = f"<body><div class='{name}'><{tag}>{BODIES[0]}</{tag}>{aside}</div><footer>&copy; us</footer></body>"
            assert webpage.main_text(page) == "\n\n".join(STORY), (name, tag)


def test_ratios_choose_the_text_where_markup_does_not_tell(monkeypatch):
    """A longer list of short phrases around the story has the same tags and no telling names."""
    story = ["A headline", *(f"Part {i}, which is long enough, says a lot: it has marks, and it goes on. " * 4 + "End." for i in range(4))]
    body = f"<h1>{story[0]}</h1>" + "".join(f"<p>{part}</p>" for part in story[1:])
    phrases = "".join(f"<div>Blue shoes in size {i} for summer days</div>" for i in range(80))
    pages = {
        f"<body><div class=a1>{phrases}</div><div class=a2>{body}</div><div class=a3>{phrases}</div></body>",
        f"<body><article>{phrases}</article><article>{body}</article></body>",
        f"<body><div><div>{phrases}</div></div><section><div>{body}</div></section></body>",
    }
    for page in pages:
        assert webpage.main_text(page) == "\n\n".join(story)
    monkeypatch.setattr(webpage, "_ratios", lambda blocks: [1.0] * len(blocks))
    for page in pages:
        assert webpage.main_text(page) != "\n\n".join(story)


def test_odd_pages(spark, tmp_path):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p>a &lt;b&gt; &#233;"), (4, "u", "<<a <b></i></p>" * 50),
            (5, "u", "<div>" * 60000 + "deep" + "</div>" * 10), (6, "u", "<article><p>" + "word " * 100000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r for r in webpage.page_texts(spark, str(tmp_path)).collect()}
    assert [got[i]["text"] for i in (1, 2, 3, 5)] == ["", "", "a <b> é", "deep"]
    assert got[6]["n_chars"] == 499999
