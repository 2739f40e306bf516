from menucast.llm.html_text import extract_text, main_text

LONG = "Some sentences, of the article. They go on for a while, and then they end. " * 4


def test_article_without_what_surrounds_it():
    page = f"""<html><head><title>no</title><style>p{{}}</style><script>var a = "</p><p>no</p>";</script></head><body class="has-sidebar">
      <header><p>Site name</p></header><nav><ul><li><a href="/">no</a></ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
      <div class="wrap sidebar-right"><article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>&nbsp;part<br>goes on.<p>{LONG}
      <form><label>Mail</label><input name=x></form><div class="ad">Buy</div><ul><li>one<li>two</ul></article></div>
      <aside>no</aside><section id="comments"><div class="comment"><p>{LONG}</p></div></section><!-- <p>no</p> --><footer>no</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["A & B", "First bold part goes on.", LONG.strip(), "one", "two"])


def test_paths_with_much_text_are_chosen_without_landmarks():
    links = "".join(f'<div><a href="/{i}">Go to page {i}</a></div>' for i in range(20))
    page = f"<body><table><tr><td>{links}</td><td><div id=story><h2>Head</h2><p>{LONG}</p><p>Short one.</p><p>{LONG}</p></div></td></tr></table>"
    assert main_text(page) == "\n\n".join(["Head", LONG.strip(), "Short one.", LONG.strip()])


def test_odd_markup():
    assert main_text("") == main_text("<p>") == main_text("<script>x") == ""
    assert main_text("plain 1 < 2 text") == "plain 1 < 2 text"
    assert main_text("<article><p a='>'>x</p></div></article>") == "x"
    assert main_text("<article>" + "<div>" * 5000 + "deep") == "deep"


def test_rows(spark):
    rows = [(1, None, None, "c"), (None, "u", "<article><p>x</p></article>", "c"), (2, "u", "", "c"), (2, "u", "", "c")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted((r.text, r.n_chars) for r in found.collect()) == [("", 0), ("", 0), ("", 0), ("x", 1)]


def test_a_long_text_beside_the_landmark_stays():
    story = [f"{i}. " + "The story goes on, as long stories do. " * 12 for i in range(20)]
    cards = "".join(f"<div><p>Card {i}: {'one more story, in short. ' * 4}</p></div>" for i in range(6))
    page = f"<body><div class=post>{''.join(f'<p>{p}</p>' for p in story)}</div><article>{cards}</article></body>"
    assert [p for p in story if p.strip() not in main_text(page)] == []


def test_class_names_alone_remove_nothing():
    for name in ("post category-social", "content has-sidebar", "sidebar"):
        assert main_text(f"<body><nav>no</nav><div class='{name}'><h1>Head</h1><p>{LONG}</p><p>{LONG}</p></div></body>") == "\n\n".join(["Head", LONG.strip(), LONG.strip()])


def test_lists_and_tables_of_an_article_stay():
    items = [f"{i} g of it" for i in range(12)]
    for inner in ("<ul>" + "".join(f"<li>{i}" for i in items) + "</ul>", "<table>" + "".join(f"<tr><td>{i}" for i in items) + "</table>"):
        for tag in ("article", "div"):
            page = f"<body><ul><li><a href='/'>Home</a></ul><{tag} class=text><p>{LONG}</p>{inner}<p>{LONG}</p></{tag}><div class=ad>Buy</div></body>"
            assert main_text(page).split("\n\n") == [LONG.strip(), *items, LONG.strip()]


def test_very_large_and_broken_markup_takes_time_in_proportion():
    assert main_text("<div><x>" * 100_000 + "deep") == "deep"
    assert main_text("<p>text</p>" + "<a " * 350_000) .startswith("text")
    assert main_text("<h1>" * 50_000 + "<li>a" * 50_000 + "</b></i></ul>" * 50_000).count("a") == 50_000
