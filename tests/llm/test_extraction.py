from matspark.llm.extraction import extract_main_text, main_text

PROSE = "This is the text of an article that was written for the people who read it with care and with patience."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
      <nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>{PROSE}</p> --><div class="top ad">{PROSE}</div>
      <article><h1>A &amp; B</h1><p><b>{PROSE}<br><p>Short,&nbsp;but
      here.</p><p>5 &lt; 6 < 7</p><div id="comments"><p>{PROSE}</p></div><form>{PROSE}</form></article>
      <aside>{PROSE}</aside><footer>{PROSE}</footer>"""
    assert main_text(page) == f"A & B\n{PROSE}\nShort, but here.\n5 < 6 < 7"


def test_blocks_without_article_markup_are_judged():
    links = "".join(f'<a href="/{i}">some words of a link</a> ' for i in range(9))
    page = f"<div>{links}</div><p>Near links</p><div>{links}</div><h2>Near prose</h2><p>{PROSE}</p><p>Also near</p>"
    assert main_text(page) == f"Near prose\n{PROSE}\nAlso near"


def test_link_lists_within_an_article_go():
    links = "".join(f'<li><a href="/{i}">Another story {i}</a></li>' for i in range(5))
    page = f"<article><h1><a href='/'>Title</a></h1><p>By <a href='/x'>Somebody</a></p><p>{PROSE}</p><h2>Part</h2><p>{PROSE}</p><h2>More news</h2><ul>{links}</ul></article>"
    assert main_text(page) == f"Title\n{PROSE}\nPart\n{PROSE}"


def test_blocks_within_a_link_count_as_linked():
    card = f'<a href="/other"><div><h3>Other story</h3><p>{PROSE}</p></div></a>'
    assert main_text(f"<div><p>{PROSE}</p><p>{PROSE}</p></div><div>{card}</div>") == f"{PROSE}\n{PROSE}"
    assert main_text(f'<p><a name="top">{PROSE}</p>') == PROSE


def test_names_that_describe_the_whole_page():
    assert main_text(f'<div class="layout with-sidebar"><p>{PROSE}</p><div class="sidebar"><p>{PROSE}</p></div></div>') == PROSE
    assert main_text(f'<a href="#b">Skip</a><div class="widget"><h1>Title</h1><p>{PROSE}</p><div class="ad">{PROSE}</div></div>') == f"Title\n{PROSE}"
    assert main_text(f'<div class="ad">{PROSE}</div><article></article>') == ""


def test_long_body_beside_a_teaser_article():
    body = "\n".join([PROSE] * 5)
    page = "<div>" + "".join(f"<p>{line}</p>" for line in body.split("\n")) + f"</div><article><p>{PROSE}</p></article>"
    assert main_text(page) == body


def test_broken_markup():
    assert main_text("plain words") == "plain words"
    assert main_text("<p>open <b>tag <!-- never closed") == "open tag"
    assert main_text("a <p class='x") == "a"
    assert main_text("<script>alert(1)") == ""


def test_odd_rows(spark):
    rows = [(1, "u", f"<p>{PROSE}</p>", "x"), (1, "u", f"<p>{PROSE}</p>", "x"), (None, None, None, None), (2, "u", "", "x"), (3, "u", "<article>" + "<p>é</p>" * 50_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == pages.columns
    assert sorted((str(r.page_id), len(r.text)) for r in found.collect()) == [("1", len(PROSE)), ("1", len(PROSE)), ("2", 0), ("3", 99_999), ("None", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
