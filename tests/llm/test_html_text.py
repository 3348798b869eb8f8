import random
import time

import pytest

from estatelake.llm.html_text import build_tree, html_to_text, render

PAGE = """<!doctype html><title>no</title><body><h1>Head  &amp; line</h1><p>One <b>two</b>
three<p>Four<br>five<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul><div hidden>no</div>
<div style="display: none">no</div><table><tr><th>Name<th>Qty<tr><td>apple pie<td>3<tr><td colspan=2>total<td>9</table>
after<pre>  a
   b</pre><script>if (a<b) "</p>"</script>end <span>t</span>ail"""
TEXT = """Head & line

One two three

Four
five

- a
- b
  3. x
  4. y
- c

Name       Qty
apple pie  3
total           9

after

  a
   b

end tail"""


def test_layout():
    assert render(build_tree(PAGE)) == TEXT


def test_any_input_gives_a_result():
    cases = {"": "", "<": "<", "a<b": "a<b", "<table><td>x": "x", "</p></table>": "", "<td>q</td>": "q",
             "<div>" * 20_000 + "deep": "deep", "<!-- open": "", "<script>x": "", "a<br><br>b": "a\n\nb", '<a title="x>y">z': "z",
             "<ul><li><p>a</p><p>b</p></ul>": "- a\n\n  b", "&#0;&nbsp;&lt;p&gt;": "�\xa0<p>"}
    assert {page: render(build_tree(page)) for page in cases} == cases


def made_up_part(pick, depth, shown, words):
    """A random piece of a page; adds the words that a reader sees to ``words``."""
    if not depth or pick.random() < 0.2:
        word = "".join(pick.choices("abcdefgh", k=6))
        if shown:
            words.append(word)
        return f" {word} "
    tag = pick.choice(["div", "p", "b", "span", "section", "ul", "table", "div hidden", "div style='display:none'", "script"])
    if tag == "script":
        return f"<script>{made_up_part(pick, 0, False, words)}</script>"
    inside = "".join({"ul": "<li>", "table": "<tr><td>"}.get(tag, "") + made_up_part(pick, depth - 1, shown and " " not in tag, words)
                     for _ in range(pick.randint(1, 3)))
    return f"<{tag}>{inside}" + ("" if tag in ("p", "section") and pick.random() < 0.5 else f"</{tag.split()[0]}>")


def test_all_visible_words_are_kept_in_order():
    pick, total = random.Random(5), 0
    for _ in range(2000):
        words = []
        page = made_up_part(pick, 4, True, words)
        assert [w for w in render(build_tree(page)).split() if w != "-"] == words, page
        total += len(words)
    assert total > 2000


def test_head_ends_where_its_content_ends():
    cases = {"<head><title>T</title><p>Hello": "Hello", "<head>\n<meta a=b><title>T</title>\nHello <b>you</b>": "Hello you",
             "<head><title>T</title>\n<style>p</style><noscript><img alt=no></noscript><link>\n<body>x": "x",
             "<head><title>T</title></head>x": "x", "<head>&nbsp;x": "\xa0x"}
    assert {page: render(build_tree(page)) for page in cases} == cases


def test_quotes_delimit_values_only_after_an_equals_sign():
    cases = {'<table><td class="a"">T1</td><td class="a"">T2</td></table>': "T1  T2", "<p title=it's>Don't go</p>": "Don't go",
             """<p title = 'a>b' "hidden">x""": "x", '<p a=b" c>x</p>"y': 'x\n\n"y', '<p title="a>x': "x",
             "<p a= hidden>x": "x", "<p a=/ hidden>x": "", "<p a='x'hidden>x": "", "<p>x</p it's>don't": "x\n\ndon't"}
    assert {page: render(build_tree(page)) for page in cases} == cases


def test_cells_below_a_tall_cell_keep_their_column():
    page = "<table><tr><th rowspan=2>City<th colspan=2>Deals<tr><td>new<td>old<tr><td>Rome<td rowspan=9>1<td>2<tr><td>Oslo<td>3</table>"
    assert render(build_tree(page)) == "City  Deals\n      new    old\nRome  1      2\nOslo         3"


def test_numbers_visibility_and_ruby():
    cases = {"<ol><li>a<li value=5>b<li>c<li value=x>d</ol>": "1. a\n5. b\n6. c\n7. d",
             "<p style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no<ul><li>x": "yes\n\n- x",
             "<ruby>kan<rp>(<rt>ji<rp>)</ruby>": "kanji", "<div style='visibility:hidden;display:none'>a<b style='visibility:visible'>b": ""}
    assert {page: render(build_tree(page)) for page in cases} == cases


@pytest.mark.parametrize("part", ["<a ", "<b></i>", "<div>", "<p><button><div>", "<!--", "<a b='", "</", "<td></table>", "<li><ul>", "<title>"])
def test_broken_pages_take_linear_time(part):
    def seconds(size: int) -> float:
        page = part * (size // len(part))
        start = time.process_time()
        render(build_tree(page + "x"))
        return time.process_time() - start

    seconds(20_000)
    assert seconds(400_000) < 20 * max(seconds(100_000), 0.02)


def test_column(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, None), (2, "")], "page_id bigint, html string")
    assert [r.t for r in pages.select(html_to_text("html").alias("t")).collect()] == ["a", "a", None, ""]
    assert pages.limit(0).select(html_to_text("html")).count() == 0
