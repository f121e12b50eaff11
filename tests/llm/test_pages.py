from time import process_time

import pytest

from riskloom.llm.common import set_up
from riskloom.llm.pages import extract_text, visible_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<title>no</title><p>One<p>Two <b>bold</b>\n words<br>next", "One\n\nTwo bold words\nnext"),
        ("<p>a</p><div>b</div><div>c</div>", "a\n\nb\nc"),
        ("<ul><li>x<li>y<ol start=3><li>i<li>j</ol></ul>", "- x\n- y\n  3. i\n  4. j"),
        ("<table><tr><th>Name<th>No<tr><td>Ann<td>1<tr><td>Benedict<td>22</table>", "Name      No\nAnn       1\nBenedict  22"),
        ("<p>seen<span hidden>not</span><i style='DISPLAY : none'>not</i><script>var a='<p>'</script>", "seen"),
        ("<pre>a\n  b</pre>c", "a\n  b\n\nc"),
        ("<td>loose</td></div></p>x<li>y", "loosex\n- y"),
        ("<b>" * 3000 + "deep", "deep"),
    ],
)
def test_layout(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(
    ("style", "seen"),
    [
        ("backface-visibility: hidden", True),
        ("-webkit-backface-visibility:hidden; color:red", True),
        ("--display: none", True),
        ("background: url('a;display:none')", True),
        ("display: none; display: block", True),
        ("/* display: none */", True),
        ("color: red; Visibility : Hidden", False),
        ("/* off */ display: none !important; display: block", False),
        ("background: url(a;b); visibility: collapse", False),
        ("content-visibility: hidden", False),
    ],
)
def test_style_hides_by_whole_property(style, seen):
    assert visible_text(f'<div style="{style}"><p>text</div>') == ("text" if seen else "")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>So <math><mi>x</mi> <mo>=</mo> <mn>2</mn></math> holds", "So x=2 holds"),
        ("<math><semantics><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>\\frac12</annotation></semantics></math>", "1 2"),
        ("<svg><title>no</title><desc>no</desc><defs><text>no</text></defs>no<g><text>Jan</text><text>Feb</text></g></svg>", "Jan Feb"),
        ("<svg><text><tspan x=0>one</tspan><tspan x=0>two</tspan></text><text display=none>no</text></svg>", "one two"),
        ("<p><svg><foreignObject><p>label</p></foreignObject></svg>", "label"),
        ("<div>a<svg/>b<math/>c</div>d", "abc\nd"),
        ("<svg><defs><path/><div>after", "after"),
        ("<svg><defs/><text><![CDATA[a < b]]></text></svg>", "a < b"),
        ("Note<textarea>\n a &lt; <b>\n  c</textarea>end", "Note  a < <b>\n  c end"),
        ("<textarea>left open", "left open"),
        ("<div>a<textarea/>b<select/>c</div>", "a b c"),
        ("In<select><option>Rome<option selected hidden>Oslo<option>Bern</select>now", "In Oslo now"),
        ("<select><option disabled>Pick<optgroup disabled><option>Rome</optgroup><option>Oslo<option>Bern</select>", "Oslo"),
        ("<select multiple><optgroup label=South><option>Rome</optgroup><option label=Oslo>no</select>", "South Rome Oslo"),
    ],
)
def test_drawings_formulas_and_forms(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<table><tr><th colspan=2>Name<th>Age<tr><td>Ann<td>Lee<td>31</table>",
            "Name      Age\nAnn  Lee  31",
        ),
        ("<table><tr><td rowspan=2>fruit<td>apple<tr><td>pear<tr><td>root<td>beet</table>", "fruit  apple\n       pear\nroot   beet"),
        (
            "<table><tr><td rowspan=2 colspan=2>both<td>x<tr><td>y<tr><td>a<td>b<td>c</table>",
            "both  x\n      y\na  b  c",
        ),
        ("<table><tr><td colspan=2>a long heading<td>z<tr><td>a<td>b<td>c</table>", "a long heading  z\na  b            c"),
        ("<table><thead><tr><td rowspan=0>h<td>i<tbody><tr><td>j<td>k</table>", "h  i\nj  k"),
        ("<table><tr><td colspan=900>all<td>b<tr><td colspan=x rowspan=-1>c</table>", "all  b\nc"),
    ],
)
def test_spanning_cells_keep_columns_aligned(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div style='visibility:hidden'>no<p style='visibility:visible'>yes<b>too</b></p>no</div>", "yestoo"),
        ("<div style='visibility:hidden'><i style='visibility:inherit'>no</i><img alt=no></div>", ""),
        ("<div style='display:none'><p style='visibility:visible'>no</div>", ""),
        ("<table><tr style='visibility:collapse'><td style='visibility:visible'>no<tr><td>yes</table>", "yes"),
        ("<details><summary>More</summary>folded<p>folded</details>after", "More\nafter"),
        ("<details open><summary>More</summary>shown</details>", "More\nshown"),
    ],
)
def test_visibility_is_inherited_and_closed_details_are_folded(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("page", ["<div>" * 50_000, "<p><table><td>" + "<div>" * 50_000, "<table><td>" * 10_000, "<b></i>" * 50_000])
def test_deep_pages_take_time_in_line_with_their_length(page):
    start = process_time()
    assert visible_text(page + "deep") == "deep"
    assert process_time() - start < 20


def test_rows(spark):
    set_up(spark)
    rows = [(1, None, "old"), (2, "<p>a", "old"), (2, "<p>a", "old")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted((r["page_id"], r["text"]) for r in extract_text(df).collect()) == [(1, ""), (2, "a"), (2, "a")]
    assert extract_text(df.limit(0)).count() == 0
