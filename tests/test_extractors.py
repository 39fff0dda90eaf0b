"""Per-page extraction rules on small pages built here (made up for the tests)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.functions import extractors as ex
from shelfwise.functions.html import parse_html

BROKEN = ('<html><head><script>var s = "</p><a href=/fake>";</script></head><body>'
          '<div class="nav"><p>menu<b>bold</div>')


def test_tree_survives_unclosed_tags_and_script_text():
    root = parse_html(BROKEN + '<p>one<p>two<a href="/x">x</a></body>')
    links = [a.attrs["href"] for a in root.find_all("a")]
    assert links == ["/x"]
    ps = list(root.find_all("p"))
    assert [p.text() for p in ps][-2:] == ["one", "twox"]


def test_page_links_resolve_and_count_repeats():
    html = ('<a href="../b/c?x=1#frag">1</a><a href="?q=2">2</a><a>no href</a>'
            '<a href="../b/c?x=1">3</a><a href="https://other.example/z">4</a>')
    got = list(ex.page_links("https://h.example/a/d/page.html?old=1", html))
    assert got == [(1, "https://h.example/a/b/c?x=1"),
                   (2, "https://h.example/a/d/page.html?q=2"),
                   (3, "https://h.example/a/b/c?x=1"),
                   (4, "https://other.example/z")]


def test_category_members_and_reject():
    html = (BROKEN + '<div class="category-page__members x"><ul>'
            '<li><a class="category-page__member-link" href="/wiki/Category:Sub">s</a>'
            '<li><a class="category-page__member-link" href="/wiki/Page_1">p</a>'
            '<li><a class="other" href="/wiki/Nope">n</a>'
            '<li><a class="category-page__member-link" href="/elsewhere">e</a></ul></div>')
    got = list(ex.category_members("https://w.wikihub.example/wiki/Category:Top", html))
    assert got == [("https://w.wikihub.example/wiki/Category:Sub",),
                   ("https://w.wikihub.example/wiki/Page_1",)]
    try:
        list(ex.category_members("https://w.wikihub.example/wiki/Category:Top", "<p>none"))
    except ex.Reject:
        pass
    else:
        raise AssertionError("a category page without members must be rejected")


def test_article_images_by_id_then_class():
    body = ('<h1 class="page-header__title"> Name One </h1>'
            '<img src="/logo.png"><div class="WikiaArticle"><img src="/a.GIF">'
            '<img src="/b.JPG/revision/latest/scale-to-width-down/185?cb=1">'
            '<img src="/b.JPG/revision/latest/scale-to-width-down/185?cb=1"></div>')
    got = list(ex.article_images("https://w.wikihub.example/wiki/N", body))
    assert got == [("Name One", 1, "/b.JPG/revision/latest/scale-to-width-down/185?cb=1"),
                   ("Name One", 2, "/b.JPG/revision/latest/scale-to-width-down/185?cb=1")]
    assert list(ex.article_images("u", "<h1>plain</h1><div id='WikiaArticle'></div>")) == []
    try:
        list(ex.article_images("u", '<h1 class="page-header__title">t</h1><p>no body'))
    except ex.Reject:
        pass
    else:
        raise AssertionError("an article without a body must be rejected")


def _vehicle(condition: str, first_spec: str, specs: int = 8) -> str:
    dds = "".join(f"<dt>s</dt><dd><span>{v}</span></dd>"
                  for v in [first_spec] + [f"v{i}" for i in range(2, specs + 1)])
    return ('<div id="vehicle-title1-app-root"><div><h1><span><span>' + condition +
            '</span> <span>2019</span></span> <span>Model <b>X</b> Trim</span></h1>'
            '<ul><li> <span>VIN:</span>VIN123</li><li> <span>Stock #:</span>S1</li></ul>'
            '</div></div><div id="quick-specs1-app-root"><dl>' + dds + '</dl></div>'
            '<div id="dealernotes1-app-root"><div>Note one<br>Note two</div></div>')


def test_vehicle_used_and_new():
    used = list(ex.vehicle_record("u", _vehicle("Used", "12,345 miles")))[0]
    assert used[:6] == ("Model  Trim", "2019", "Used", "VIN123", "S1", 12345)
    assert used[6] == "v2" and used[12] == "v8"
    assert used[13] == "Note oneNote two"
    new = list(ex.vehicle_record("u", _vehicle("New", "28/39")))[0]
    assert new[5] is None and new[6] == "28/39" and new[12] == "v7"
    odd = list(ex.vehicle_record("u", _vehicle("Certified", "N/A", specs=3)))[0]
    assert odd[5] is None and odd[6] == "v2" and odd[8] is None


def test_property_zip_and_last_label_wins():
    items = "".join(f'<div id="PropDetailItem"><div>{k}</div>{v}</div>'
                    for k, v in [("Beds:", "<div>3</div>"), ("Baths:", "<div>2</div>"),
                                 ("Beds:", "<div>4</div>"), ("Lot:", "")])
    html = '<div id="ia_address"><h1>\n\t12 Main St\n\tTown\t</h1></div>' + items
    address, keys, values = list(ex.property_record("u", html))[0]
    assert address == "12 Main StTown"
    assert dict(zip(keys, values)) == {"Beds": "4", "Baths": "2"}
    try:
        list(ex.property_record("u", '<div id="ia_address"><h1></h1></div>'))
    except ex.Reject:
        pass
    else:
        raise AssertionError("a property without address must be rejected")


def test_listing_links_kinds():
    html = ('<ul class="inventoryList data full list-unstyled"><li><a class="url" href="/d1">'
            '</a><a class="url" href="/d1#p"></a></li></ul>'
            '<div id="ia_contents"><div class="viewgrid"><a href="/p2">x</a><a href="/p2?m">'
            '</a></div><div><div class="viewgrid"><a href="/nested"></a></div></div></div>'
            '<a rel="next" href="index.htm?start=8">Next</a>'
            '<div id="menu2"><ul><li><a href="/a"></a><li><a href="/b"></a><li><a href="/c"></a>'
            '<li><a href="/listings/all"></a></ul></div>')
    got = list(ex.listing_links("https://d.example/new-inventory/index.htm", html))
    assert got == [("detail", 1, "https://d.example/d1"), ("detail", 2, "https://d.example/p2"),
                   ("next", 1, "https://d.example/new-inventory/index.htm?start=8"),
                   ("menu", 1, "https://d.example/listings/all")]


def test_sprite_rules():
    start = ('<select><option value="/dex-bw/001.shtml"><option value="/dex-bw/001.shtml">'
             '<option value="/dex-xy/002.shtml"><option value=""></select>')
    assert list(ex.sprite_entries("u", start)) == [("/dex-bw/001.shtml",)]
    page = '<img src="/blackwhite/critter/small/001.png"><img src="/blackwhite/critter/001.png">'
    assert list(ex.sprite_image("u", page)) == [("/blackwhite/critter/001.png", "001.png")]


def test_seed_categories_first_empty_class_list():
    html = ('<ul class="nav"><li><a href="/wiki/Category:Main_Characters">n</a></ul>'
            '<ul class=""><li><a href="/wiki/Category:Hero_Characters">a</a>'
            '<li><a href="/wiki/Category:Art_Gallery">b</a><li><a href="/wiki/Category:Misc">c</a>'
            '</ul><ul class=""><li><a href="/wiki/Category:Late_Characters">d</a></ul>')
    got = list(ex.seed_categories(
        "https://w.wikihub.example/index.php?title=Special%3ACategories&from=character", html))
    assert got == [("https://w.wikihub.example/wiki/Category:Hero_Characters",),
                   ("https://w.wikihub.example/wiki/Category:Art_Gallery",)]


def test_element_rule_selects_by_tag_attr_pattern_and_container():
    html = ('<div id="nav"><a class="x" href="/n1">n</a></div>'
            '<div id="main"><a class="x y" href="/wiki/A">a</a><a href="/wiki/B">b</a>'
            '<a class="x" href="/other">c</a><span class="x">text <b>bold</b></span></div>')
    rule = ex.element_rule(tag="a", class_token="x", attr_patterns={"href": "^/wiki/"},
                           within={"tag": "div", "attrs": {"id": "main"}}, value="href")
    assert list(rule("u", html)) == [(1, "/wiki/A")]
    texts = ex.element_rule(class_token="x", within={"attrs": {"id": "main"}})
    assert list(texts("u", html)) == [(1, "a"), (2, "c"), (3, "text bold")]
    first = ex.element_rule(tag="a", value="href", first=True)
    assert list(first("u", html)) == [(1, "/n1")]
    assert list(ex.element_rule(tag="a", within={"attrs": {"id": "none"}})("u", html)) == []


TAGS = ["a", "div", "p", "b", "ul", "li", "script", "h1", "span", "img", "dl", "dd"]
fragment = st.one_of(
    st.sampled_from([f"<{t}>" for t in TAGS] + [f"</{t}>" for t in TAGS]
                    + ['<a href="/x">', '<a class="url" href="y">', "<img src='/z.png'>",
                       '<div id="ia_address"><h1>', '<div class="WikiaArticle">', "<!--", "-->",
                       "<", ">", "&amp;", '"', "</p>"]),
    st.text(alphabet="ab <>/=\"'\n\t&;", max_size=8))


@settings(max_examples=200, deadline=None)
@given(st.lists(fragment, max_size=40))
def test_rules_never_raise_on_broken_markup(parts):
    # Made-up, deliberately broken markup.
    html = "".join(parts)
    for rule in (ex.page_links, ex.listing_links, ex.vehicle_record, ex.sprite_entries,
                 ex.seed_categories, ex.result_links):
        list(rule("https://h.example/p/q.html", html))
    for rule in (ex.category_members, ex.article_images, ex.property_record):
        try:
            list(rule("https://h.example/p/q.html", html))
        except ex.Reject:
            pass


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(['<a href="/l{}">x</a>', "<a>no</a>", "<p>t", "<div>", "</div>",
                                 "<script>var a='<a href=/s>';</script>"]), max_size=30))
def test_links_are_exactly_anchors_with_href(parts):
    html = "".join(p.format(i) for i, p in enumerate(parts))
    got = [link for _, link in ex.page_links("https://h.example/", html)]
    want = [f"https://h.example/l{i}" for i, p in enumerate(parts) if p.startswith('<a href')]
    assert got == want


def test_each_property_item_gives_one_label_and_one_value():
    items = [("Lot<br>size:", "5 <b>acres</b>"), ("Beds:", "3"), ("Baths:", "2")]
    html = '<div id="ia_address"><h1>1 Way</h1></div>' + "".join(
        f'<div id="PropDetailItem"><div>{k}</div><div>{v}</div></div>' for k, v in items)
    assert list(ex.property_record("u", html)) == [
        ("1 Way", ["Lotsize", "Beds", "Baths"], ["5 acres", "3", "2"])]


def test_every_matching_container_is_searched_and_elements_count_once():
    html = ('<div class="box"><i>a</i><div class="box"><i>b</i></div></div><i>out</i>'
            '<div class="box"><i>c</i></div>')
    rule = ex.element_rule(tag="i", within={"tag": "div", "class_token": "box"})
    assert list(rule("u", html)) == [(1, "a"), (2, "b"), (3, "c")]
