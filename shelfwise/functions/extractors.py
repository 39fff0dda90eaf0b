"""Per-page extraction rules: (url, html) in, records out.

Each function parses one page and yields tuples in the order of its output
schema (see :mod:`shelfwise.operators.extract`).  A page that should be
reported rather than returned raises :class:`Reject`.  These functions hold
only the selector logic; everything before (which pages) and after
(resolution to tables, joins, aggregation) runs in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urldefrag, urljoin, urlsplit

from shelfwise.functions.html import Element, by_id, parse_html


class Reject(Exception):
    """A page that cannot give a record; reported with this reason."""


def resolve(base: str, href: str) -> str | None:
    """RFC 3986 reference resolution (dot segments, query-only references),
    without the fragment.  None when the reference cannot be resolved."""
    try:
        return urldefrag(urljoin(base, href.strip()))[0]
    except ValueError:
        return None


def site_root(url: str) -> str:
    parts = urlsplit(url)
    return f"{parts.scheme}://{parts.netloc}/"


# --- links ---------------------------------------------------------------------

def page_links(url: str, html: str) -> Iterator[tuple]:
    """(pos, link): every ``a`` with an href, resolved, in document order;
    pos counts every such element, repeats included."""
    root = parse_html(html)
    pos = 0
    for a in root.find_all("a", lambda e: "href" in e.attrs):
        pos += 1
        link = resolve(url, a.attrs["href"])
        if link is not None:
            yield pos, link


# --- wiki search, categories and articles ---------------------------------------

def result_links(url: str, html: str) -> Iterator[tuple]:
    """(hrefs,): those of the ``a.result-link`` elements on a page."""
    root = parse_html(html)
    yield ([a.attrs["href"] for a in root.find_all(
        "a", lambda e: e.has_class("result-link") and "href" in e.attrs)],)


# A category link naming a character or gallery category.
SEED_CATEGORY = re.compile(r"/wiki/Category:.*(Character|Gallery)")


def seed_categories(url: str, html: str) -> Iterator[tuple]:
    """(category_url,): from a category index page, links in the first ``ul``
    with an empty class attribute that name character or gallery categories,
    resolved against the site root."""
    root = parse_html(html)
    listing = root.find("ul", lambda e: e.attrs.get("class") == "")
    if listing is None:
        return
    base = site_root(url)
    for a in listing.find_all("a", lambda e: "href" in e.attrs):
        href = a.attrs["href"]
        if SEED_CATEGORY.search(href):
            resolved = resolve(base, href)
            if resolved is not None:
                yield (resolved,)


def category_members(url: str, html: str) -> Iterator[tuple]:
    """(dst,): member links of a category page.  A page without the member
    list is rejected (and reported), not silently empty."""
    root = parse_html(html)
    box = root.find("div", lambda e: e.has_class("category-page__members"))
    if box is None:
        raise Reject("no category member list")
    for a in box.find_all("a"):
        href = a.attrs.get("href")
        if href is None or "/wiki/" not in href:
            continue
        if any(c.startswith("category-page__member-") for c in a.classes):
            dst = resolve(url, href)
            if dst is not None:
                yield (dst,)


IMAGE_EXTENSIONS = (".png", ".jpg", ".jpeg", ".bmp")


def _article_title(root: Element) -> Element | None:
    return root.find("h1", lambda e: e.has_class("page-header__title"))


def _article_body(root: Element) -> Element:
    body = root.find("div", lambda e: e.get("id") == "WikiaArticle")
    if body is None:
        body = root.find("div", lambda e: e.has_class("WikiaArticle"))
    if body is None:
        raise Reject("article without body")
    return body


def article_images(url: str, html: str) -> Iterator[tuple]:
    """(page_name, pos, src): images of an article body in document order.

    Pages without a title heading are not articles and give nothing; an
    article without its body div is rejected."""
    root = parse_html(html)
    title = _article_title(root)
    if title is None:
        return
    body = _article_body(root)
    name = title.text().strip()
    pos = 0
    for img in body.find_all("img"):
        src = img.attrs.get("src")
        if src is None:
            continue
        lowered = src.lower()
        if any(ext in lowered for ext in IMAGE_EXTENSIONS):
            pos += 1
            yield name, pos, src


def article_text(url: str, html: str) -> Iterator[tuple]:
    """(page_name, text): title and body text of an article.  Every tag breaks
    the text into another line, and scripts are left out."""
    root = parse_html(html)
    title = _article_title(root)
    if title is None:
        return
    body = _article_body(root)
    pieces = [t for el in (body, *body.iter()) if el.tag != "script" for t in el.texts()]
    yield title.text().strip(), "\n".join(pieces)


def article_sources(url: str, html: str) -> Iterator[tuple]:
    """(src,): every img src on an article page (one with a title heading)."""
    root = parse_html(html)
    if _article_title(root) is None:
        return
    for img in root.find_all("img", lambda e: "src" in e.attrs):
        yield (img.attrs["src"],)


# --- sprites -------------------------------------------------------------------

# Index entries and sprite images, as linked from a sprite site's pages.
SPRITE_ENTRY = re.compile(r"/dex-bw/\d+.shtml")
SPRITE_IMAGE = re.compile(r"/blackwhite/critter/\d+\.png")


def sprite_entries(url: str, html: str) -> Iterator[tuple]:
    """(page_path,): distinct option values that name index entries."""
    root = parse_html(html)
    seen = set()
    for opt in root.find_all("option", lambda e: "value" in e.attrs):
        value = opt.attrs["value"]
        if SPRITE_ENTRY.search(value) and value not in seen:
            seen.add(value)
            yield (value,)


def sprite_image(url: str, html: str) -> Iterator[tuple]:
    """(src, file_name): the first sprite image of an entry page; the file
    name is characters 21-23 of the src plus '.png'."""
    root = parse_html(html)
    img = root.find("img", lambda e: bool(SPRITE_IMAGE.search(e.attrs.get("src", ""))))
    if img is not None:
        src = img.attrs["src"]
        yield src, src[20:23] + ".png"


# --- dealer and realty listings ----------------------------------------------------

LISTING_BOX_CLASS = "inventoryList data full list-unstyled"


def listing_links(url: str, html: str) -> Iterator[tuple]:
    """(kind, pos, url) for 'detail', 'next' and 'menu' links of a listing page."""
    root = parse_html(html)
    grid = by_id(root, "ia_contents")
    pos = 0
    for el in root.iter():
        first = None
        if el.tag == "ul" and el.attrs.get("class") == LISTING_BOX_CLASS:
            first = el.find("a", lambda e: e.has_class("url"))
        elif (grid is not None and el.tag == "div" and el.parent is grid
              and el.has_class("viewgrid")):
            first = el.find("a")
        if first is not None and "href" in first.attrs:
            link = resolve(url, first.attrs["href"])
            if link is not None:
                pos += 1
                yield "detail", pos, link
    nxt = root.find("a", lambda e: "next" in (e.attrs.get("rel") or "").split())
    if nxt is None:
        nxt = by_id(root, "ia_btn_next")
    if nxt is not None and "href" in nxt.attrs:
        link = resolve(url, nxt.attrs["href"])
        if link is not None:
            yield "next", 1, link
    menu = by_id(root, "menu2")
    if menu is not None:
        ul = menu.find("ul")
        items = ul.child_elements("li") if ul is not None else []
        if len(items) >= 4:
            a = items[3].find("a")
            if a is not None and "href" in a.attrs:
                link = resolve(url, a.attrs["href"])
                if link is not None:
                    yield "menu", 1, link


# --- vehicle and property records ------------------------------------------------------

SPEC_FIELDS = ("fuel_economy", "exterior_color", "interior_color", "body", "transmission",
               "drivetrain", "engine")


def _first_text(el: Element | None) -> str | None:
    if el is None:
        return None
    texts = el.texts()
    return texts[0] if texts else None


def _nth(items: list, i: int):
    return items[i] if 0 <= i < len(items) else None


def _to_int(text: str | None) -> int | None:
    if text is None:
        return None
    cleaned = text.replace(" miles", "").replace(",", "").strip()
    try:
        value = int(cleaned)
    except ValueError:
        return None
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def vehicle_record(url: str, html: str) -> Iterator[tuple]:
    """One vehicle record (model, year, new_or_used, vin, stock_num, odometer,
    seven spec fields, dealer_notes) from a dealer vehicle page."""
    root = parse_html(html)
    app = by_id(root, "vehicle-title1-app-root")
    if app is None:
        return
    title = _nth(app.child_elements("div"), 0)
    h1 = title.find("h1") if title is not None else None
    spans = h1.child_elements("span") if h1 is not None else []
    inner = spans[0].child_elements("span") if spans else []
    new_or_used = _first_text(_nth(inner, 0))
    year = _first_text(_nth(inner, 1))
    model = "".join(spans[1].texts()) if len(spans) > 1 else None
    ul = title.find("ul") if title is not None else None
    items = ul.child_elements("li") if ul is not None else []
    vin = _nth(items[0].texts(), 1) if len(items) > 0 else None
    stock = _nth(items[1].texts(), 1) if len(items) > 1 else None

    specs_root = by_id(root, "quick-specs1-app-root")
    dl = specs_root.find("dl") if specs_root is not None else None
    specs = []
    if dl is not None:
        for dd in dl.find_all("dd"):
            specs.append(_first_text(dd.find("span")))
    if new_or_used == "New":
        odometer, offset = None, 0
    else:
        odometer, offset = _to_int(_nth(specs, 0)), 1
    fields = [_nth(specs, offset + i) for i in range(len(SPEC_FIELDS))]

    notes_root = by_id(root, "dealernotes1-app-root")
    notes_div = notes_root.find("div") if notes_root is not None else None
    notes = "".join(notes_div.texts()) if notes_div is not None else ""
    yield (model, year, new_or_used, vin, stock, odometer, *fields, notes)


def property_record(url: str, html: str) -> Iterator[tuple]:
    """(address, labels, values) of a realty property page.

    The label of a PropDetailItem is the text of its first child div (colons
    removed), the value that of its second, where it has one.  The i-th label
    goes with the i-th value; pairing stops at the shorter list and a repeated
    label keeps its last value."""
    root = parse_html(html)
    box = by_id(root, "ia_address")
    if box is None:
        return
    h1 = box.find("h1")
    first = _first_text(h1)
    address = first.replace("\n", "").replace("\t", "") if first is not None else None
    if not address:
        raise Reject("property page without address")
    labels: list[str] = []
    values: list[str] = []
    for item in root.find_all(pred=lambda e: e.get("id") == "PropDetailItem"):
        divs = item.child_elements("div")
        if divs:
            labels.append(divs[0].text().replace(":", ""))
        if len(divs) > 1:
            values.append(divs[1].text())
    details: dict[str, str] = {}
    for k, v in zip(labels, values):
        details[k] = v
    yield address, list(details.keys()), list(details.values())


# --- general element selection ----------------------------------------------------------

def element_rule(tag: str | None = None, attrs: dict[str, str] | None = None,
                 attr_patterns: dict[str, str] | None = None, class_token: str | None = None,
                 within: dict | None = None, value: str = "text", first: bool = False):
    """Build a per-page rule selecting elements and yielding (pos, value).

    Elements are matched by ``tag``, exact attribute values (``attrs``),
    attribute regular expressions searched anywhere in the value
    (``attr_patterns``) and a class token.  ``within`` (the same keywords)
    describes the containers to search: an element counts once, however many
    of them hold it.  ``value`` is 'text' (all text,
    trimmed), 'own_text' (direct text nodes joined) or an attribute name;
    elements lacking that attribute are skipped.  ``first`` keeps only the
    first match.  Positions count yielded values from 1 in document order."""
    compiled = {k: re.compile(v) for k, v in (attr_patterns or {}).items()}

    in_container = element_rule(**within).selects if within else None

    def selects(el: Element) -> bool:
        if tag is not None and el.tag != tag:
            return False
        for k, v in (attrs or {}).items():
            if el.attrs.get(k) != v:
                return False
        for k, pattern in compiled.items():
            if k not in el.attrs or not pattern.search(el.attrs[k]):
                return False
        if class_token is not None and not el.has_class(class_token):
            return False
        return in_container is None or any(map(in_container, el.ancestors()))

    def rule(url: str, html: str) -> Iterator[tuple]:
        pos = 0
        for el in parse_html(html).find_all(pred=selects):
            if value == "text":
                out = el.text().strip()
            elif value == "own_text":
                out = "".join(el.texts())
            elif value in el.attrs:
                out = el.attrs[value]
            else:
                continue
            pos += 1
            yield pos, out
            if first:
                return

    rule.selects = selects
    return rule
