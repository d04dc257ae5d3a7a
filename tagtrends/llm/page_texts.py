"""The main text of web pages, by wrappers inferred for each host.

A wrapper is a regular expression without alternatives over the tags and texts of a
host's pages: elements in order, some optional, some repeated, with slots where the
text differs.  Two pages are aligned element by element.  Where they do not match, a
run of equal elements becomes a repeated group first; what still has no partner becomes
optional; and where an element comes back later, the content around it becomes free: a
repeated group of optional elements.  Texts that differ become slots.

Every page of a host goes into its wrapper: each task aligns its own pages, then
wrappers are aligned with each other in rounds, so a host with a third of all pages
never meets in one task.  The wrapper tells template from content: text that all pages
share, elements made for navigation or notices, and blocks of links do not belong to
the article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.store import stored

# Text counts as part of the template if at least so many pages have it, and all pages that have its place.
TEMPLATE_PAGES = 4

# A place outside any article whose text is link text by more than this share is a menu.
MOST_LINKED = 0.5

# Wrappers of one host that a task aligns with each other in one round.
ROUND = 64

# Hosts whose wrappers a task holds at once.
MOST_HOSTS = 2000

# Elements nested deeper count as siblings.
MOST_DEPTH = 60

# An element with more content than this is taken as free at once.
MOST_ITEMS = 100

WRAPPERS = "host string, wrapper string"

# Elements whose content is never text of the page.
RAW = "script style noscript template textarea title svg math iframe object select button canvas audio video head"
# Elements within a line: they do not part words.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when the next of their kind begins.
OPEN_ENDED = set("p li dt dd tr td th option".split())
# Elements that hold no part of an article, and words that mark such parts in a class, an id or a role.
ASIDE = set("nav aside footer menu dialog".split())
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation breadcrumb
breadcrumbs sidebar footer contentinfo complementary notice notices cookie cookies consent gdpr popup modal overlay newsletter subscribe signup share sharing
social related recommended comment comments commentlist disqus respond replies login search widget toolbar pagination pager""".split())
HEADER_WORDS = set("header masthead topbar".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())

_TOKEN = re.compile(rf"""<!--(?:.*?-->|.*) | <[!?][^>]*> | <(?P<raw>{RAW.replace(" ", "|")})\b[^>]*>(?:.*?</(?P=raw)\s*>|.*)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def page_texts(pages: DataFrame, host: Column, html: str = "html") -> DataFrame:
    """All rows and columns of ``pages`` with ``text``: the article without menus, notices, comments and markup.

    Character references are decoded and white space between words is one space.  A page
    without text, or null, has the empty text.  Pages without a host are aligned with
    each other.  A column named ``text`` is replaced.  Memory follows the longest page.
    """
    kept = F.struct(*[pages[f"`{c}`"] for c in pages.columns if c != "text"]).alias("own")
    rows = pages.select(F.coalesce(host, F.lit("")).alias("host"), kept, pages[f"`{html}`"].alias("html"))
    found = rows.join(infer_wrappers(rows), "host", "left")
    own = rows.schema["own"].dataType
    return found.mapInArrow(_extract, f"own {own.simpleString()}, text string").select("own.*", "text")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (as JSON) from the columns ``host`` and ``html``: one row per host."""
    parts = stored(pages.select("host", "html").mapInArrow(_wrap_pages, WRAPPERS), "wrappers")
    while (most := parts.groupBy("host").count().agg(F.max("count")).first()[0] or 1) > 1:
        turn = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // ROUND)))
        dealt = parts.withColumn("turn", turn).repartition("host", "turn").sortWithinPartitions("host", "turn", "wrapper")
        parts = stored(dealt.mapInArrow(_align_wrappers, WRAPPERS), "wrappers")
    return parts


# ---------------------------------------------------------------- pages as trees
#
# An element is [label, children]; its label is the tag and, where it has one, a role in
# the page: "a" article, "m" main part, "h" header, "x" no part of an article, "d" none
# either by its name, unless it holds an article or a page's title.
# A text is ["#", pieces, characters, characters within links].

def _role(tag: str, attributes: str) -> str:
    role = {"article": " a", "main": " m", "header": " h", "form": " d"}.get(tag, " x" if tag in ASIDE else "")
    if not attributes or tag in ("html", "body"):
        return role
    centre = role in (" a", " m")  # its other names may tell what the article has, such as comments-open
    if _HIDDEN.search(attributes):
        return " x"
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            words = [word.lower() for word in _WORDS.findall(name)]
            if words in (["main"], ["article"]):
                role = role or f" {words[0][0]}"
            elif words and words[0] not in ("has", "no", "with", "without") and (len(words) == 1 or not centre):
                if not ASIDE_WORDS.isdisjoint(words):
                    return " x" if centre or role == " x" else " d"
                if not HEADER_WORDS.isdisjoint(words):
                    role = role or " h"
    return role


def parse(html: str) -> list:
    """The block elements and texts of a page as a tree; tags that are missing or left over do no harm."""
    root = ["", []]
    stack = [["", root, 0]]  # tag, element, and how many of its kind opened inside without a place of their own
    linked, at = 0, 0

    def add(text: str) -> None:
        kids = stack[-1][1][1]
        if kids and kids[-1][0] == "#":
            own = kids[-1]
        elif text.isspace():
            return
        else:
            own = ["#", [], 0, 0]
            kids.append(own)
        own[1].append(text)
        own[2] += len(text)
        own[3] += len(text) if linked else 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(unescape(html[at:token.start()]))
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if token["end"]:
            if tag == "a":
                linked = 0
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    if stack[depth][2]:
                        stack[depth][2] -= 1
                    else:
                        del stack[depth:]
                    break
            if tag not in INLINE:
                add(" ")
            continue
        role = _role(tag, token["attributes"])
        if tag == "a":
            linked = 1
        if tag in INLINE and not role or tag in VOID or len(stack) > MOST_DEPTH:
            if tag not in INLINE:
                add(" ")
            if tag not in VOID:
                for entry in stack:
                    if entry[0] == tag:
                        entry[2] += 1
            continue
        if stack[-1][0] == tag and tag in OPEN_ENDED or stack[-1][0] == "p" and tag not in INLINE:
            stack.pop()
        element = [tag + role, []]
        stack[-1][1][1].append(element)
        stack.append([tag, element, 0])
    # What follows the last tag is text, unless it is a tag that was cut off.
    rest = html[at:]
    cut = re.search(r"<[/!a-zA-Z][^<]*\Z", rest)
    if rest:
        add(unescape(rest[:cut.start()] if cut else rest))
    return root[1]


# ---------------------------------------------------------------- wrappers
#
# An element of a wrapper has its label, the number of pages that have it, whether it is
# optional or repeated, and its own elements.  A text has the hash of what all pages say
# there, or null for a slot, and the numbers of characters.  "free" marks elements whose
# content is a repeated group of optional elements.

def _wrapper(nodes: list) -> list[dict]:
    items = []
    for node in nodes:
        item = {"label": node[0], "pages": 1, "many": False, "optional": False}
        if node[0] == "#":
            words = " ".join("".join(node[1]).split()).encode("utf-8", "surrogatepass")
            item |= {"text": int.from_bytes(blake2b(words, digest_size=6).digest()), "chars": node[2], "linked": node[3]}
        else:
            inner = _wrapper(node[1])
            item |= {"free": False, "items": inner}
            if len(inner) > MOST_ITEMS:
                _set_free(item)
        items.append(item)
    return items


def _join(a: dict, b: dict, same_page: bool) -> dict:
    """One element for two that match: on two pages, or repeated on one."""
    item = {"label": a["label"], "pages": max(a["pages"], b["pages"]) if same_page else a["pages"] + b["pages"],
            "many": same_page or a["many"] or b["many"], "optional": a["optional"] or b["optional"]}
    if a["label"] == "#":
        if same_page:
            text = None if a["text"] is None or b["text"] is None else (a["text"] + b["text"]) % (1 << 48)
        else:
            text = a["text"] if a["text"] == b["text"] else None
        return item | {"text": text, "chars": a["chars"] + b["chars"], "linked": a["linked"] + b["linked"]}
    items, free = _align(a, b, same_page)
    return item | {"free": free, "items": items}


def _labels(items: list[dict]) -> list[str]:
    return [item["label"] for item in items]


def _align(a: dict, b: dict, same_page: bool) -> tuple[list[dict], bool]:
    """Align the content of two elements; the second value tells whether it became free."""
    x, y = a["items"], b["items"]
    if not (a["free"] or b["free"]):
        if _labels(x) != _labels(y):
            x, y = _repeats(x), _repeats(y)
        if _labels(x) == _labels(y):
            return [_join(i, j, same_page) for i, j in zip(x, y)], False
        if len(set(_labels(x))) == len(x) and len(set(_labels(y))) == len(y):
            items = _with_optional(x, y, same_page)
            if len(set(_labels(items))) == len(items):
                return items, False
    merged = {item["label"]: item for item in _gather(x)}
    for item in _gather(y):
        known = merged.get(item["label"])
        merged[item["label"]] = _join(known, item, same_page) if known else item
    return [merged[label] | {"many": True, "optional": True} for label in sorted(merged)], True


def _repeats(items: list[dict]) -> list[dict]:
    """Turn runs of equal elements into one repeated element."""
    found: list[dict] = []
    for item in items:
        if found and found[-1]["label"] == item["label"]:
            found[-1] = _join(found[-1], item, True)
        else:
            found.append(item)
    return found


def _gather(items: list[dict]) -> list[dict]:
    """One element for each label."""
    found: dict[str, dict] = {}
    for item in items:
        found[item["label"]] = _join(found[item["label"]], item, True) if item["label"] in found else item
    return list(found.values())


def _set_free(item: dict) -> None:
    item["items"], item["free"] = [own | {"many": True, "optional": True} for own in sorted(_gather(item["items"]), key=lambda own: own["label"])], True


def _with_optional(x: list[dict], y: list[dict], same_page: bool) -> list[dict]:
    """Match elements in order; those that only one side has become optional."""
    items, at = [], 0
    places = {item["label"]: n for n, item in enumerate(y)}
    for item in x:
        place = places.get(item["label"], -1)
        if place < at:
            items.append(item | {"optional": True})
            continue
        items += [skipped | {"optional": True} for skipped in y[at:place]]
        items.append(_join(item, y[place], same_page))
        at = place + 1
    return items + [skipped | {"optional": True} for skipped in y[at:]]


def align(a: list[dict] | None, b: list[dict]) -> list[dict]:
    """The wrapper of all pages of two wrappers, each of which has one root."""
    return b if a is None else [_join(a[0], b[0], False)]


def _wrap(html: str | None) -> list[dict]:
    return _wrapper([["page", parse(html or "")]])


def _wrap_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, list[dict]] = {}
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            known[host] = align(known.get(host), _wrap(html.as_py()))
            if len(known) >= MOST_HOSTS:
                yield _as_rows(known)
                known = {}
    yield _as_rows(known)


def _align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, held = None, None
    for batch in batches:
        for host, turn, wrapper in zip(*(batch[c].to_pylist() for c in ("host", "turn", "wrapper"))):
            if (host, turn) != last and last is not None:
                yield _as_rows({last[0]: held})
                held = None
            last, held = (host, turn), align(held, json.loads(wrapper))
    if last is not None:
        yield _as_rows({last[0]: held})


def _as_rows(wrappers: dict[str, list[dict]]) -> pa.RecordBatch:
    texts = [json.dumps(wrapper, separators=(",", ":")) for wrapper in wrappers.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(texts, pa.string())], names=["host", "wrapper"])


# ---------------------------------------------------------------- extraction

def _mark_template(items: list[dict], inside: bool = False) -> None:
    """Mark the texts of a wrapper that are no content: ``drop`` is set.

    Shared text is template only where most of the text around it differs; pages that
    are copies of each other share their article too.
    """
    texts = list(_texts(items, False))
    shared = [item for item in texts if item["text"] is not None and item["pages"] >= TEMPLATE_PAGES]
    if 2 * sum(item["chars"] for item in shared) < sum(item["chars"] for item in texts):
        for item in shared:
            item["drop"] = True
    for item in _texts(items, True):
        if item["linked"] > MOST_LINKED * item["chars"]:
            item["drop"] = True


def _texts(items: list[dict], outside: bool) -> Iterator[dict]:
    """The texts that may be content, without headings; ``outside`` leaves out articles."""
    for item in items:
        if item["label"] == "#":
            yield item
        elif item["label"][-2:] not in (" x", " d", " h") and item["label"] not in HEADINGS and not (outside and item["label"][-2:] in (" a", " m")):
            yield from _texts(item["items"], outside)


def _holds(nodes: list, ends: tuple[str, ...]) -> bool:
    return any(node[0] != "#" and (node[0].endswith(ends) or _holds(node[1], ends)) for node in nodes)


def _outermost(nodes: list, items: list[dict], role: str) -> Iterator[tuple[list, list[dict]]]:
    """The content of the outermost elements with a role, with its place in the wrapper."""
    for node, item in _matched(nodes, items):
        if node[0].endswith(role):
            yield node[1], item["items"] if item else []
        elif node[0] != "#":
            yield from _outermost(node[1], item["items"] if item else [], role)


def _matched(nodes: list, items: list[dict]) -> Iterator[tuple[list, dict | None]]:
    """Each node with the wrapper's element that it matches."""
    at = 0
    for node in nodes:
        place = next((n for n in (*range(at, len(items)), *range(at)) if items[n]["label"] == node[0]), None)
        if place is None:
            yield node, None
        else:
            yield node, items[place]
            at = place if items[place]["many"] else place + 1


def _content(nodes: list, items: list[dict], headings: bool = False) -> Iterator[str]:
    """The texts of the article in page order; ``headings`` keeps nothing but headings."""
    for node, item in _matched(nodes, items):
        label, inner = node[0], item.get("items", []) if item else []
        if label == "#":
            if not headings and not (item and item.get("drop")):
                yield "".join(node[1])
        elif label in HEADINGS:
            yield from _content(node[1], [])
        elif label[-2:] == " h":
            yield from _content(node[1], inner, True)
        elif label[-2:] != " x" and (label[-2:] != " d" or _holds(node[1], ("h1", " a", " m"))):
            yield from _content(node[1], inner, headings)


def main_text(html: str | None, wrapper: list[dict]) -> str:
    """The text of a page's articles; of its main part or the whole page where it has none."""
    nodes = parse(html or "")
    for role in (" a", " m"):
        if _holds(nodes, (role,)):
            parts = _outermost(nodes, wrapper[0]["items"], role)
            break
    else:
        parts = [(_without_headers(nodes), wrapper[0]["items"])]
    return " ".join(" ".join(text for part, items in parts for text in _content(part, items)).split())


def _without_headers(nodes: list) -> list:
    """Outside an article a header belongs to the site, headings included."""
    return [node if node[0] == "#" else [node[0], _without_headers(node[1])] for node in nodes if node[0][-2:] != " h"]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, list[dict]] = {}
    for batch in batches:
        texts = []
        for html, wrapper in zip(batch["html"], batch["wrapper"].to_pylist()):
            if wrapper not in known:
                if len(known) >= MOST_HOSTS:
                    known.clear()
                known[wrapper] = json.loads(wrapper)
                _mark_template(known[wrapper])
            texts.append(main_text(html.as_py(), known[wrapper]))
        yield pa.RecordBatch.from_arrays([batch["own"], pa.array(texts, pa.string())], names=["own", "text"])
