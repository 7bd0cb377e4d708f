"""Cut a web page into blocks of text, each with the elements around it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: Every part ends at the latest with the page, and none is tried twice, so a page of broken tags is read once, too.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements inside a line of text; all others begin a new block.
INLINE = {*"a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()}
VOID = {*"area base br col embed hr img input link meta param source track wbr".split()}
#: Elements whose content is not text of the page.
RAW = {*"script style template noscript svg math iframe object canvas".split()}
#: An element that a new one of the same list ends, if it is still open.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ENDS_P = {*"address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}


@dataclass(eq=False, repr=False, slots=True)
class Place:
    """An element by its names, with the one around it; blocks inside an element share its place."""

    names: str
    around: Place | None
    #: Set by the labeller: what the names from the outermost element to this one add up to.
    total: np.ndarray | None = None


@dataclass
class Block:
    """Text with single spaces, the innermost element around it, and its share of links."""

    text: str
    place: Place | None
    links: float


def nested(names: Iterable[str]) -> Place | None:
    """The place inside elements that are named from the outermost to the innermost."""
    place = None
    for n in names:
        place = Place(n, place)
    return place


def blocks(page: str) -> list[Block]:
    """The page's blocks in order; those without text are left out.

    The time it takes grows with the page's length, however deeply elements are
    nested and whatever tags are broken.  A tag that the page's end cuts off is no text.
    """
    out: list[Block] = []
    stack: list[tuple[str, Place | None]] = []  # open elements, each with the place of text in it
    still_open: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            out.append(Block(text, stack[-1][1] if stack else None, linked / len(text)))
        pieces.clear()
        linked = 0

    def close() -> str:
        name = stack.pop()[0]
        still_open[name] -= 1
        return name

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) * (still_open["a"] > 0)

    while found := TOKEN.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name in RAW and not found[1]:
            if not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name not in INLINE and name != "br":
            end_block()
        if name in VOID:
            pieces.append(" " if name == "br" else "")
        elif found[1]:
            if still_open[name]:
                while close() != name:
                    pass
        else:
            over = CLOSES.get(name, {"p"} if name in ENDS_P else ())
            while stack and any(element in over for element, _ in stack[-3:]) and (stack[-1][0] in over or stack[-1][0] in INLINE):
                close()
            place = stack[-1][1] if stack else None
            if name not in INLINE:
                own = " ".join("".join(n) for n in NAMES.findall(found[3])) if found[3] else ""
                place = Place(f"{name} {own}" if own else name, place)
            stack.append((name, place))
            still_open[name] += 1
    add(page[at:])
    end_block()
    return out
