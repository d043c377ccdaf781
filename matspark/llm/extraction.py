"""Main text of web pages by two passes over their blocks.

The first pass judges each block alone, by its length, the share of common
function words and the share of linked text. Short or unclear blocks stay open;
the second pass gives them the label of the nearest judged block of their
region. Every page goes through both. Markup adds to them: menus, footers and
forms are never read, parts named as notices, adverts and the like are set aside
unless they hold the whole page, and of the article elements and the rest of the
page, the side with more prose is the main text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matspark.session import ship_package

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have he in is it not of on or she that the they this to was were what which with you
    als am auch auf aus bei das dem den der des die ein eine einen einer es für hat ich im ist mit nicht sich sie sind und von war wird zu zum zur
    au aux avec ce cette dans de du elle en est et il je la le les leur mais ne nous ou par pas pour qui que se son sont sur un une vous
    al con como del el ella ellos era esta este fue las lo los más no o para pero por se si sin sobre su sus una y""".split()
)

#: Elements that hold no article text.
LEFT_OUT = frozenset("nav header footer aside form menu dialog button select fieldset iframe object svg math template".split())
#: Words of class, id or role that mark such parts.
LEFT_OUT_NAMES = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disclaimer footer form header login masthead menu modal nav navbar navigation newsletter notice notification pagination
    popup promo related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that make a name describe the layout around such a part, as in "with-sidebar".
LAYOUT_WORDS = frozenset("has layout no with without".split())
#: Elements whose content is not markup.
RAW = frozenset("script style title textarea noscript noframes xmp".split())
#: Elements that end a block and hold others.
CONTAINERS = frozenset("html body main article section div ul ol dl table thead tbody tfoot tr td th li dd dt figure blockquote details center".split()) | LEFT_OUT
#: Elements that begin a block of their own.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 pre address hr caption legend option summary hgroup".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*'|["'])*)>?""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"\w+")

GOOD, BAD, OPEN = "good", "bad", "open"


@dataclass
class Block:
    text: str
    linked: int
    #: The number of the innermost article the block lies in; 0 for none.
    article: int
    #: How many parts named as menus, adverts and the like it lies in.
    set_aside: int = 0
    #: Its heading element, if it is one.
    heading: str = ""
    label: str = OPEN


@dataclass
class Rules:
    max_link_density: float = 0.5
    short: int = 70
    stop_density: float = 0.15


@dataclass
class _Reader:
    """Cuts a page into blocks."""

    blocks: list[Block] = field(default_factory=list)
    #: Open containers: name, whether left out, article number, set-aside parts around.
    open: list[tuple[str, bool, int, int]] = field(default_factory=lambda: [("", False, 0, 0)])
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    heading: str = ""
    #: The number of containers open where the current link began; 0 outside links.
    link: int = 0
    articles: int = 0

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked, *self.open[-1][2:], self.heading))
        self.parts, self.linked, self.heading = [], 0, ""

    def text(self, piece: str) -> None:
        if piece and not self.open[-1][1]:
            piece = unescape(piece)
            self.parts.append(piece)
            if self.link:
                self.linked += len("".join(piece.split()))

    def tag(self, closing: bool, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.flush()
            if name in HEADINGS and not closing:
                self.heading = name
        elif name == "br":
            self.parts.append(" ")
        elif name == "a":
            # an anchor without an address is no link
            self.link = len(self.open) if not closing and "href" in attributes.lower() else 0
        if name not in CONTAINERS or name in VOID:
            return
        if closing:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == name:
                    del self.open[depth:]
                    break
            if self.link > len(self.open):
                self.link = 0
            return
        _, out, article, set_aside = self.open[-1]
        if name in ("article", "main"):
            self.articles += 1
            article = self.articles
        elif name not in ("html", "body"):
            out = out or name in LEFT_OUT
            set_aside += bool(attributes) and _set_aside(attributes)
        self.open.append((name, out, article, set_aside))


def _set_aside(attributes: str) -> bool:
    """Whether a class, id or role names a menu, an advert or the like."""
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = re.split(r"[^a-z]+", name)
            if not LEFT_OUT_NAMES.isdisjoint(words) and LAYOUT_WORDS.isdisjoint(words):
                return True
    return False


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without elements that never hold an article."""
    reader, at = _Reader(), 0
    while True:
        start = html.find("<", at)
        if start < 0:
            reader.text(html[at:])
            break
        reader.text(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
        elif html.startswith(("<!", "<?"), start):
            end = html.find(">", start)
            at = len(html) if end < 0 else end + 1
        elif found := TAG.match(html, start):
            name, at = found[2].lower(), found.end()
            if name in RAW and not found[1]:
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                reader.tag(bool(found[1]), name, found[3])
        else:
            reader.text("<")
            at = start + 1
    reader.flush()
    return reader.blocks


def judge(block: Block, rules: Rules) -> str:
    """The label of a block by itself."""
    if block.article and block.heading == "h1":
        return GOOD
    letters = len(block.text) - block.text.count(" ")
    if block.linked > rules.max_link_density * letters:
        return BAD
    if len(block.text) < rules.short:
        return OPEN
    words = WORD.findall(block.text.lower())
    if sum(w in STOP_WORDS for w in words) >= rules.stop_density * len(words):
        return GOOD
    return OPEN if block.article else BAD


def settle(blocks: list[Block]) -> None:
    """Give open blocks the label of the nearest judged block of their region.

    At equal distance a heading goes with what follows it, and other blocks are
    good if either is. With no judged block in the region, they are good: an
    article of short lines only, or a page that is nothing else.
    """
    decided: dict[int, list[int]] = {}
    for i, b in enumerate(blocks):
        if b.label != OPEN:
            decided.setdefault(b.article, []).append(i)
    labels, passed = [], dict.fromkeys(decided, 0)
    for i, b in enumerate(blocks):
        known = decided.get(b.article)
        if b.label != OPEN or not known:
            labels.append(b.label if b.label != OPEN else GOOD)
            continue
        k = passed[b.article]
        while k < len(known) and known[k] < i:
            k += 1
        passed[b.article] = k
        near = [(abs(j - i), j < i if b.heading else blocks[j].label != GOOD, blocks[j].label) for j in known[max(0, k - 1) : k + 1]]
        labels.append(min(near)[2])
    for b, label in zip(blocks, labels):
        b.label = label


def _without_named_parts(blocks: list[Block]) -> list[Block]:
    """Blocks outside the parts named as adverts and the like.

    Where nothing but links is left outside, the names around the page's title
    are those of the whole page, and only parts further in are set aside.
    """
    level = 0
    if not any(b.set_aside == 0 and b.label != BAD for b in blocks):
        level = min((b.set_aside for b in blocks if b.heading == "h1"), default=0)
    return [b for b in blocks if b.set_aside <= level]


def _main_side(blocks: list[Block]) -> list[Block]:
    """The blocks in article elements, or the others if these hold more prose.

    So a page body beside teasers or comments marked as articles is found too.
    """
    inside = [b for b in blocks if b.article]
    outside = [b for b in blocks if not b.article]
    prose = sum(len(b.text) for b in outside if b.label == GOOD)
    return inside if inside and prose <= sum(len(b.text) for b in inside if b.label != BAD) else outside


def main_text(html: str | None, rules: Rules = Rules()) -> str:
    """The article text of a page, one line a block."""
    blocks = read_blocks(html or "")
    for b in blocks:
        b.label = judge(b, rules)
    blocks = _main_side(_without_named_parts(blocks))
    settle(blocks)
    return "\n".join(b.text for b in blocks if b.label == GOOD)


def extracted(html: Column, rules: Rules = Rules()) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), rules) for p in pages], pa.string())

    return extract.asNondeterministic()(html)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Add the column ``into`` with the main text of each page.

    White space within a block becomes one space. A missing or empty page, or
    one without main text, gives the empty string. All rows are kept; an
    existing column ``into`` is replaced.
    """
    ship_package(pages.sparkSession)
    return pages.withColumn(into, extracted(pages[f"`{html}`"], rules))
