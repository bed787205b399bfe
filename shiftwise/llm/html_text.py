"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass classifies
each block on its own: by the share of its text inside links, its length, its
share of stop words, and whether it stands in a part of the page that is
marked as an article or as navigation, advert, form, comment and the like.
Short blocks that nothing decides stay open.  The second pass gives each open
block the label of its nearest decided neighbour; the page's ends count as
boilerplate, and ties go to boilerplate.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import spread

#: Tags that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Tags whose content is never text of the page.
SILENT = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
#: Containers that hold boilerplate, by tag or by a word of their class, id or role.
ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus "
    "footer login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Of these, the words of containers that can also wrap a whole article, as a form can.
WRAPPER_WORDS = frozenset(["widget", "widgets"])
ARTICLE_TAGS = frozenset(["article", "main"])
#: Tags that open a nested part of the page; unclosed paragraphs and list items do not nest.
PARTS = BLOCKS - frozenset("dd dt h1 h2 h3 h4 h5 h6 hr li p td th tr body html".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Frequent words of running text in English, French, German and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that it for on was with be as by this are at from or an not have he she they his her we you but "
    "le la les de des du un une et est que qui dans pour par sur avec au aux pas ne ce se il elle ou en son sa ses plus "
    "der die das und den dem des ein eine einer zu ist von mit sich auf nicht im als auch es an er sie bei nach aus wie "
    "el los las y una del al se su con no lo como pero sus o este si porque esta entre cuando muy sin sobre".split()
)
#: A name that begins or ends so says what its part lacks or allows, not what it is.
QUALIFIED = re.compile(r"(?:no|has|with|without)[-_]|.*[-_](?:open|closed|free|enabled|disabled)$")
SPACE = re.compile(r"\s+")


@dataclass
class Rules:
    """Thresholds of the block rules."""

    link_share: float = 0.5  #: more of a block's characters in links: boilerplate
    long_chars: int = 140  #: a block of this length is decided by its stop words
    stop_share: float = 0.2  #: share of stop words that running text has


@dataclass
class Block:
    """A run of text between block-level tags."""

    aside: bool
    article: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def label(self, text: str, rules: Rules) -> bool | None:
        """True for content, False for boilerplate, None where the block alone cannot tell."""
        if self.aside or self.linked > rules.link_share * len(text):
            return False
        if self.article:
            return True
        if len(text) < rules.long_chars:
            return None
        words = text.lower().split()
        return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= rules.stop_share * len(words)


def aside_level(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> int:
    """2 for a part of the page marked as boilerplate by its tag or its names, 1 if an article inside is content, else 0."""
    if tag in ASIDE_TAGS and tag != "form" or tag == "header" and not in_article:
        return 2
    names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split() if not QUALIFIED.match(n)]
    if tag in ARTICLE_TAGS:  # their names often list topics; readers' comments can be articles too
        return 2 if "comment" in names or "comments" in names else 0
    words = {w for n in names for w in re.split(r"[^a-z]+", n)}
    if words & (ASIDE_WORDS - WRAPPER_WORDS) or "header" in words and not in_article:
        return 2
    return 1 if tag == "form" or words & WRAPPER_WORDS else 0


class BlockParser(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block(False, False)]
        self.open: list[tuple[str, int, bool]] = []  # tag, level of boilerplate, article
        self.silent: list[str] = []
        self.links = 0

    def _cut(self) -> None:
        _, aside, article = self.open[-1] if self.open else ("", 0, False)
        self.links = 0
        self.blocks.append(Block(aside > 0, article))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            elif tag == "body":  # the head was not closed
                self.silent.clear()
            return
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag in BLOCKS:
            if tag in PARTS:
                _, aside, article = self.open[-1] if self.open else ("", 0, False)
                if aside == 1 and tag in ARTICLE_TAGS:
                    aside = 0
                self.open.append((tag, max(aside, aside_level(tag, attrs, article)), article or tag in ARTICLE_TAGS))
            self._cut()
        elif tag == "br":
            self.handle_data(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
            return
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), len(self.open))
            del self.open[at:]
            self._cut()

    def handle_data(self, data: str) -> None:
        if not self.silent:
            block = self.blocks[-1]
            block.parts.append(data)
            if self.links:
                block.linked += len(data)


def main_text(html: str | None, rules: Rules = Rules()) -> str:
    """The content blocks of a page in page order, one line each; empty for an empty or NULL page."""
    if not html:
        return ""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    found = [(b, t) for b in parser.blocks if b.parts and (t := SPACE.sub(" ", "".join(b.parts)).strip())]
    labels = [b.label(t, rules) for b, t in found]
    before, distances = (False, 0), []
    for label in labels:  # nearest decided label on the left, with its distance
        before = (label, 0) if label is not None else (before[0], before[1] + 1)
        distances.append(before)
    after = (False, 0)
    kept: list[str] = []
    for (_, text), label, left in zip(reversed(found), reversed(labels), reversed(distances)):
        after = (label, 0) if label is not None else (after[0], after[1] + 1)
        good = left[0] and after[0] if left[1] == after[1] else min(left, after, key=lambda x: x[1])[0]
        if good:
            kept.append(text)
    return "\n".join(reversed(kept))


def extract_text(pages: DataFrame, html: str = "html", rules: Rules = Rules()) -> DataFrame:
    """``pages`` with the main ``text`` of a column of HTML and its length ``n_chars``.

    White space within a block becomes one blank; character references are
    decoded.  NULL, empty and content-free pages give an empty text of 0
    characters; broken markup is read as far as it goes.  Existing columns of
    those names are replaced.
    """

    @F.pandas_udf("text string, n_chars long")
    def extract(column: pd.Series) -> pd.DataFrame:
        texts = [main_text(h, rules) for h in column]
        return pd.DataFrame({"text": pd.Series(texts, dtype=object), "n_chars": [len(t) for t in texts]})

    return spread(pages, "_extracted", extract(F.col(f"`{html}`")))
