"""Parse a web page into scored containers and text nodes for `html_extraction`. Tolerates any malformed HTML."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence

import xxhash

# Tags grouped by their role in the HTML standard.
CONTAINER_TAGS = frozenset("article center div main section td".split())
LIST_TAGS = frozenset("dl ol table ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hgroup hr legend "
    "li p pre summary th tr".split()
)
BLOCK_TAGS = CONTAINER_TAGS | LIST_TAGS | BOILERPLATE_TAGS | TEXT_BLOCK_TAGS
TRACKED_TAGS = (
    CONTAINER_TAGS | LIST_TAGS | BOILERPLATE_TAGS | NON_TEXT_TAGS | {"form", "h1"}
)

# Keywords in a class, id or role that indicate boilerplate or article content, respectively.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert adverts advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Classes with these prefixes describe a page's state or topic, such as "has-sidebar" and "tag-advertising".
MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

MAX_PATH_DEPTH = 8
PARENT_SHARE = 0.6
MENU_LINK_SHARE = 0.75
BLOCKS_BELOW_HEADLINE = 2

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WHITE_SPACE = re.compile(r"[\t-\r ]{2,}|[\t-\r]")


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's selector, the words in its class, id and role, and whether it is hidden.

    The selector uses the classes, falling back to the id, with serial numbers replaced by `*`.
    """
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not name.startswith(MODIFIER_CLASS_PREFIXES)
    ]
    names = [f".{name}" for name in classes] or [
        f"#{name}" for name in values.get("id", "").split()
    ]
    selector = "".join(sorted({_SERIAL_NUMBER.sub("*", name) for name in names}))
    words = _NAME_WORD.findall(
        " ".join([*classes, values.get("id", ""), values.get("role", "")])
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    )
    return selector, set(map(str.lower, words)), bool(hidden)


class Element:
    """An HTML element that may hold article content or boilerplate. Counts include its retained descendants."""

    prose = linked = links = score = 0
    has_headline = is_titled = has_main = dropped = False

    def __init__(
        self,
        parent: "Element | None",
        tag: str,
        selector: str = "",
        words: Collection = (),
        hidden=False,
    ):
        self.parent = parent
        self.tag = tag
        self.named = bool(selector)
        self.steps = (
            (*parent.steps[1 - MAX_PATH_DEPTH :], tag + selector) if parent else (tag,)
        )
        self.hidden = hidden or tag in NON_TEXT_TAGS
        self.suspect = tag == "form" or not BOILERPLATE_WORDS.isdisjoint(words)
        self.promising = tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(
            words
        )

    @property
    def path(self) -> str:
        return ">".join(self.steps)

    @property
    def merit(self) -> float:
        """The score, boosted for an article-like tag or keyword and for a direct `h1` child."""
        return self.score * (1 + self.promising / 2 + self.is_titled / 2)

    def is_furniture(self, page_prose_chars: int) -> bool:
        """Return whether the element is boilerplate.

        Boilerplate keywords are ignored on wrappers: elements containing `main`, or the headline and most of the prose.
        """
        if self.has_main and not self.hidden:
            return False
        is_menu = self.links > 1 and self.linked > MENU_LINK_SHARE * (
            self.linked + self.prose
        )
        is_wrapper = self.has_headline and 2 * self.prose > page_prose_chars
        return (
            self.hidden
            or is_menu
            or self.tag in BOILERPLATE_TAGS
            or (self.suspect and not is_wrapper)
        )


class Page:
    """A parsed page. `containers` lists the candidate article elements in document order, starting with the root."""

    def __init__(self, markup: str | None):
        self._elements = [Element(None, "body")]
        self._pieces: list[tuple[Element, int, str]] = []
        self._parse(markup or "")
        self._score()
        self.containers = [
            e
            for e in self._elements
            if not e.parent or e.tag in CONTAINER_TAGS and not e.dropped
        ]

    def _parse(self, markup: str) -> None:
        """Record each text node with its element and block index. Plain inline tags are not tracked."""
        current = self._elements[0]
        depths = Counter()
        block_idx = 0
        in_block = False
        in_link = False
        tokens = iter([None] * 4 + _MARKUP.split(markup))
        for _, closing, tag, attributes, text in zip(*[tokens] * 5):
            if tag:
                tag = tag.lower()
                if tag in BLOCK_TAGS:
                    block_idx, in_block = block_idx + in_block, False
                    if (
                        current.tag == "p"
                        and tag != "br"
                        or current.tag == tag
                        and not closing
                        and tag in ("li", "td")
                    ):
                        current = self._close(current, current.tag, depths)
                if tag == "a":
                    in_link = not closing and "href" in attributes.lower()
                    current.links += in_link
                if closing:
                    if depths.get(tag):
                        current = self._close(current, tag, depths)
                        in_link = in_link and tag not in LIST_TAGS | BOILERPLATE_TAGS
                elif attributes or tag in TRACKED_TAGS or depths.get(tag):
                    current = self._open(current, tag, attributes, depths)
            if text:
                self._pieces.append((current, block_idx, text))
                length = len(text.strip())
                in_block |= length > 0
                if in_link:
                    current.linked += length
                else:
                    current.prose += length

    def _open(
        self, current: Element, tag: str, attributes: str, depths: Counter
    ) -> Element:
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or tag not in BLOCK_TAGS
            and attributes.endswith("/")
        ):
            return current
        skip_attributes = not attributes or tag == "a" and attributes.count("=") == 1
        element = (
            Element(current, tag)
            if skip_attributes
            else Element(current, tag, *_parse_attributes(attributes))
        )
        if not (
            tag in TRACKED_TAGS or element.hidden or element.suspect or depths.get(tag)
        ):
            return current
        depths[tag] += 1
        self._elements.append(element)
        return element

    @staticmethod
    def _close(current: Element, tag: str, depths: Counter) -> Element:
        while True:
            depths[current.tag] -= 1
            if current.tag == tag:
                return current.parent
            current = current.parent

    def _score(self) -> None:
        """Score each container as its own prose length plus a fraction of its best group of child containers.

        Children are grouped by tag and selector. Summing across groups would let the sidebar and comments push the
        whole page's score above the article's.
        """
        page_prose_chars = sum(element.prose for element in self._elements)
        child_group_scores: dict[Element, Counter] = defaultdict(Counter)
        for element in self._elements:
            element.score = element.prose
        for element in reversed(self._elements):
            if element in child_group_scores:
                element.score += PARENT_SHARE * max(
                    child_group_scores[element].values()
                )
            if not (parent := element.parent):
                break
            element.has_main |= element.tag == "main"
            element.dropped = element.is_furniture(page_prose_chars)
            parent.is_titled |= element.tag == "h1"
            parent.has_headline |= element.has_headline or parent.is_titled
            if not element.dropped:
                parent.has_main |= element.has_main
                parent.prose += element.prose
                parent.linked += element.linked
                parent.links += element.links
                if element.tag in CONTAINER_TAGS:
                    child_group_scores[parent][element.steps[-1]] += element.score
                else:
                    parent.score += element.score
        for element in self._elements[1:]:
            element.dropped |= element.parent.dropped

    def best(self) -> Element:
        """Return the highest-scoring container, or its enclosing article or titled post if there is one."""
        best = enclosing = max(self.containers, key=lambda element: element.merit)
        while enclosing and not (
            enclosing.tag == "article" or enclosing.is_titled and enclosing.promising
        ):
            enclosing = enclosing.parent
        return enclosing or best

    def digests(self) -> dict[str, int]:
        """Map each container path to an order-sensitive hash of its subtree's retained text, or 0 if it has none.

        A boilerplate path is removed along with its descendants, so the whole subtree must match across pages.
        """
        by_path = {element.path: 0 for element in self.containers}
        child_hashes = defaultdict(list)
        for position, (element, _, text) in enumerate(self._pieces):
            if not element.dropped and not text.isspace():
                child_hashes[element].append(
                    (position, xxhash.xxh3_64_digest(text.encode()))
                )
        for element in reversed(self._elements):
            if element in child_hashes:
                positions, hashes = zip(*sorted(child_hashes[element]))
                digest = xxhash.xxh3_64_digest(b"".join(hashes))
                child_hashes[element.parent].append((positions[0], digest))
                if (path := element.path) in by_path:
                    by_path[path] = (
                        xxhash.xxh3_64_intdigest(digest, seed=by_path[path]) >> 1
                    )
        return by_path

    def choose(self, winning_paths: Sequence[str]) -> Element | None:
        """Return the highest-scoring container at the first of `winning_paths` found on this page, or None."""
        by_path = {
            element.path: element
            for element in sorted(self.containers, key=lambda e: e.merit)
        }
        return next((by_path[path] for path in winning_paths if path in by_path), None)

    def text(self, container: Element, boilerplate_paths: Collection[str] = ()) -> str:
        """Return the headline and text of `container`, excluding dropped elements and `boilerplate_paths`.

        For a `section`, or a non-`article` element with a class or id, other containers at the same path are included.
        """
        include_same_path = (
            container.tag == "section" or container.named and container.tag != "article"
        )
        subtree, included = set(), set()
        for element in self._elements:
            if (
                element is container
                or include_same_path
                and element.steps == container.steps
                and not element.dropped
            ):
                subtree.add(element)
                included.add(element)
            elif element.parent in subtree and not element.hidden:
                subtree.add(element)
                if (
                    element.parent in included
                    and not element.dropped
                    and element.path not in boilerplate_paths
                ):
                    included.add(element)
        included |= self._headline(included, subtree)
        fragments, prev_block_idx = [], None
        for element, block_idx, text in self._pieces:
            if element in included:
                fragments.append(
                    html.unescape(text)
                    if block_idx == prev_block_idx
                    else f" {html.unescape(text)}"
                )
                prev_block_idx = block_idx
        return _WHITE_SPACE.sub(" ", "".join(fragments)).strip(" ")

    def _headline(self, included: set[Element], subtree: set[Element]) -> set[Element]:
        """Find the `h1` in the article's header or just above the article, unless one is already included."""
        if any(element.tag == "h1" for element in included):
            return set()
        headline, headline_block_idx = None, 0
        for element, block_idx, text in self._pieces:
            if element in included and not text.isspace():
                is_near = block_idx - headline_block_idx <= 1 + BLOCKS_BELOW_HEADLINE
                return (
                    {headline}
                    if headline and (is_near or headline in subtree)
                    else set()
                )
            if element.tag == "h1" and (element in subtree or not element.dropped):
                headline, headline_block_idx = element, block_idx
        return set()
