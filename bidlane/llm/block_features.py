"""Content extraction features for each leaf block, based on its ancestors, text and position in the page."""

import re
from bisect import bisect
from collections import Counter

from bidlane.llm.page_blocks import Block, Element, Page, tokenize_names

# Tags, and keywords in class names, ids and roles, that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner bottom breadcrumb breadcrumbs byline "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr header legal login masthead menu meta modal nav navbar navigation newsletter "
    "notice pager pagination popular popup promo rail recommended related replies reply respond responses search share "
    "sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar trending widget".split()
)
CONTENT_TAGS = frozenset("article main".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())

_GROUPING_TAGS = (
    BOILERPLATE_TAGS | CONTENT_TAGS | {"blockquote", "figure", "ol", "table", "ul"}
)
_SECTION_TAGS = (
    BOILERPLATE_TAGS | CONTENT_TAGS | {"body", "center", "div", "html", "section", "td"}
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of|newsletter|subscribe|sign up|log in|sponsored|advertisement"
)
_DISCUSSION_PATTERN = re.compile(
    r"\b(?:comments?|responses|replies|discussion|kommentare|commentaires|comentarios)\b"
)
_NOTICE_CHARACTERS = 300
_HEADING_CHARACTERS = 40
_BYLINE_CHARACTERS = 60
_PARAGRAPH_CHARACTERS = 200
_LINK_DENSITY_THRESHOLDS = (0.01, 0.3, 0.7)


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block in the page."""
    outline = _Outline(page)
    features = []
    side = "before"
    in_discussion = False
    for index, block in enumerate(page.blocks):
        inherited = outline.marks[block.element]
        section = outline.sections[block.box]
        relation = outline.kinship(block)
        region = (
            "boilerplate"
            if "boilerplate" in inherited
            else "content" if "content" in inherited else "plain"
        )
        position = outline.place(index)
        is_core = block.box in outline.in_core
        prev_side = side
        side = "inside" if is_core else "before" if side == "before" else "after"
        link_feature = f"links={bisect(_LINK_DENSITY_THRESHOLDS, block.link_characters / len(block.text))}"
        block_features = [
            *inherited,
            f"region={region}",
            f"tag={block.box.tag}",
            f"place={position}",
            f"kinship={relation}",
            f"setting={region},{position},{relation},{block.box in outline.in_story}",
            f"side={side},{relation},{outline.is_repeated(section)},{bool(section.label)}",
            f"step={prev_side},{side}",
            f"wrapper={side},{'none' if section in (block.box, block.box.box) else block.box.box.tag}",
            f"length={min(len(block.text).bit_length(), 10)}",
            link_feature,
            f"{link_feature},{block.box.tag}",
            f"section_links={bisect(_LINK_DENSITY_THRESHOLDS, 1 - outline.prose[section] / outline.length[section])},{is_core}",
            f"sentence={block.text[-1] in '.!?。'}",
        ]
        if "unclear_id" in inherited:
            block_features += [
                f"unclear_id={region},{relation}",
                f"unclear_id,{link_feature}",
            ]
        if len(block.text) <= _NOTICE_CHARACTERS and (
            notice := _NOTICE_PATTERN.search(block.text.lower())
        ):
            block_features += ["notice", f"notice={notice[0]}"]
        if side == "after" and len(block.text) <= _HEADING_CHARACTERS:
            in_discussion |= bool(_DISCUSSION_PATTERN.search(block.text.lower()))
        features.append(block_features + ["discussion"] * in_discussion)
    return features


def extract_tagged_main_text(page: Page) -> list[str]:
    """Return the text of the non-boilerplate blocks inside `article` or `main` elements.

    Return an empty list if any of them has an ambiguous id, to avoid training the model on guessed labels.
    """
    pairs = zip(page.blocks, extract_block_features(page))
    tagged = [
        pair
        for pair in pairs
        if {"in=article", "in=main"} & set(pair[1]) and "boilerplate" not in pair[1]
    ]
    return (
        []
        if any("unclear_id" in features for _, features in tagged)
        else [block.text for block, _ in tagged]
    )


class _Outline:
    """Heuristic location of a page's main content.

    `core` is the section that directly contains the most prose. The story is the innermost element enclosing the
    `headline` whose other text is longer than a byline.
    """

    def __init__(self, page: Page):
        self.page = page
        self.headline = _find_headline_index(page)
        self.length = _sum_by_element(page, [len(block.text) for block in page.blocks])
        self.prose = _sum_by_element(
            page, [len(block.text) - block.link_characters for block in page.blocks]
        )
        self.marks = _ancestor_features(page, self._wrappers())
        self.sections = _find_enclosing_sections(
            page, _sum_by_element(page, [1] * len(page.blocks))
        )
        self.core = self._core()
        self.in_core, self.in_story = _descendants(page, self.core), _descendants(
            page, self._story()
        )
        article = next(
            (element for element in _lineage(self.core) if element.tag == "article"),
            None,
        )
        self._in_article = _descendants(page, article)
        self._shapes = Counter(map(_element_signature, set(self.sections.values())))

    def place(self, block_index: int) -> str:
        if self.headline is None:
            return "unknown"
        return (
            "before"
            if block_index < self.headline
            else "at" if block_index == self.headline else "after"
        )

    def kinship(self, block: Block) -> str:
        """Classify the block's structural relationship to the core section."""
        section = self.sections[block.box]
        if block.box in self.in_core:
            return (
                "child"
                if self.core in (block.box, block.box.box)
                else "own" if section is self.core else "nested"
            )
        if (
            self.core
            and self.core.label
            and _element_signature(section) == _element_signature(self.core)
        ):
            return "twin"
        return (
            "article"
            if block.box in self._in_article
            else "outside" if self._in_article else "none"
        )

    def is_repeated(self, section: Element) -> bool:
        """Check whether the section has siblings with the same tag and label, as comments and teasers do."""
        return self._shapes[_element_signature(section)] > 1

    def _wrappers(self) -> set[Element]:
        """Find wrappers that are not boilerplate regardless of tag or name, such as a form around the whole page."""
        blocks = self.page.blocks
        elements = self.page.elements
        wrappers = set(
            _lineage(
                next((element for element in elements if element.tag == "main"), None)
            )
        )
        paragraphs = (
            block
            for block in blocks
            if len(block.text) - block.link_characters >= _PARAGRAPH_CHARACTERS
        )
        lead_block = (
            next(paragraphs, None) if self.headline is None else blocks[self.headline]
        )
        if lead_block:
            threshold = max(
                self.prose[elements[0]] * (0.9 if self.headline is None else 0.5),
                len(lead_block.text),
            )
            wrappers.update(
                element
                for element in _lineage(lead_block.element)
                if self.prose[element] > threshold
            )
        return wrappers

    def _core(self) -> Element | None:
        """Find the core section, down-weighting individually wrapped text and sections further from the headline."""
        weights = Counter()
        for block in self.page.blocks[self.headline or 0 :]:
            if (
                "boilerplate" not in self.marks[block.element]
                and len(block.text) > 2 * block.link_characters
            ):
                section = self.sections[block.box]
                weights[section] += len(block.text) / (
                    1 if section in (block.box, block.box.box) else 4
                )
        scores = {
            section: weight / (1 + index)
            for index, (section, weight) in enumerate(weights.items())
        }
        return max(scores, key=scores.get, default=None)

    def _story(self) -> Element | None:
        if self.headline is None:
            return None
        block = self.page.blocks[self.headline]
        threshold = len(block.text) + _BYLINE_CHARACTERS
        return next(
            (
                el
                for el in _lineage(block.box)
                if el.tag == "article" or self.prose[el] > threshold
            ),
            None,
        )


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.label


def _find_headline_index(page: Page) -> int | None:
    """Return the index of the block most likely to be the article's title, or None if there is no candidate."""

    def score_block(block: Block) -> tuple[int, int]:
        matches_title = bool(page.title) and (
            block.text in page.title or block.text.startswith(page.title)
        )
        score = {"h1": 2, "h2": matches_title, "h3": matches_title}.get(
            block.box.tag, 0
        ) + matches_title
        return (
            score - (block.link_characters > 0),
            min(len(block.text), len(page.title)) * matches_title,
        )

    scores = [score_block(block) for block in page.blocks]
    return scores.index(max(scores)) if scores and max(scores)[0] > 0 else None


def _sum_by_element(page: Page, block_values: list[int]) -> Counter:
    """Sum per-block values over each element's subtree."""
    totals = Counter()
    for block, value in zip(page.blocks, block_values):
        totals[block.element] += value
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _lineage(element: Element | None) -> list[Element]:
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path


def _descendants(page: Page, root: Element | None) -> set[Element]:
    subtree = {root} - {None}
    subtree.update(element for element in page.elements if element.parent in subtree)
    return subtree


def _ancestor_features(
    page: Page, wrappers: set[Element]
) -> dict[Element, frozenset[str]]:
    """Map each element to the features that its blocks inherit from it and its ancestors.

    A class describes an element's role, but an id may describe its topic, as in `side-effects`, because many sites
    derive ids from headings. Ambiguous ids are emitted as features for the model to weigh, not flagged as boilerplate.
    """
    features = {None: frozenset()}
    first_blocks = _first_block_by_element(page)
    for element in page.elements:
        inherited = features[element.parent]
        own_features = set()
        names = element.names + element.id_names
        if element.tag not in ("html", "body") and (
            names or element.tag in _GROUPING_TAGS
        ):
            if element.tag in CONTENT_TAGS or CONTENT_NAMES.intersection(names):
                own_features.add("content")
            if element.tag in _GROUPING_TAGS and (
                element not in wrappers or element.tag not in BOILERPLATE_TAGS
            ):
                own_features.add(f"in={element.tag}")
            signals = BOILERPLATE_TAGS.intersection(
                [element.tag]
            ) | BOILERPLATE_NAMES.intersection(element.names)
            id_signals = BOILERPLATE_NAMES.intersection(element.id_names)
            if (signals or id_signals) and element not in wrappers:
                own_features.update(f"id={name}" for name in id_signals)
                own_features.update(
                    f"class={name}" for name in signals.intersection(element.names)
                )
                if not signals and (
                    ambiguity_features := _id_ambiguity_features(
                        element, first_blocks.get(element)
                    )
                ):
                    own_features.update(
                        [
                            "unclear_id",
                            f"unclear_id_on={element.tag}",
                            *ambiguity_features,
                        ]
                    )
                elif signals | id_signals == {"header"} and "content" in inherited:
                    own_features.add("article_header")
                else:
                    own_features.add("boilerplate")
        features[element] = inherited | own_features if own_features else inherited
    return features


def _id_ambiguity_features(element: Element, first_block: Block | None) -> list[str]:
    """Return features suggesting that an id containing a boilerplate keyword actually names a topic."""
    has_heading = first_block is not None and first_block.box.tag in _HEADINGS
    checks = {
        "id_has_other_words": not BOILERPLATE_NAMES.issuperset(element.id_names),
        "id_repeats_heading": has_heading
        and tokenize_names(first_block.text) == element.id_names,
        "id_of_heading": element.tag in _HEADINGS or element.box.tag in _HEADINGS,
    }
    features = [name for name, matched in checks.items() if matched]
    return features and [*features, f"id_opens_with_heading={has_heading}"]


def _first_block_by_element(page: Page) -> dict[Element, Block]:
    first_blocks = {}
    for block in page.blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    return first_blocks


def _find_enclosing_sections(
    page: Page, block_counts: Counter
) -> dict[Element, Element]:
    """Map each element to the nearest section container that holds multiple blocks."""
    sections = {}
    for element in page.elements:
        is_section = (
            element.tag in _SECTION_TAGS
            and block_counts[element] > 1
            or not element.parent
        )
        sections[element] = element if is_section else sections[element.parent]
    return sections
