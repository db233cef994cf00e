"""One page's containers: their generalised paths, their scores and their text."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from xxhash import xxh64_intdigest

from holdfast.llm.extraction.markup import CONTAINER_TAGS, Element, Markup

# A path names this many containers, from the inside out, however deeply a page is nested.
MAX_PATH_DEPTH = 12

# The share of a container's text that counts for the container around it.
_DECAY = 0.5
# Factors on a container's score.
_ARTICLE_FACTOR = 3.0
_NAME_FACTOR = 1.5
_HEADLINE_FACTOR = 1.5
# For a container around another that has the headline and much of the text.
_WRAPPER_FACTOR = 0.5
_CONTENT_NAME_PATTERN = re.compile(
    r"article|content|entry|main|post|story", re.IGNORECASE
)
# A list or container with this many links and hardly any other text is a menu.
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
# Headings, list items and table cells may rightly say the same in many articles.
_BLOCK_GROUP_TAGS = ("div", "p", "section")
_DIGEST_MODULUS = 2**63


class BlockGroups(NamedTuple):
    """The blocks of one tag and class in a container, and whether they are its smaller part."""

    path: str
    digest: int
    are_minor: bool


def digest_of(text: str) -> int:
    """A hash that fits a long."""
    return xxh64_intdigest(text.strip().encode()) % _DIGEST_MODULUS


class Layout:
    """A page without its furniture. Elements are known by their numbers; the body is 0."""

    def __init__(self, source: str):
        markup = Markup(source)
        self._elements = markup.elements
        self._pieces = markup.pieces
        self._in_link = self._inside(element.tag == "a" for element in self._elements)
        self._in_article = self._inside(
            element.tag == "article" for element in self._elements
        )
        self._is_dropped = self._furniture()
        self._headlines = [
            element
            for element, is_dropped in zip(self._elements, self._is_dropped)
            if element.tag == "h1" and not is_dropped
        ]
        self._headed = {headline.parent for headline in self._headlines}
        self.paths = self._paths()
        self.scores = self._scores()

    def _inside(self, marks: Iterable[bool]) -> list[bool]:
        """Whether each element is marked or lies in one that is."""
        inside = list(marks)
        for number, element in enumerate(self._elements):
            inside[number] |= inside[element.parent]
        return inside

    def _totals(self, values: Iterable[int]) -> list[int]:
        """Each element's value plus those of all elements in it."""
        totals = list(values)
        for number in range(len(totals) - 1, 0, -1):
            totals[self._elements[number].parent] += totals[number]
        return totals

    def _over_pieces(self, values: Iterable[int]) -> list[int]:
        """For each element, the sum of the values of the pieces in it."""
        before = list(accumulate(values, initial=0))
        return [
            before[element.end_piece] - before[element.first_piece]
            for element in self._elements
        ]

    def _characters(self, counts: Sequence[bool]) -> list[int]:
        """The length of each element's text, as far as it stands in elements that count."""
        return self._over_pieces(
            len(piece.text.strip()) * counts[piece.element] for piece in self._pieces
        )

    def _furniture(self) -> list[bool]:
        """Which elements are dropped. A wrapper around the article is not, whatever its name."""
        elements = self._elements
        size = self._characters([True] * len(elements))
        linked = self._characters(self._in_link)
        prose = self._characters(
            self._inside(element.tag == "p" for element in elements)
        )
        links = self._totals(element.tag == "a" for element in elements)
        headlines = self._totals(element.tag == "h1" for element in elements)
        landmarks = self._totals(
            element.tag == "main"
            or (element.tag == "article" and headlines[number] > 0)
            for number, element in enumerate(elements)
        )

        def is_furniture(number: int, element: Element) -> bool:
            spans_page = headlines[number] or (
                element.tag == "form" and size[number] == size[0]
            )
            is_wrapper = landmarks[number] or (
                spans_page and 2 * prose[number] > size[0]
            )
            is_menu = (
                links[number] >= _MENU_LINKS
                and linked[number] >= _MENU_LINK_SHARE * size[number]
                and not (prose[number] or headlines[number])
            )
            is_unwanted = (element.traits.is_furniture or is_menu) and not is_wrapper
            return number > 0 and (element.traits.is_hidden or is_unwanted)

        dropped = [
            is_furniture(number, element) for number, element in enumerate(elements)
        ]
        for number, element in enumerate(elements):
            around = elements[element.parent]
            # A header below the body's own may hold the article's headline.
            is_title = (
                element.tag == "h1"
                and "header" in around.traits.step
                and around.parent > 0
            )
            dropped[number] |= dropped[around.parent if is_title else element.parent]
        return dropped

    def _paths(self) -> dict[int, str]:
        """The containers that are kept, with their tags and classes but not their positions.

        The one with the headline is marked, which tells containers without classes apart.
        """
        steps, paths = [()] * len(self._elements), {}
        for number, element in enumerate(self._elements):
            steps[number] = steps[element.parent]
            if element.tag in CONTAINER_TAGS and not self._is_dropped[number]:
                steps[number] = (*steps[number], element.traits.step)[-MAX_PATH_DEPTH:]
                paths[number] = ">".join(steps[number]) + ":has(>h1)" * (
                    number in self._headed
                )
        return paths

    def _scores(self) -> dict[int, float]:
        """Unlinked text, which counts less with each container around it, except in an article."""
        weights = [0.0] * len(self._elements)
        for piece in self._pieces:
            if not (self._is_dropped[piece.element] or self._in_link[piece.element]):
                weights[piece.element] += len(piece.text.strip())
        heaviest_headed = [0.0] * len(weights)
        for number in range(len(weights) - 1, 0, -1):
            parent = self._elements[number].parent
            fades = number in self.paths and not self._in_article[parent]
            weights[parent] += weights[number] * (_DECAY if fades else 1)
            own = weights[number] if fades and number in self._headed else 0
            heaviest_headed[parent] = max(
                heaviest_headed[parent], heaviest_headed[number], own
            )

        def score(number: int, element: Element) -> float:
            return (
                weights[number]
                * (_ARTICLE_FACTOR if element.tag == "article" else 1)
                * (
                    _NAME_FACTOR
                    if _CONTENT_NAME_PATTERN.search(element.traits.step)
                    else 1
                )
                * (_HEADLINE_FACTOR if number in self._headed else 1)
                * (
                    _WRAPPER_FACTOR
                    if 2 * heaviest_headed[number] > weights[number]
                    else 1
                )
            )

        return {number: score(number, self._elements[number]) for number in self.paths}

    def _are_rivals(self, first: int, second: int) -> bool:
        one = self._elements[first]
        other = self._elements[second]
        overlap = (
            one.first_piece < other.end_piece and other.first_piece < one.end_piece
        )
        return not overlap and self.paths[first] != self.paths[second]

    def favourites(self) -> list[int]:
        """The best container with text, and the best one of another path with none of that text."""
        ranked = sorted(
            filter(self.scores.get, self.scores), key=self.scores.get, reverse=True
        )
        return (
            ranked[:1]
            + [other for other in ranked if self._are_rivals(ranked[0], other)][:1]
        )

    def containers_after(self, wins: Iterable[tuple[int, int]]) -> list[int]:
        """The page's best container, or else the best one at the path that has beaten it.

        `wins` are the hashed paths of a winner and a loser, strongest first. A winner gives way in
        turn to one that has beaten it. Containers of the same path and the very same classes
        continue the chosen one.
        """
        digests = {number: digest_of(path) for number, path in self.paths.items()}
        present, beaten_by = set(digests.values()), {}
        for winner, loser in wins:
            if winner in present:
                beaten_by.setdefault(loser, winner)
        path = digests[max(self.paths, key=self.scores.get)]
        while path in beaten_by:
            path = beaten_by.pop(path)
        matching = [number for number in self.paths if digests[number] == path]
        best = max(matching, key=self.scores.get)
        names = self._elements[best].traits.names
        if not names:
            return [best]
        return [
            number
            for number in matching
            if self._elements[number].traits.names == names
        ]

    def _box_path(self, container: int, element: Element) -> str | None:
        """The path of a block with a class or an id, at whatever depth in the container."""
        is_box = element.tag in _BLOCK_GROUP_TAGS and element.traits.names
        return f"{self.paths[container]}>>{element.traits.step}" if is_box else None

    def boxes_in(self, container: int) -> list[BlockGroups]:
        """The container's named blocks with text, taken together by their path."""
        by_path = defaultdict(list)
        for number, element in enumerate(
            self._elements[container + 1 :], container + 1
        ):
            if element.parent < container:
                break
            if path := self._box_path(container, element):
                by_path[path].append(number)
        if not by_path:
            return []

        is_kept = [not is_dropped for is_dropped in self._is_dropped]
        sizes = self._characters(is_kept)
        half = sizes[container] / 2
        digests = self._over_pieces(
            digest_of(piece.text) * is_kept[piece.element] for piece in self._pieces
        )
        return [
            BlockGroups(
                path,
                sum({digests[box] for box in boxes}) % _DIGEST_MODULUS,
                size < half,
            )
            for path, boxes in by_path.items()
            if (size := sum(sizes[box] for box in boxes))
        ]

    def _dropped_with(
        self, containers: Sequence[int], inserts: Collection[str]
    ) -> list[bool]:
        """Which elements are furniture, or lie in one of the containers' boxes at those paths."""
        chosen = set(containers)
        within = self._inside(number in chosen for number in range(len(self._elements)))
        return self._inside(
            is_dropped
            or (
                within[element.parent]
                and self._box_path(containers[0], element) in inserts
            )
            for element, is_dropped in zip(self._elements, self._is_dropped)
        )

    def text_of(self, containers: Sequence[int], inserts: Collection[str] = ()) -> str:
        """The blocks of the containers, after a headline that stands beside the first of them.

        Boxes whose paths are among the `inserts` are left out.
        """
        is_dropped = (
            self._dropped_with(containers, inserts) if inserts else self._is_dropped
        )
        parts = [self._elements[number] for number in containers]
        beside = [
            headline
            for headline in self._headlines
            if headline.parent == parts[0].parent
            and headline.end_piece <= parts[0].first_piece
        ]
        pieces, done = [], 0
        for part in beside[-1:] + parts:
            pieces += self._pieces[max(done, part.first_piece) : part.end_piece]
            done = max(done, part.end_piece)
        kept = (piece for piece in pieces if not is_dropped[piece.element])
        blocks = (
            " ".join("".join(piece.text for piece in block).split())
            for _, block in groupby(kept, lambda piece: piece.block)
        )
        return "\n\n".join(filter(None, blocks))
