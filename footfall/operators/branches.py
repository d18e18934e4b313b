"""Depth-first search of one branch of the itemset lattice within a single task.

A branch is a list of weighted transaction suffixes (tails). An item's *cover* is an integer bitset
of the tails that contain it. Each search yields an itemset, its support, and the maximum support of
its frequent one-item extensions, which is 0 if there are none or the search does not compute it.
"""

from collections import defaultdict
from collections.abc import Iterator

SearchResult = tuple[list, int | None, int]
# (item, cover, support)
Extension = tuple[object, int, int]


class Branch:
    def __init__(self, tails: list[dict], min_support: int):
        self._min_support = min_support
        self._weight_digits: dict[int, int] = defaultdict(int)
        covers: dict[tuple, int] = defaultdict(int)
        for position, row in enumerate(tails):
            for entry in row["tail"]:
                covers[entry["size"], entry["item"]] |= 1 << position
            for bit in range(row["weight"].bit_length()):
                self._weight_digits[bit] |= (row["weight"] >> bit & 1) << position
        self._options = [
            (item, cover, self._support(cover))
            for (_, item), cover in sorted(covers.items())
        ]

    def counted_sets(self) -> Iterator[SearchResult]:
        """Yield every Eclat candidate with two or more items and nonzero support (Zaki 2000)."""
        stack = [([], self._options)]
        while stack:
            prefix, extensions = stack.pop()
            for index, (item, cover, _) in enumerate(extensions):
                candidates = self._narrowed(extensions[index + 1 :], cover, 1)
                yield from (
                    ([*prefix, item, other], support, 0)
                    for other, _, support in candidates
                )
                stack.append(
                    (
                        [*prefix, item],
                        [ext for ext in candidates if ext[2] >= self._min_support],
                    )
                )

    def frequent_sets(self) -> Iterator[SearchResult]:
        return (
            result for result in self.counted_sets() if result[1] >= self._min_support
        )

    def closed_sets(self) -> Iterator[SearchResult]:
        """Yield each closed frequent itemset of size 2+ once (Uno, Kiyomi and Arimura 2004).

        Single items are also yielded to report their maximum extension support. Their own support
        is None because a branch excludes single-item tails.
        """
        stack = [([], self._options, [])]
        while stack:
            prefix, extensions, excluded = stack.pop()
            for index, (item, cover, support) in enumerate(extensions):
                earlier = self._narrowed(
                    excluded + extensions[:index], cover, self._min_support
                )
                later = self._narrowed(
                    extensions[index + 1 :], cover, self._min_support
                )
                max_extension_support = max(
                    (ext[2] for ext in earlier + later), default=0
                )
                if not prefix:
                    yield [item], None, max_extension_support
                if any(ext[1] == cover for ext in earlier):
                    continue
                closure = [
                    *prefix,
                    item,
                    *(other for other, joint_cover, _ in later if joint_cover == cover),
                ]
                later = [ext for ext in later if ext[1] != cover]
                if len(closure) > 1:
                    yield closure, support, max(
                        (ext[2] for ext in earlier + later), default=0
                    )
                stack.append((closure, later, earlier))

    def _narrowed(
        self, extensions: list[Extension], cover: int, min_support: int
    ) -> list[Extension]:
        intersections = [
            (item, joint_cover)
            for item, item_cover, _ in extensions
            if (joint_cover := cover & item_cover)
        ]
        return [
            (item, joint_cover, support)
            for item, joint_cover in intersections
            if (support := self._support(joint_cover)) >= min_support
        ]

    def _support(self, cover: int) -> int:
        return sum(
            (cover & mask).bit_count() << bit
            for bit, mask in self._weight_digits.items()
        )
