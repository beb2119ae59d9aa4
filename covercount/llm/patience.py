"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> dict[int, int]:
    """Return an order-preserving mapping of matched positions from ``left`` to ``right``."""
    aligned: dict[int, int] = {}
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        start, end, right_start, right_end = gaps.pop()
        while (
            start < end
            and right_start < right_end
            and left[start] == right[right_start]
        ):
            aligned[start] = right_start
            start, right_start = start + 1, right_start + 1
        while (
            start < end
            and right_start < right_end
            and left[end - 1] == right[right_end - 1]
        ):
            end, right_end = end - 1, right_end - 1
            aligned[end] = right_end
        if start == end or right_start == right_end:
            continue

        unique_right = _find_unique_item_positions(right, right_start, right_end)
        unique_left = _find_unique_item_positions(left, start, end)
        anchors = _longest_increasing_subsequence(
            [
                (pos, unique_right[item])
                for item, pos in unique_left.items()
                if item in unique_right
            ]
        )
        aligned.update(anchors)
        for pos, right_pos in [*anchors, (end, right_end)] if anchors else []:
            gaps.append((start, pos, right_start, right_pos))
            start, right_start = pos + 1, right_pos + 1
    return aligned


def align_with_moves(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[int]:
    """Return a position in ``right`` for every item of ``left``, all of which must occur there.

    Moved and repeated blocks cannot be part of an order-preserving alignment. Their items extend
    the preceding match where possible, and otherwise map to their first occurrence in ``right``.
    """
    aligned = align(left, right)
    if len(aligned) < len(left):
        first_positions = {item: pos for pos, item in reversed(list(enumerate(right)))}
        for pos, item in enumerate(left):
            if pos not in aligned:
                next_pos = aligned.get(pos - 1, len(right)) + 1
                extends_match = next_pos < len(right) and right[next_pos] == item
                aligned[pos] = next_pos if extends_match else first_positions[item]
    return [aligned[pos] for pos in range(len(left))]


def _find_unique_item_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    """Map each item that occurs exactly once in the range to its position, in position order."""
    positions: dict[Hashable, int] = {}
    for pos in range(start, end):
        positions[items[pos]] = -1 if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos >= 0}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
