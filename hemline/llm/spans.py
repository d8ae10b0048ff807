"""Replace matched spans in text."""

from collections.abc import Iterable


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Replace each span in ``text`` with ``replacement``, merging overlaps. ``spans`` must be sorted by start."""
    parts, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
