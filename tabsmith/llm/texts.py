"""Cutting texts into slices that fit in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

#: Characters that the numpy code works on at once.
SLICE = 1 << 18


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """Cut a text at spaces into slices of about ``size`` characters; joined by a space they are the text."""
    at = 0
    while len(text) - at > size and (space := text.find(" ", at + size)) >= 0:
        yield text[at:space]
        at = space + 1
    yield text[at:]


def sliced_groups(texts: Iterable[str | None], size: int = SLICE) -> Iterator[list[tuple[int, str]]]:
    """Slices of all texts, each with its text's number, in groups of about ``size`` characters."""
    group, held = [], 0
    for number, text in enumerate(texts):
        for part in slices(text or "", size):
            group.append((number, part))
            held += len(part)
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group
