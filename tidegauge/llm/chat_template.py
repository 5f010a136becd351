r"""Chat template grammar for rendering, parsing and escaping conversation turns.

Text containing one of the template's control strings could inject or corrupt turns. Each turn is first rendered
verbatim and parsed. If it does not round-trip, its content is escaped and rendering is retried. Escaping inserts an
extra backslash after the first character of a control string (``</s>`` becomes ``<\/s>``, which becomes ``<\\/s>``),
so it is reversible, leaves no control strings and does not affect other text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, permutations
from typing import NamedTuple


class GrammarError(ValueError):
    """Raised when text does not match the template grammar or does not parse back to its source turns."""


class Turn(NamedTuple):
    """A parsed turn. ``start:end`` is the code point span of its escaped text within the formatted string."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that mark turns. None may hold another or a backslash.

    Attributes:
        markers: For each role, what opens and what closes its turns.
        other: For any other role, what precedes its name, what separates that from the text, and what closes the turn.
        loss_roles: The roles whose texts a model is trained on.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        has_invalid_control = any(
            len(control) < 2 or "\\" in control for control in self.controls
        )
        if has_invalid_control or any(
            inner in outer for inner, outer in permutations(self.controls, 2)
        ):
            raise ValueError(
                "control strings need two characters or more, and may not hold a backslash or each other"
            )

    @cached_property
    def controls(self) -> list[str]:
        """All control strings."""
        return sorted({*chain.from_iterable(self.markers.values()), *self.other})

    @cached_property
    def _control(self) -> re.Pattern:
        return self._any_control("{first}{rest}")

    @cached_property
    def _escapable(self) -> re.Pattern:
        return self._any_control(r"{first}(?=\\*{rest})")

    @cached_property
    def _escape_mark(self) -> re.Pattern:
        return self._any_control(r"\\(?<={first}\\)(?=\\*{rest})")

    @cached_property
    def _role_opened_by(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.markers.items()}

    def _any_control(self, pattern: str) -> re.Pattern:
        alternatives = (
            pattern.format(first=re.escape(text[0]), rest=re.escape(text[1:]))
            for text in self.controls
        )
        return re.compile("|".join(alternatives))

    def escape(self, content: str) -> str:
        """Content without control strings."""
        return self._escapable.sub(r"\g<0>\\", content)

    def unescape(self, content: str) -> str:
        """Reverse ``escape`` to restore the original content."""
        return self._escape_mark.sub("", content)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text into turns, left to right without backtracking. Raises ``GrammarError`` if malformed."""
        control_matches = self._control.finditer(formatted)

        def expect(expected: str) -> re.Match:
            if (match := next(control_matches, None)) is None or match[0] != expected:
                raise GrammarError(
                    f"expected {expected} at {match.start() if match else 'the end'}"
                )
            return match

        turns, position = [], 0
        for opening in control_matches:
            if opening.start() != position:
                break
            if opening[0] == self.other[0]:
                separator = expect(self.other[1])
                role = self.unescape(formatted[opening.end() : separator.start()])
                start = separator.end()
                closing = expect(self.other[2])
            elif opening[0] in self._role_opened_by:
                role = self._role_opened_by[opening[0]]
                start = opening.end()
                closing = expect(self.markers[role][1])
            else:
                break
            turns.append(
                Turn(
                    role,
                    self.unescape(formatted[start : closing.start()]),
                    start,
                    closing.start(),
                )
            )
            position = closing.end()
        if position != len(formatted):
            raise GrammarError(f"no turn opens at {position}")
        return turns

    def render(self, role: str, text: str) -> str:
        """Render a turn, escaping only as needed for it to parse back to the same role and text."""
        for role_name, content in self._spellings(role, text):
            opening, closing = self.markers.get(role) or (
                self.other[0] + role_name + self.other[1],
                self.other[2],
            )
            if self._recovers(rendered := opening + content + closing, role, text):
                return rendered
        raise GrammarError(f"the template cannot express a turn of the role {role!r}")

    def _spellings(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        yield role, text
        yield role, self.escape(text)
        yield self.escape(role), self.escape(text)

    def _recovers(self, rendered: str, role: str, text: str) -> bool:
        try:
            return [turn[:2] for turn in self.parse(rendered)] == [(role, text)]
        except GrammarError:
            return False
