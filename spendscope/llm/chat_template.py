"""A chat template that marks turns with control strings and keeps texts from imitating them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

# Strings that a tokenizer would interpret as control tokens.
SPECIAL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
)
# The turn prefix and suffix for each role.
TURN_DELIMITERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
# Other roles are rendered by name, using this role prefix, text prefix and text suffix.
OTHER_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")


class ChatTemplate:
    """Renders turns as a single string and parses them back.

    Special tokens in message text are escaped with a backslash after the first character, so
    ``</s>`` becomes ``<\\/s>``. Tokens that already have backslashes there get one more, which
    makes escaping reversible. All other text is unchanged.
    """

    def __init__(
        self,
        start: str = "<s>",
        turn_marks: Mapping[str, tuple[str, str]] = TURN_DELIMITERS,
        other_role_marks: tuple[str, str, str] = OTHER_ROLE_DELIMITERS,
        control_strings: Iterable[str] = SPECIAL_TOKENS,
        learned_role: str = "assistant",
    ) -> None:
        self.start = start
        self.learned_role = learned_role
        self.turn_marks = dict(turn_marks)
        self.other_role_marks = other_role_marks
        self.control_strings = tuple(control_strings)
        end_delimiters = [
            *(suffix for _, suffix in turn_marks.values()),
            *other_role_marks[1:],
        ]
        if not all(
            any(token in delimiter for token in self.control_strings)
            for delimiter in end_delimiters
        ):
            raise ValueError("Every mark that ends a text must hold a control string")
        if min(map(len, self.control_strings)) < 2:
            raise ValueError("A control string needs two characters to be escaped")
        parts = [
            (re.escape(token[0]), re.escape(token[1:]))
            for token in self.control_strings
        ]
        self._unescaped = re.compile(
            "|".join(rf"{head}(?=\\*{rest})" for head, rest in parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{rest})" for head, rest in parts)
        )

    def escape(self, text: str) -> str:
        return self._unescaped.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def render_turn(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix for a turn."""
        if role in self.turn_marks:
            prefix, suffix = self.turn_marks[role]
        else:
            role_prefix, text_prefix, suffix = self.other_role_marks
            prefix = role_prefix + self.escape(role) + text_prefix
        return prefix, self.escape(text), suffix

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a rendered conversation or part, yielding each turn's role and original text."""
        role_prefix, text_prefix, text_suffix = self.other_role_marks
        pos = len(self.start) if formatted.startswith(self.start) else 0
        while pos < len(formatted):
            for role, (prefix, suffix) in self.turn_marks.items():
                if formatted.startswith(prefix, pos):
                    text, pos = self._read_until(suffix, formatted, pos + len(prefix))
                    break
            else:
                if not formatted.startswith(role_prefix, pos):
                    raise ValueError(f"No turn starts at character {pos}")
                role, pos = self._read_until(
                    text_prefix, formatted, pos + len(role_prefix)
                )
                text, pos = self._read_until(text_suffix, formatted, pos)
            yield role, text

    def _read_until(
        self, delimiter: str, formatted: str, start: int
    ) -> tuple[str, int]:
        end = formatted.index(delimiter, start)
        return self.unescape(formatted[start:end]), end + len(delimiter)
