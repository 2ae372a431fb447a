"""A chat template that delimits turns and escapes their content to prevent delimiter injection."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Any delimiter or `reserved` control string in a role or text is escaped by inserting a
    backslash after its first character. Literal backslashes are doubled. Escaping is reversible.
    """

    turn_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    _needs_backslash: re.Pattern = field(init=False, repr=False)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        for marker in (self.role_end, self.turn_end):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker} overlaps itself, so a text could run into it"
                )
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        object.__setattr__(
            self, "_needs_backslash", re.compile("|".join([r"\\", *patterns]))
        )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, none of which can appear in escaped text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: str) -> str:
        """Escape all control strings and backslashes in `text`."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` and return the original text."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render one turn as a (prefix, escaped text, suffix) tuple."""
        return (
            self.turn_start + self.escape(role) + self.role_end,
            self.escape(text),
            self.turn_end,
        )

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered conversation."""
        position = 0
        while position < len(rendered):
            if not rendered.startswith(self.turn_start, position):
                raise ValueError(f"No turn starts at character {position}")
            role_start = position + len(self.turn_start)
            role_stop = rendered.index(self.role_end, role_start)
            text_start = role_stop + len(self.role_end)
            text_stop = rendered.index(self.turn_end, text_start)
            role = rendered[role_start:role_stop]
            text = rendered[text_start:text_stop]
            yield self.unescape(role), self.unescape(text)
            position = text_stop + len(self.turn_end)
