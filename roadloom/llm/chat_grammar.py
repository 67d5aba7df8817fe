"""Chat template grammar, with a renderer and a deterministic parser that is its exact inverse.

    conversation = turn*
    turn         = opening content closing  |  other-opening content separator content other-closing

The first form covers roles defined in the template; the second includes the role name for any other role. Content is
the text between control strings, in which characters can be escaped as numeric references such as ``&#60;``.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A single conversation message and the role of its author."""

    role: str
    text: str


class RenderedTurns(NamedTuple):
    """Rendered text, its loss spans as ``[start, end)`` code point offsets, and the number of escaped turns."""

    text: str
    loss_spans: list[tuple[int, int]]
    n_escaped: int


class ChatTemplate:
    """Render and parse turns delimited by control strings.

    ``markers`` maps each known role to its opening and closing markers, and ``other`` gives the opening, separator and
    closing markers for all other roles. ``reserved`` strings are special tokens of the tokenizer and must never appear
    in the output. Loss spans cover the messages of ``trained_role``.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        reserved: Iterable[str] = (),
        trained_role: str = "assistant",
    ):
        self._markers = dict(markers)
        self._other = other
        self._trained_role = trained_role
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        controls = {
            *other,
            *reserved,
            *(marker for pair in markers.values() for marker in pair),
        }
        if len({*self._roles, other[0]}) <= len(markers):
            raise ValueError("every role needs an opening of its own")
        if not all(
            re.fullmatch(r"(?s)[^&#;\d](.*[^&#;\d])?", control) for control in controls
        ):
            raise ValueError(
                "a control string must not be empty, or begin or end like a character reference"
            )

        control_pattern = "|".join(
            map(
                re.escape,
                sorted(controls, key=lambda control: (-len(control), control)),
            )
        )
        special_chars = sorted({"&", *"".join(controls)})
        reference_pattern = f"&#({'|'.join(str(ord(char)) for char in special_chars)});"
        self._control = re.compile(f"({control_pattern})")
        self._reference = re.compile(reference_pattern)
        # Escape patterns, from least to most aggressive: the first character of each control string, then also that of
        # each literal character reference, then every character that could form part of either (always sufficient).
        self._remedies = [
            re.compile(f"(?s)(?={control_pattern})."),
            re.compile(f"(?s)(?={control_pattern}|{reference_pattern})."),
            re.compile(f"[{re.escape(''.join(special_chars))}]"),
        ]

    def render(self, turns: Sequence[Turn]) -> RenderedTurns:
        """Render turns, escaping only those that would not otherwise round-trip through ``parse``."""
        segments = []
        loss_spans = []
        offset = 0
        n_escaped = 0
        for turn in turns:
            escaped = self._surviving(turn)
            opening, closing = self._frame(turn.role, escaped.role)
            if turn.role == self._trained_role:
                loss_spans.append(
                    (offset + len(opening), offset + len(opening) + len(escaped.text))
                )
            segments.append(opening + escaped.text + closing)
            offset += len(segments[-1])
            n_escaped += escaped != turn
        text = "".join(segments)
        if not self._reads_as(text, turns):
            raise ValueError(
                "the template is ambiguous: its control strings run into each other"
            )
        return RenderedTurns(text, loss_spans, n_escaped)

    def parse(self, text: str) -> list[Turn]:
        """Parse rendered text into turns in one pass without backtracking. Raise ``ValueError`` if it is malformed."""
        unexpected_text, *rest = self._control.split(text)
        tokens, turns = zip(rest[::2], rest[1::2]), []

        def consume_token(expected: str) -> str:
            control, content = next(tokens, (None, ""))
            if control != expected:
                raise ValueError(
                    f"turn {len(turns)} has {control!r} where {expected!r} belongs"
                )
            return content

        for opening, content in tokens:
            if unexpected_text:
                break
            if opening in self._roles:
                role = self._roles[opening]
                unexpected_text = consume_token(self._markers[role][1])
            elif opening == self._other[0]:
                role, content = self.unescape(content), consume_token(self._other[1])
                unexpected_text = consume_token(self._other[2])
            else:
                raise ValueError(f"turn {len(turns)} begins with {opening!r}")
            turns.append(Turn(role, self.unescape(content)))
        if unexpected_text:
            raise ValueError(f"there is text outside any turn before turn {len(turns)}")
        return turns

    def unescape(self, content: str) -> str:
        """Decode the character references in ``content`` to restore the original text."""
        return self._reference.sub(lambda match: chr(int(match[1])), content)

    def _surviving(self, turn: Turn) -> Turn:
        """Return the minimally escaped form of the turn that round-trips through ``parse``."""
        escaped = turn
        for pattern in self._remedies:
            if self._reads_as(
                escaped.text.join(self._frame(turn.role, escaped.role)), [turn]
            ):
                break
            escaped = Turn(
                *(
                    pattern.sub(lambda match: f"&#{ord(match[0])};", content)
                    for content in turn
                )
            )
        return escaped

    def _frame(self, role: str, escaped_role: str) -> tuple[str, str]:
        opening, separator, closing = self._other
        return self._markers.get(role) or (opening + escaped_role + separator, closing)

    def _reads_as(self, text: str, turns: Sequence[Turn]) -> bool:
        try:
            return self.parse(text) == list(turns)
        except ValueError:
            return False


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
    reserved=("<s>", "<unk>"),
)
