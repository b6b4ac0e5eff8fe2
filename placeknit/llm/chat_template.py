"""Declarative chat templates that define the allowed role order, turn delimiters and loss masking."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, newline, text, ``turn_end``, newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of every
    delimiter and ``reserved`` string. This is reversible and prevents content from opening or closing a turn.
    """

    turn_start: str
    turn_end: str
    transitions: Mapping[str, Mapping[str, str]]
    """For each state, a mapping from allowed role to next state."""
    start_state: str
    final_states: frozenset[str]
    trained_roles: frozenset[str]
    train_on_turn_end: bool = False
    """Whether the loss also covers the end delimiter of a trained turn."""
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control or "\n" in control
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, and no backslash or line break"
            )
        if any(
            self.turn_end.startswith(control[i:])
            for control in self.controls
            for i in range(1, len(control))
        ):
            raise ValueError(
                "the end of a text must not form a control string together with the marker after it"
            )
        targets = {
            target
            for role_targets in self.transitions.values()
            for target in role_targets.values()
        }
        if undeclared := {self.start_state, *self.final_states, *targets} - set(
            self.transitions
        ):
            raise ValueError(f"the transitions lack the states {sorted(undeclared)}")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def next_state(self, state: Column, role: Column) -> Column:
        """Return the next state. A disallowed role leads to a terminal error state whose name describes the error."""
        cases = (
            F.when((state == source) & (role == allowed_role), target)
            for source, role_targets in self.transitions.items()
            for allowed_role, target in role_targets.items()
        )
        error_state = F.format_string(
            "role '%s' may not speak in state '%s'", role, state
        )
        return F.coalesce(
            *cases, F.when(state.isin(*self.transitions), error_state), state
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of structs with ``text`` and ``loss`` fields."""
        is_trained = role.isin(*self.trained_roles)
        header = F.concat(
            F.lit(self.turn_start),
            F.replace(self.escape(role), F.lit("\n"), F.lit("\\\n")),
            F.lit("\n"),
        )
        segments = (
            (header, F.lit(False)),
            (self.escape(text), is_trained),
            (F.lit(self.turn_end), is_trained & self.train_on_turn_end),
            (F.lit("\n"), F.lit(False)),
        )
        return F.array(
            *(
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            )
        )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        )
        return F.regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted string."""
        start = re.escape(self.turn_start)
        end = re.escape(self.turn_end)
        turn_pattern = re.compile(rf"(?s){start}((?:[^\\\n]|\\.)*)\n(.*?){end}\n")
        offset = 0
        while offset < len(formatted):
            if not (match := turn_pattern.match(formatted, offset)):
                raise ValueError(f"no turn starts at character {offset}")
            yield self.unescape(match[1]), self.unescape(match[2])
            offset = match.end()


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    transitions={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "tool_replied"},
        "tool_replied": {"tool": "tool_replied", "assistant": "answered"},
    },
    start_state="new",
    final_states=frozenset({"answered"}),
    trained_roles=frozenset({"assistant"}),
    reserved=("<|endoftext|>",),
)
