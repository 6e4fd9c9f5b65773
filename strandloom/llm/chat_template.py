"""SQL expressions for rendering and parsing the chat template.

    <s>[SYS]rules[/SYS][INST]question[/INST]answer</s>[ROLE]tool[TEXT]result[/ROLE]

In message text, the first character of a control string is escaped as a numeric entity, as is an ``&``
before ``#``. All other text is unchanged. This prevents message content from injecting a turn.
"""

from __future__ import annotations

import re

from strandloom.functions.sql import quoted

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
# Start and end markers for each known role.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}
# Custom roles use generic markers that include the role name.
_BEFORE_ROLE = "[ROLE]"
_AFTER_ROLE = "[TEXT]"
_OTHER_END = "[/ROLE]"

_START_MARKERS = {role: start for role, (start, _) in _ROLE_MARKERS.items() if start}
_END_MARKERS = [*(end for _, end in _ROLE_MARKERS.values()), _OTHER_END]
CONTROL_STRINGS = (
    BOS_TOKEN,
    *_START_MARKERS.values(),
    _BEFORE_ROLE,
    _AFTER_ROLE,
    *_END_MARKERS,
)


def _entity(char: str) -> str:
    return f"&#{ord(char)};"


def escape_text(text: str) -> str:
    for reserved in ("&#", *CONTROL_STRINGS):
        text = f"replace({text}, {quoted(reserved)}, {quoted(_entity(reserved[0]) + reserved[1:])})"
    return text


def unescape_text(text: str) -> str:
    for char in (*sorted({control[0] for control in CONTROL_STRINGS}), "&"):
        text = f"replace({text}, {quoted(_entity(char))}, {quoted(char)})"
    return text


def turn_start(role: str) -> str:
    cases = " ".join(
        f"WHEN {quoted(name)} THEN {quoted(start)}"
        for name, (start, _) in _ROLE_MARKERS.items()
    )
    return f"CASE {role} {cases} ELSE '{_BEFORE_ROLE}' || {escape_text(role)} || '{_AFTER_ROLE}' END"


def turn_end(role: str) -> str:
    cases = " ".join(
        f"WHEN {quoted(name)} THEN {quoted(end)}"
        for name, (_, end) in _ROLE_MARKERS.items()
    )
    return f"CASE {role} {cases} ELSE '{_OTHER_END}' END"


def parse_turns(formatted: str) -> str:
    """Return SQL that losslessly parses a formatted conversation into an array of (``role``, ``text``) structs."""

    def build_turn(role: str, text: str) -> str:
        return f"named_struct('role', {role}, 'text', {unescape_text(text)})"

    custom_role = f"substring(substring_index(piece, '{_AFTER_ROLE}', 1), {len(_BEFORE_ROLE) + 1})"
    turn_exprs = {
        start: build_turn(quoted(role), f"substring(piece, {len(start) + 1})")
        for role, start in _START_MARKERS.items()
    }
    turn_exprs[_BEFORE_ROLE] = build_turn(
        unescape_text(custom_role), f"substring_index(piece, '{_AFTER_ROLE}', -1)"
    )
    cases = " ".join(
        f"WHEN startswith(piece, '{start}') THEN {expr}"
        for start, expr in turn_exprs.items()
    )
    segments = f"split(substring({formatted}, {len(BOS_TOKEN) + 1}), {quoted('|'.join(map(re.escape, _END_MARKERS)))})"
    complete_turns = f"slice({segments}, 1, size({segments}) - 1)"
    return f"transform({complete_turns}, piece -> CASE {cases} ELSE {build_turn(quoted(ASSISTANT), 'piece')} END)"


def extract_loss_text(formatted: str, spans: str) -> str:
    """Return SQL that concatenates the unescaped text of all loss spans, in order.

    UTF-32 is fixed-width, so a span can be sliced without scanning the preceding characters. Each span is
    prefixed with a byte order mark so the decoder cannot mistake its first character for one.
    """
    span_text = "decode(X'0000FEFF' || substring(wide, int(4 * span.start + 1), 4 * span.length), 'UTF-32')"
    joined = f"array_join(transform({spans}, span -> {unescape_text(span_text)}), '')"
    return f"transform(array(encode({formatted}, 'UTF-32')), wide -> {joined})[0]"
