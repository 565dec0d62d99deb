"""Render conversations as training text that is guaranteed to parse back into the same turns, using only Spark SQL.

A template defines a grammar: ``conversation = begin turn*`` and ``turn = opening content closing``, where content
contains no control string. Each turn is rendered, parsed and compared with its source. On a mismatch, it is rendered
again at the next escape level:

0. no escaping;
1. replace the first character of each control string with a character reference, such as ``&#60;/s>``;
2. replace every ampersand, and every character that could begin a control string, with a reference.

Nearly all turns therefore stay unescaped, and content cannot inject a turn or pass a control string to the tokenizer.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs, let, literal, literals, lookup, struct

_MAX_ESCAPE_LEVEL = 2


def _char_reference(char: str) -> str:
    return f"&#{ord(char)};"


def _apply_replacements(text: str, replacements: Iterable[tuple[str, str]]) -> str:
    for old, new in replacements:
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def _escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regex, including inside a character class."""
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters of a chat format. ``roles`` maps roles to their dedicated opening and closing delimiters.

    Any other role is rendered by name using the three parts of ``named_turn``: a prefix before the role, a separator
    between role and text, and a suffix after the text. The separator must be a control string or a newline.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    named_turn: tuple[str, str, str]

    def __post_init__(self) -> None:
        prefix, separator, suffix = self.named_turn
        delimiters = [*self.roles.values(), (prefix, suffix)]
        if not all(
            re.match(r"\S", part) for pair in delimiters for part in pair
        ) or not re.match(r"\S|\n", separator):
            raise ValueError(
                "Every opening and closing must start with a control string."
            )
        if sum(
            opening.startswith(other)
            for opening, _ in delimiters
            for other, _ in delimiters
        ) > len(delimiters):
            raise ValueError("No opening may be the start of another.")
        if any(re.search(r"^\d|[&#;]", control) for control in self.control_strings):
            raise ValueError(
                "A control string must not look like part of a character reference."
            )

    @property
    def control_strings(self) -> list[str]:
        parts = [
            self.begin,
            *(part for pair in self.roles.values() for part in pair),
            *self.named_turn,
        ]
        return list(dict.fromkeys(part.strip() for part in parts if part.strip()))

    def parse(self, formatted: str) -> str:
        """Return SQL that parses a conversation into an array of (``role``, ``text``) structs, or null if malformed."""
        turns = self._parse_turns(f"substring({formatted}, {len(self.begin) + 1})")
        return f"IF(startswith({formatted}, {literal(self.begin)}), {turns}, NULL)"

    def unescape(self, content: str) -> str:
        return _apply_replacements(
            content,
            ((_char_reference(char), char) for char in [*self._reserved, "\n", "&"]),
        )

    def render(self, role: str, text: str) -> str:
        """SQL for a turn's ``opening``, ``content`` and ``closing`` at the lowest ``escape_level`` that round-trips."""
        reparsed = self._parse_turns(
            "concat(attempt.opening, attempt.content, attempt.closing)"
        )
        round_trip_check = (
            f"IF({reparsed} = array({struct(role=role, text=text)}), attempt, NULL)"
        )
        attempt = let("attempt", self._render_at(role, text, "level"), round_trip_check)
        typed_null = "CAST(NULL AS STRUCT<opening: STRING, content: STRING, closing: STRING, escape_level: INT>)"
        return f"aggregate(sequence(0, {_MAX_ESCAPE_LEVEL}), {typed_null}, (found, level) -> coalesce(found, {attempt}))"

    @property
    def _reserved(self) -> list[str]:
        return sorted({control[0] for control in self.control_strings})

    def _render_at(self, role: str, text: str, level: str) -> str:
        prefix, separator, suffix = map(literal, self.named_turn)
        openings = {name: literal(opening) for name, (opening, _) in self.roles.items()}
        closings = {name: literal(closing) for name, (_, closing) in self.roles.items()}
        escaped_role = self._escape(role, level, also="\n")
        default_opening = f"concat({prefix}, {escaped_role}, {separator})"
        return struct(
            opening=(
                lookup(role, openings, default_opening) if openings else default_opening
            ),
            content=self._escape(text, level),
            closing=lookup(role, closings, suffix) if closings else suffix,
            escape_level=level,
        )

    def _escape(self, content: str, level: str, also: str = "") -> str:
        controls_escaped = _apply_replacements(
            content,
            (
                (part, _char_reference(part[0]) + part[1:])
                for part in self.control_strings
            ),
        )
        fully_escaped = _apply_replacements(
            content,
            ((char, _char_reference(char)) for char in ["&", *self._reserved, *also]),
        )
        return f"CASE {level} WHEN 0 THEN {content} WHEN 1 THEN {controls_escaped} ELSE {fully_escaped} END"

    def _parse_turns(self, rendered: str) -> str:
        """Return SQL that parses contiguous turns in one pass, using possessive quantifiers to avoid backtracking."""
        no_control = f"(?!{'|'.join(map(_escape_regex, self.control_strings))})"
        reserved = _escape_regex("".join(self._reserved))
        content = f"[^{reserved}]*+(?:{no_control}[{reserved}][^{reserved}]*+)*+"
        prefix, separator, suffix = map(_escape_regex, self.named_turn)
        named_turn_pattern = (
            rf"{prefix}((?:{no_control}[^\n])*+){separator}({content}){suffix}"
        )
        role_patterns = [
            _escape_regex(opening) + content + _escape_regex(closing)
            for opening, closing in self.roles.values()
        ]
        turn_pattern = rf"\G(?:{'|'.join([*role_patterns, named_turn_pattern])})"

        role, text = (
            f"regexp_extract(piece, {literal(named_turn_pattern)}, {group})"
            for group in (1, 2)
        )
        turn = struct(role=self.unescape(role), text=self.unescape(text))
        for name, (opening, closing) in self.roles.items():
            body = f"substring(piece, {len(opening) + 1}, length(piece) - {len(opening + closing)})"
            role_turn = struct(role=literal(name), text=self.unescape(body))
            turn = f"IF(startswith(piece, {literal(opening)}), {role_turn}, {turn})"
        matches = f"regexp_extract_all(rendered, {literal(turn_pattern)}, 0)"
        turns = f"IF(concat_ws('', pieces) = rendered, transform(pieces, piece -> {turn}), NULL)"
        return let("rendered", rendered, let("pieces", matches, turns))


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    named_turn=("[ROLE]", "[TEXT]", "[/ROLE]"),
)
CHATML = ChatTemplate(
    begin="", roles={}, named_turn=("<|im_start|>", "\n", "<|im_end|>\n")
)


def render_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Add the validated rendering to each row without a shuffle; see :meth:`ChatTemplate.render`."""
    normalized = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    return normalized.selectExpr(
        "*", f"inline(array({template.render('role', 'text')}))"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Iterable[str] = ("assistant",),
) -> DataFrame:
    """Build one training example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, the ``formatted`` text, the number of ``escaped_turns``, and the ``loss_mask``: the zero-based
    ``start`` and ``length``, in UTF-8 bytes, of the content of each turn whose role is in ``loss_roles``. Each example
    is a single value, so it must fit in a task's memory; :func:`render_turns` has no such limit.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, and rows with a null id form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    running_window = "OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, content ROWS UNBOUNDED PRECEDING)"
    turn_bytes = "octet_length(opening) + octet_length(content) + octet_length(closing)"
    with_offsets = render_turns(turns, template).selectExpr(
        "*",
        f"{len(template.begin.encode())} + sum({turn_bytes}) {running_window} AS turn_end",
    )
    sorted_turns = "sort_array(collect_list(struct(turn_end, concat(opening, content, closing) AS piece))).piece"
    span = struct(
        start="turn_end - octet_length(content) - octet_length(closing)",
        length="octet_length(content)",
    )
    return with_offsets.groupBy("conv_id").agg(
        *exprs(
            f"concat_ws('', {literal(template.begin)}, {sorted_turns}) AS formatted",
            "count_if(escape_level > 0) AS escaped_turns",
            f"sort_array(collect_list(IF(role IN ({literals(loss_roles)}), {span}, NULL))) AS loss_mask",
        )
    )


def parse_formatted_examples(
    examples: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Add the parsed ``turns`` and the unescaped ``loss_text``, derived only from ``formatted`` and ``loss_mask``."""
    content = "CAST(substring(bytes, int(span.start) + 1, span.length) AS STRING)"
    masked = (
        f"concat_ws('', transform(loss_mask, span -> {template.unescape(content)}))"
    )
    loss_text = let("bytes", "CAST(formatted AS BINARY)", masked)
    return examples.selectExpr(
        "*", f"{template.parse('formatted')} AS turns", f"{loss_text} AS loss_text"
    )
