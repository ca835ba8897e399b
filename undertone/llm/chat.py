r"""Chat formatting with round-trip validation, using only built-in SQL functions.

The grammar, in terms of a template's markers::

    conversation = turn*
    turn         = opening role separator text closing "\n"

Markers are recognized at any position. Within roles and texts, ``\\`` is a backslash and ``\&``
is an empty escape that breaks up text resembling a marker. Any other backslash is literal.

Each turn is rendered, parsed and compared with its source. If they differ, progressively stronger
escaping is applied until they match. This leaves ordinary training text unchanged and prevents
content from injecting a turn.
"""

import codecs
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.llm.batches import sanitize_text

MARKER_ESCAPE = r"\&"
TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn. The default format is ``### user: Hello</turn>``."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        if any(
            len(marker) < 2 or set(marker) & set(MARKER_ESCAPE)
            for marker in astuple(self)
        ):
            raise ValueError(
                f"A marker needs two or more characters, and none of {MARKER_ESCAPE}."
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn without escaping its role or text."""
        opening, separator, closing = map(F.lit, astuple(self))
        return F.concat(opening, role, separator, text, closing, F.lit("\n"))

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

        def parse_turn(body: Column) -> Column:
            fields = F.split(body, re.escape(self.separator), 2)
            role, text = (unescape(F.get(fields, position)) for position in (0, 1))
            return F.struct(role.alias("role"), text.alias("text"))

        chunks = F.filter(
            F.split(formatted, re.escape(self.opening)), lambda _, index: index > 0
        )
        bodies = F.transform(
            chunks, lambda chunk: F.substring_index(chunk, self.closing, 1)
        )
        return F.transform(bodies, parse_turn)

    def safe_content(self, role: Column, text: Column) -> Column:
        """Return ``role`` and ``text`` with the least escaping needed to round-trip."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))
        escaped = _escape(role, astuple(self)), _escape(
            text, (self.opening, self.closing)
        )
        # Either end of the content can also combine with adjacent template text to form a marker.
        padded = [
            F.concat(F.lit(MARKER_ESCAPE), field, F.lit(MARKER_ESCAPE))
            for field in escaped
        ]
        candidates = [
            F.when(
                self.parse(self.render(*content)) == expected,
                F.struct(content[0].alias("role"), content[1].alias("text")),
            )
            for content in ((role, text), escaped, padded)
        ]
        return F.coalesce(
            *candidates, F.raise_error(f"The markers of {self} are ambiguous.")
        )


def unescape(content: Column) -> Column:
    """Restore an escaped role or text to its original value."""
    return F.regexp_replace(content, r"\\(?:(\\)|&)", "$1")


def _escape(content: Column, markers: Sequence[str]) -> Column:
    backslash_escaped = F.replace(content, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(
        backslash_escaped, f"(?s)(?={'|'.join(map(re.escape, markers))}).", r"$0\\&"
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations for training, with a loss mask over the text of ``trained_role``.

    Null roles and texts become empty strings. Rows are ordered by ``turn`` (nulls first), then by
    rendered role and text, and duplicates are kept. Rows with a null ``conv_id`` form one
    conversation. Text is never truncated, empty input yields no rows, and other columns are ignored.

    Args:
        turns: Rows with ``conv_id``, an integer ``turn``, ``role`` and ``text``.
        template: The markers that delimit each turn.
        trained_role: The role whose text is included in the loss.
        turns_per_part: How many turn numbers each output row covers, so that no task has to hold
            an unbounded conversation. Concatenating the parts in order gives the full conversation.
            If None, each conversation is a single part 0, and :func:`audit_chats` avoids a shuffle.

    Returns:
        ``conv_id``; ``part``, which is ``floor(turn / turns_per_part)``; the ``formatted`` text;
        and its ``loss_spans``, each a zero-based ``start`` and a ``length``, in code points.
    """
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    entry = F.struct(
        "turn",
        template.safe_content(F.col("role"), F.col("text")).alias("content"),
        (F.col("role") == trained_role).alias("trained"),
    )
    entries = sanitized.select("conv_id", entry.alias("entry"))
    sorted_entries = F.sort_array(F.collect_list("entry")).alias("entries")
    if turns_per_part is None:
        parts = entries.groupBy("conv_id").agg(sorted_entries, F.expr("0L AS part"))
    else:
        part = F.floor(F.col("entry.turn") / turns_per_part).alias("part")
        parts = entries.groupBy("conv_id", part).agg(sorted_entries)
    rendered = F.transform(
        "entries", lambda e: template.render(e.content.role, e.content.text)
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join(rendered, "").alias("formatted"),
        _loss_spans("entries", template).alias("loss_spans"),
    )


def extract_masked_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask.

    The text is encoded once as fixed-width UTF-32, so spans can be sliced without a linear scan.
    """

    def extract_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substr(encoded, 4 * span.start + 1, 4 * span.length)
            return unescape(
                F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    return F.transform(F.array(F.encode(formatted, "UTF-32")), extract_spans)[0]


def _loss_spans(entries_col: str, template: ChatTemplate) -> Column:
    def build_span(entry: Column, turn_end: Column) -> Column:
        length = F.length(entry.content.text)
        start = turn_end - len(template.closing) - 1 - length
        return F.when(
            entry.trained, F.struct(start.alias("start"), length.alias("length"))
        )

    template_length = len("".join(astuple(template))) + 1
    turn_lengths = F.transform(
        entries_col,
        lambda entry: template_length
        + F.length(entry.content.role)
        + F.length(entry.content.text),
    )
    return F.array_compact(
        F.zip_with(
            entries_col, _prefix_sums(turn_lengths, F.size(entries_col)), build_span
        )
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by stride doubling, as appending would copy the array per element."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    steps = F.sequence(F.lit(0), F.log2(count).cast("int"))
    return F.aggregate(steps, values, add_shifted)


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse the output of :func:`format_chats` and compute counts and checksums per conversation.

    Digests cannot be combined from parts, so each conversation is aggregated into a single row.

    Returns:
        ``conv_id``; ``n_turns``; ``turns_sha256`` of the newline-terminated roles and texts;
        ``loss_chars`` and ``loss_sha256`` of the masked text; and ``formatted_chars``.
    """
    loss_text = extract_masked_text("formatted", "loss_spans").alias("loss")
    parts = F.sort_array(
        F.collect_list(F.struct("part", "formatted", loss_text))
    ).alias("parts")
    conversations = chats.groupBy("conv_id").agg(parts)
    conversations = conversations.selectExpr(
        "conv_id",
        "array_join(parts.formatted, '') AS formatted",
        "array_join(parts.loss, '') loss",
    )
    return conversations.withColumn("turns", template.parse("formatted")).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256)"
        " AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
