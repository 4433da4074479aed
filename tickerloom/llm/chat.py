"""Reconstruct conversations from their event logs and render them for training.

An event log has the columns ``conv_id``, ``turn`` (the position in the conversation that the event
applies to), ``seq`` (its order in the conversation's log, of any sortable type), ``kind``, ``role``
and ``text``. The event kinds are:

``message``
    starts a message at that turn, with a role and initial text;
``delta``
    appends streamed text to the turn's latest message;
``edit``
    replaces that message's text: late-arriving deltas belong to the old text and are ignored;
``regenerate``
    resets the text, and subsequent deltas append to the new attempt.

An edit or a regeneration forks the conversation: later turns written before the fork respond to
superseded text and are dropped.

The log is shuffled once, by conversation and ``part``. A part is a range of turns bounded by turn count
and byte size, regardless of turn numbering, so that no conversation is too large for a task. Only the
longest conversations have more than one part.
"""

import re
from dataclasses import dataclass
from urllib.parse import unquote_plus

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.texts import let_expr
from tickerloom.operators.ordering import with_running_aggregates
from tickerloom.session import broadcast_if_small, materialize, stage

PART_TURNS, PART_BYTES = 1024, 32 << 20

_MAX_TURN = (1 << 63) - 1
_IS_FORK = "kind IN ('edit', 'regenerate')"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PRECEDING_MESSAGES_WINDOW = (
    f"OVER (PARTITION BY conv_id, part ORDER BY turn, opened {_PRECEDING_ROWS_FRAME})"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    Markers have the form ``<|name|>``. In message text, every ``<`` followed by zero or more backslashes and a
    ``|`` gets an extra backslash, which reversibly escapes any marker. Roles are URL-encoded.
    The loss covers the text of ``trained_role`` messages, and their end markers if ``train_on_end`` is set.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    train_on_end: bool = False

    def __post_init__(self):
        if not re.fullmatch(
            r"(<\|\w+\|> ){2}\w+", f"{self.start} {self.end} {self.trained_role}"
        ):
            raise ValueError(
                "Markers must look like <|name|>, and the trained role must be one word."
            )

    @staticmethod
    def escaped(text: str) -> str:
        return rf"regexp_replace({text}, r'<(?=\\*\|)', '<\\\\')"

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"<\\(?=\\*\|)", "<", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into (role, text) pairs."""
        turns = re.findall(
            f"{re.escape(self.start)}(.*?)\n(.*?){re.escape(self.end)}\n",
            formatted,
            re.DOTALL,
        )
        return [(unquote_plus(role), self.unescape(text)) for role, text in turns]


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row."""
    return turns.selectExpr(
        "conv_id",
        "turn",
        "CAST(NULL AS bigint) AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def _assign_turn_parts(events: DataFrame, part_turns: int) -> DataFrame | None:
    """Return each turn's ``part`` and latest fork for conversations that may need splitting, or None if none do.

    A turn counts for its size in bytes, with a minimum of ``PART_BYTES // part_turns`` to cap the turns per part.
    """
    min_turn_bytes = max(PART_BYTES // part_turns, 1)
    size_bounds = aggregate_by(
        events, ["conversation"], at_most=f"sum(octet_length(text) + {min_turn_bytes}L)"
    )
    oversized = stage(size_bounds.filter(f"at_most > {min_turn_bytes * part_turns}"))
    if not oversized.count:
        return None
    turns = aggregate_by(
        events.join(oversized.lookup("conversation"), "conversation", "left_semi"),
        ["conversation", "turn"],
        fills=f"greatest(sum(octet_length(text)), {min_turn_bytes})",
        seq=f"max(seq) FILTER (WHERE {_IS_FORK})",
    )
    cumulative_sizes = with_running_aggregates(
        materialize(turns), ["conversation"], ["turn"], filled=("sum", "fills")
    )
    part_expr = f"(filled - fills) DIV {min_turn_bytes * part_turns} AS part"
    return materialize(
        cumulative_sizes.selectExpr("conversation", "turn", "seq", part_expr)
    )


def _partition_events(events: DataFrame, part_turns: int | None) -> DataFrame:
    """Repartition events so that each part's events are colocated.

    Each part of a multi-part conversation gets a sentinel event with a null turn, which sets
    ``is_split`` and carries forward the latest fork from the preceding parts.
    """
    events = events.selectExpr(
        "conv_id",
        f"coalesce(turn, {_MAX_TURN}) AS turn",
        "seq",
        "coalesce(kind, 'message') AS kind",
        "role",
        "coalesce(text, '') AS text",
    ).filter(f"kind IN ('message', 'delta') OR {_IS_FORK}")
    keyed = derive_columns(events, conversation="struct(conv_id)")
    turn_parts = part_turns and _assign_turn_parts(keyed, part_turns)
    if not turn_parts:
        return derive_columns(events, part="0L", is_split="boolean(NULL)").repartition(
            "conv_id"
        )
    with_parts = keyed.join(
        broadcast_if_small(turn_parts.drop("seq")), ["conversation", "turn"], "left"
    )
    events = with_parts.selectExpr(*events.columns, "coalesce(part, 0) AS part")
    forks = aggregate_by(
        turn_parts.select("conversation.conv_id", "part", "seq"),
        ["conv_id", "part"],
        seq="max(seq)",
    )
    sentinels = derive_columns(
        forks,
        seq=f"max(seq) OVER (PARTITION BY conv_id ORDER BY part {_PRECEDING_ROWS_FRAME})",
        kind="'edit'",
        is_split="count(*) OVER (PARTITION BY conv_id) > 1",
    )
    return events.unionByName(
        sentinels.filter("is_split"), allowMissingColumns=True
    ).repartition("conv_id", "part")


def resolve_final_messages(
    events: DataFrame, part_turns: int | None = PART_TURNS
) -> DataFrame:
    """Replay an event log and return the final messages, whose order is given by ``turn`` and ``opened``.

    Events are deduplicated by turn and non-null ``seq``, and unknown kinds are ignored. A null kind
    defaults to ``message``, null roles and texts become empty, a null turn sorts last, a null ``seq``
    sorts first, and a null ``conv_id`` is a valid key. Remaining messages that tie on turn and ``seq`` are
    all kept, ordered by role and text. If a message's opening event is missing, its other events are kept.
    """
    turn_window = "OVER (PARTITION BY conv_id, part, turn ORDER BY seq, kind, role NULLS LAST, text"
    flagged = derive_columns(
        _partition_events(events, part_turns),
        repeated=f"coalesce(seq = lag(seq) {turn_window}), false)",
    )
    message_index = (
        f"count_if(kind = 'message') {turn_window} ROWS UNBOUNDED PRECEDING)"
    )
    messages = aggregate_by(
        derive_columns(flagged.filter("NOT repeated"), opened=message_index),
        ["conv_id", "part", "turn", "opened"],
        history="sort_array(collect_list(struct(seq, kind, role, text)))",
        written_at="coalesce(max(seq) FILTER (WHERE kind != 'delta'), min(seq))",
        forked_at=f"max(seq) FILTER (WHERE {_IS_FORK})",
        is_split="any(is_split)",
    )
    messages = derive_columns(
        messages,
        abandoned=f"coalesce(written_at < max(forked_at) {_PRECEDING_MESSAGES_WINDOW}, false)",
        is_split=f"coalesce(any(is_split) {_PRECEDING_MESSAGES_WINDOW}, false)",
    )

    restart_index = (
        "array_max(transform(history, (event, i) -> if(event.kind = 'delta', 0, i)))"
    )
    n_fragments = "if(history[restart].kind = 'edit', 1, size(history))"
    final_fragments = let_expr(
        "restart", restart_index, f"slice(history.text, restart + 1, {n_fragments})"
    )
    return messages.filter("turn IS NOT NULL AND NOT abandoned").selectExpr(
        "conv_id",
        "part",
        "is_split",
        "turn",
        "opened",
        "coalesce(get(array_compact(history.role), 0), '') AS role",
        f"array_join({final_fragments}, '') AS text",
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = PART_TURNS,
) -> DataFrame:
    """Return one row per conversation and ``part``, with ``n_turns``, the ``formatted`` text and ``loss_spans``.

    Spans are end-exclusive code point offsets from the start of the part. Concatenating the parts in order
    gives the full conversation. It is split (``is_split``) only above ``part_turns`` turns or about ``PART_BYTES``,
    and never with ``part_turns=None``. Individual messages are never split. See ``resolve_final_messages`` for
    duplicate and malformed events. Empty input gives empty output, and extra columns are ignored.
    """
    messages = derive_columns(
        resolve_final_messages(events, part_turns),
        head=rf"concat('{template.start}', url_encode(role), '\n')",
        body=template.escaped("text"),
    )
    rendered = derive_columns(
        messages, rendered=rf"concat(head, body, '{template.end}\n')"
    )
    with_offsets = derive_columns(
        rendered,
        start=f"coalesce(sum(length(rendered)) {_PRECEDING_MESSAGES_WINDOW}, 0) + length(head)",
    )
    span_expr = f"struct(start, start + length(body) + {len(template.end) * template.train_on_end} AS end)"
    return aggregate_by(
        with_offsets,
        ["conv_id", "part"],
        is_split="any(is_split)",
        n_turns="count(*)",
        formatted="array_join(sort_array(collect_list(struct(start, rendered))).rendered, '')",
        loss_spans=f"sort_array(collect_list({span_expr}) FILTER (WHERE role = '{template.trained_role}'))",
    )
