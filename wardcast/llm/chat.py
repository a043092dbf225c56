"""Format conversations as training text, using a finite-state machine defined by a chat template. Pure Spark SQL.

The state machine has one state per role. Each turn transitions to its role's state and emits three segments: an opening
marker, the text and a closing marker, each with a loss flag. A transition is valid if the previous state allows it.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.llm.frames import normalized_text
from wardcast.operators.joins import look_up
from wardcast.session import materialize

TURNS_PER_BLOCK = 4096
_BLOCK_KEYS = ("conv_id", "block", "is_split")


@dataclass(frozen=True)
class RoleState:
    """A role's markers, loss flags and allowed next roles, and whether a conversation may end on it."""

    opening: str
    closing: str
    next_roles: tuple[str, ...] = ()
    is_final: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Maps roles to states. Turns with an unknown role use the `stranger` fallback state and include the role name.

    The control strings are the markers with whitespace stripped. Escaping inserts a backslash after the first character
    of each control string in a text and doubles existing backslashes. This prevents turn injection and is reversible.
    """

    states: Mapping[str, RoleState]
    first_roles: tuple[str, ...]
    begin: str = "<s>"
    stranger: RoleState = RoleState("[ROLE] ", " [/SAYS]")
    after_role: str = " [SAYS] "

    def __post_init__(self):
        openings = [
            state.opening.strip() for state in (*self.states.values(), self.stranger)
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("Every role needs an opening marker of its own")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError("A marker needs two characters or more, and no backslash")
        for left, right in product(self.controls, repeat=2):
            if (
                left != right
                and left in right
                or any(
                    right.startswith(left[offset:]) for offset in range(1, len(left))
                )
            ):
                raise ValueError(f"The markers {left} and {right} can overlap")

    @property
    def controls(self) -> list[str]:
        markers = chain(
            *(
                (state.opening, state.closing)
                for state in (*self.states.values(), self.stranger)
            )
        )
        return sorted(
            {marker.strip() for marker in (*markers, self.begin, self.after_role)}
        )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(_quote_regex, self.controls))
        return F.regexp_replace(text, rf"\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCTION_TEMPLATE = ChatTemplate(
    states={
        "system": RoleState("<<SYS>>\n", "\n<</SYS>>\n", next_roles=("user",)),
        "user": RoleState("[INST] ", " [/INST]", next_roles=("assistant",)),
        "assistant": RoleState(
            "[ANSWER] ", "</s>", next_roles=("user",), is_final=True, loss_on_text=True
        ),
    },
    first_roles=("system", "user"),
)


def build_chat_segments(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Convert turns (`conv_id`, `turn`, `role`, `text`) to `conv_id`, `position`, `role`, `is_allowed` and `segments`.

    Segments are structs of `text` and `loss`. Turns are ordered by turn (nulls last), role and text, and `position` is
    the zero-based index in that order. A null text or role is treated as empty, and rows with a null conv_id form one
    conversation. Invalid turns, such as duplicate rows or unknown roles, are flagged but still emitted. Text is never
    truncated, extra columns are ignored, and empty input produces empty output.

    Long conversations are partitioned into blocks by turn number, and each block is given its initial state.
    """
    blocked_df, _ = _assign_blocks(turns_df, turns_per_block)
    return _run_state_machine(blocked_df, template).drop("block", "is_split")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Build one training example per conversation, with `conv_id`, `text`, `segments` and validation columns.

    `first_bad_position` is the position of the first invalid turn, `is_valid` is true if there is none, and
    `is_complete` is true if the last state is final. Edge cases are handled as in build_chat_segments. Like a document,
    each conversation must fit in a single row; build_chat_segments has no such limit.

    Conversations of up to `turns_per_block` turns are shuffled once. The blocks of longer ones are sorted, validated
    and escaped in separate tasks, and only the resulting segments are merged.
    """
    blocked_df, has_split_conversations = _assign_blocks(turns_df, turns_per_block)
    agg_exprs = named_exprs(
        segments="flatten(sort_array(collect_list(struct(position, segments))).segments)",
        first_bad_position="min(first_bad_position)",
        role="max_by(role, position)",
        position="min(position)",
    )
    validated_df = _run_state_machine(blocked_df, template).selectExpr(
        "*", "if(is_allowed, NULL, position) AS first_bad_position"
    )
    examples_df = validated_df.groupBy(*_BLOCK_KEYS).agg(*agg_exprs)
    if has_split_conversations:
        merged_df = examples_df.filter("is_split").groupBy("conv_id").agg(*agg_exprs)
        examples_df = examples_df.filter("NOT is_split").unionByName(
            merged_df, allowMissingColumns=True
        )
    final_roles = [role for role, state in template.states.items() if state.is_final]
    return examples_df.select(
        "conv_id",
        F.array_join("segments.text", "").alias("text"),
        "segments",
        "first_bad_position",
        F.isnull("first_bad_position").alias("is_valid"),
        F.col("role").isin(final_roles).alias("is_complete"),
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array of structs with each turn's `role` and original `text`."""
    states = (*template.states.values(), template.stranger)
    turn_pattern = "|".join(
        f"{_quote_regex(state.opening)}.*?{_quote_regex(state.closing)}"
        for state in states
    )

    def strip_markers(raw_turn: Column, state: RoleState) -> Column:
        return F.substring(
            raw_turn,
            len(state.opening) + 1,
            F.length(raw_turn) - len(state.opening + state.closing),
        )

    def build_turn(role: Column, content: Column) -> Column:
        return F.struct(
            template.unescape(role).alias("role"),
            template.unescape(content).alias("text"),
        )

    def parse_turn(raw_turn: Column) -> Column:
        role_and_content = strip_markers(raw_turn, template.stranger)
        result = build_turn(
            *(
                F.substring_index(role_and_content, template.after_role, side)
                for side in (1, -1)
            )
        )
        for role, state in template.states.items():
            result = F.when(
                raw_turn.startswith(state.opening),
                build_turn(F.lit(role), strip_markers(raw_turn, state)),
            ).otherwise(result)
        return result

    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Return the training target: the segments flagged for loss, concatenated and unescaped."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _assign_blocks(turns_df: DataFrame, turns_per_block: int) -> tuple[DataFrame, bool]:
    """Return the turns with an `is_split` flag for long conversations, and whether any conversation was split.

    Turns of split conversations also get a `block`, its offset (`turns_before`) and its initial state (`entered_in`).
    These columns are null for all other turns.
    """
    df = turns_df.select(
        "conv_id",
        "turn",
        normalized_text("role"),
        normalized_text(),
        F.floor(F.col("turn") / turns_per_block).alias("block"),
    )
    blocks_df = df.groupBy("conv_id", "block").agg(
        *named_exprs(n="count(*)", last_role="max(struct(turn, role)).role")
    )
    conversation_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("block")
    )
    block_states_df = blocks_df.select(
        "conv_id",
        "block",
        (F.sum("n").over(conversation_window) - F.col("n")).alias("turns_before"),
        F.lag("last_role").over(conversation_window).alias("entered_in"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    split_blocks_df = materialize(
        block_states_df.filter(F.col("n_turns") > turns_per_block).drop("n_turns")
    )
    df = look_up(df, split_blocks_df, ["conv_id", "block"], "turn", how="left")
    is_split = F.isnotnull("turns_before")
    return (
        df.withColumns(
            {"is_split": is_split, "block": F.when(is_split, F.col("block"))}
        ),
        not split_blocks_df.isEmpty(),
    )


def _run_state_machine(df: DataFrame, template: ChatTemplate) -> DataFrame:
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    df = df.withColumns(
        {
            "position": F.zeroifnull("turns_before")
            + F.row_number().over(block_window)
            - 1,
            "state": F.coalesce(F.lag("role").over(block_window), "entered_in"),
        }
    )
    return df.select(
        *_BLOCK_KEYS,
        "position",
        "role",
        _is_valid_transition(template).alias("is_allowed"),
        _transition_segments(template).alias("segments"),
    )


def _is_valid_transition(template: ChatTemplate) -> Column:
    """Check whether `role` may follow `state`, which is null for the first turn."""
    role = F.col("role")
    previous_state = F.col("state")
    is_allowed = F.when(previous_state.isNull(), role.isin(list(template.first_roles)))
    for name, state in template.states.items():
        is_allowed = is_allowed.when(
            previous_state == name, role.isin(list(state.next_roles))
        )
    return is_allowed.otherwise(False)


def _transition_segments(template: ChatTemplate) -> Column:
    """Build the segments emitted by the transition from `state` to the state for `role`."""
    role = F.col("role")
    begin_marker = F.when(F.isnull("state"), template.begin).otherwise("")

    def build_segments(state: RoleState, *after_opening: Column) -> Column:
        parts = (
            (F.concat(begin_marker, F.lit(state.opening), *after_opening), False),
            (template.escape(F.col("text")), state.loss_on_text),
            (F.lit(state.closing), state.loss_on_closing),
        )
        return F.array(
            *(
                F.struct(text.alias("text"), F.lit(loss).alias("loss"))
                for text, loss in parts
            )
        )

    segments = build_segments(
        template.stranger, template.escape(role), F.lit(template.after_role)
    )
    for name, state in template.states.items():
        segments = F.when(role == name, build_segments(state)).otherwise(segments)
    return segments


def _quote_regex(marker: str) -> str:
    return rf"\Q{marker}\E"
