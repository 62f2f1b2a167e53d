r"""Format conversations as training windows using only built-in Spark functions.

A turn is rendered as `<turn>role<turn_text>text</turn>` followed by a newline. Within a role or text, backslashes are
doubled and `<turn` and `</turn` are escaped as `<\turn` and `<\/turn`. Escaped values therefore never contain a
delimiter, and removing the backslash before each escaped character restores the original.

Prefix sums of token counts split a conversation into bounded-size chunks, and each chunk into windows that fit the
token budget. A normal-sized conversation is shuffled once and processed in a single task. A large one uses bucketed
prefix sums and is repartitioned by chunk, so that no task holds more than one chunk of it.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.joins import broadcast_if_small, skew_aware_join
from strikesieve.operators.running import BucketTiers, with_running_aggregates

TURN_START = "<turn>"
TEXT_START = "<turn_text>"
TURN_END = "</turn>\n"
# One token for each of the three delimiters, plus one for the role.
TEMPLATE_TOKENS = 4

_WINDOWS_PER_CHUNK = 32
# Estimated size of a turn, excluding its role and text.
_TURN_OVERHEAD_BYTES = 64
_TURN_TIERS: BucketTiers = (
    lambda name: F.shiftright(name, 7),
    lambda name: F.shiftright(name, 20),
)


class ChatWindows(NamedTuple):
    """Windows split by conversation size. Grouping `ordinary` by `conv_id` does not require a shuffle."""

    ordinary: DataFrame
    large: DataFrame


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count: one per four Latin letters of a word, plus one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[\p{IsLatin}]{1,4}|\S"))


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|<(?=/?turn)", r"$0\\")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    *,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Pack `(conv_id, turn, role, text)` rows into windows of whole turns with at most `budget` tokens.

    Each turn appears as a new turn in exactly one window. A window's new turns are prefixed with the conversation's
    first system turn and as many immediately preceding turns as fit in `history` tokens. Turns are never truncated:
    one that doesn't fit alongside the system turn gets a window flagged `over_budget`.

    The output columns are `conv_id`, `position` (the token offset of the window's first new turn, used as the sort
    key), `text`, `n_tokens`, `over_budget`, `n_repeated` (the number of turns repeated from earlier windows) and
    `loss_spans` (the zero-based code point ranges in `text` that cover the content of the new assistant turns).

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null `conv_id` form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Other columns are ignored,
    and empty input produces no windows.
    """
    ordinary_df, large_df = format_windows_by_size(
        turns, budget, history, count_tokens=count_tokens
    )
    return ordinary_df.union(large_df)


def format_windows_by_size(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    *,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    large_bytes: int = 2**20,
) -> ChatWindows:
    """Return the rows of `format_windows`, with conversations larger than `large_bytes` in a separate DataFrame."""
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    keyed_df = _fill_null_turn_fields(turns).withColumn("key", F.xxhash64("conv_id"))
    n_bytes = F.sum(
        F.octet_length("role").cast("long")
        + F.octet_length("text")
        + _TURN_OVERHEAD_BYTES
    )
    sizes_df = keyed_df.groupBy("key").agg(n_bytes.alias("n_bytes"))
    large_keys_df = sizes_df.filter(F.col("n_bytes") > large_bytes).selectExpr(
        "key", "true AS is_large"
    )
    flagged_df = skew_aware_join(
        keyed_df, broadcast_if_small(large_keys_df), ["key"], "left"
    )

    def build_windows(condition: Column, tiers: BucketTiers) -> DataFrame:
        summed_df = _with_prefix_sums(flagged_df.filter(condition), count_tokens, tiers)
        return _render_windows(
            _compute_window_spans(
                _chunk_conversations(summed_df, budget * _WINDOWS_PER_CHUNK, history),
                budget,
                history,
            ),
            budget,
        )

    return ChatWindows(
        build_windows(F.isnull("is_large"), tiers=()),
        build_windows(F.isnotnull("is_large"), _TURN_TIERS),
    )


def parse_new_turns(text: Column, n_repeated: Column) -> Column:
    """Parse a window's new turns from its text into an array of `(role, text)` structs."""
    rendered_turns = F.split(text, TURN_END)
    fields = F.transform(
        F.slice(
            rendered_turns, n_repeated + 1, F.size(rendered_turns) - n_repeated - 1
        ),
        lambda turn: F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), TEXT_START),
    )
    return F.transform(
        fields,
        lambda pair: F.struct(
            unescape_text(pair[0]).alias("role"), unescape_text(pair[1]).alias("text")
        ),
    )


def extract_target_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape_text(
            F.substr(text, span.start + 1, span.end - span.start)
        ),
    )


def _fill_null_turn_fields(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )


def _with_prefix_sums(
    turns: DataFrame, count_tokens: Callable[[Column], Column], tiers: BucketTiers
) -> DataFrame:
    """Return each turn's rendered text (`written`), token offset (`before`) and first preceding `system` turn."""
    counted_df = turns.withColumn(
        "tokens", count_tokens(F.col("text")).cast("long") + TEMPLATE_TOKENS
    )
    tagged_df = counted_df.withColumn(
        "if_system", F.expr("if(role = 'system', struct(turn, text, tokens), NULL)")
    )
    aggregates = {"before": (F.sum, "tokens"), "system": (F.min, "if_system")}
    summed_df = with_running_aggregates(
        tagged_df,
        aggregates,
        order_by=["turn", "role", "text"],
        tiers=tiers,
        group_by=["conv_id"],
    )
    return summed_df.select(
        "conv_id",
        "tokens",
        F.coalesce("before", F.lit(0)).alias("before"),
        _render_turn(F.col("role"), F.col("text")).alias("written"),
        (F.col("role") == "assistant").alias("is_target"),
        _render_turn(F.lit("system"), F.col("system.text")).alias("system"),
        F.coalesce("system.tokens", F.lit(0)).alias("system_tokens"),
    )


def _render_turn(role: Column, text: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        escape_text(role),
        F.lit(TEXT_START),
        escape_text(text),
        F.lit(TURN_END),
    )


def _chunk_conversations(turns: DataFrame, chunk_size: int, history: int) -> DataFrame:
    """Group the `turns` that start within `chunk_size` tokens of each `opening`, preceded by their possible history."""
    exploded_df = turns.selectExpr(
        "*",
        f"explode(sequence(before div {chunk_size}, (before + {history}) div {chunk_size})) AS chapter",
    )
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct("before", "tokens", "system_tokens", "is_target", "written")
        )
    )
    chunks_df = exploded_df.groupBy("conv_id", "chapter").agg(
        sorted_turns.alias("turns"), F.min("system").alias("system")
    )
    return chunks_df.withColumn("opening", F.col("chapter") * chunk_size)


def _compute_window_spans(chunks: DataFrame, budget: int, history: int) -> DataFrame:
    """Return one row per window with its `turns`, including history. New turns are added up to offset `ceiling`."""
    reserved_tokens = (
        f"turn.system_tokens + least({history}, turn.before - turn.system_tokens)"
    )
    starts_expr = f"""aggregate(
        filter(turns, turn -> turn.before >= opening),
        cast(array() AS array<struct<position: long, ceiling: long>>),
        (found, turn) -> if(
            turn.before + turn.tokens <= try_element_at(found, -1).ceiling,
            found,
            array_append(found, struct(turn.before AS position, turn.before + {budget} - ({reserved_tokens}) AS ceiling))))"""
    # `system_tokens` is tracked per turn because history that starts with the system turn must not repeat it.
    windows_expr = f"""transform(openings, (own, number) -> struct(own.position, filter(turns, turn ->
        turn.before < ends[number] AND (turn.before >= own.position OR (
            own.position - turn.before <= {history} AND ends[number] - turn.before + turn.system_tokens <= {budget}
        ))) AS turns))"""
    last_turn = "element_at(turns, -1)"
    ends_expr = f"array_append(slice(openings.position, 2, size(openings)), {last_turn}.before + {last_turn}.tokens)"
    boundaries_df = chunks.withColumn("openings", F.expr(starts_expr)).withColumn(
        "ends", F.expr(ends_expr)
    )
    return boundaries_df.selectExpr("conv_id", "system", f"inline({windows_expr})")


def _render_windows(spans: DataFrame, budget: int) -> DataFrame:
    prefix_length = len(f"{TURN_START}assistant{TEXT_START}")
    loss_spans_expr = f"""aggregate(
        turns,
        struct(length(system) AS at, cast(array() AS array<struct<start: int, end: int>>) AS spans),
        (done, turn) -> struct(
            done.at + length(turn.written) AS at,
            if(turn.is_target AND turn.before >= position,
               array_append(done.spans, struct(
                   done.at + {prefix_length} AS start, done.at + length(turn.written) - {len(TURN_END)} AS end)),
               done.spans) AS spans),
        done -> done.spans)"""
    counted_df = spans.withColumns(
        {
            "system": F.expr("if(turns[0].system_tokens > 0, system, '')"),
            "n_tokens": F.expr(
                "aggregate(turns.tokens, turns[0].system_tokens, (total, tokens) -> total + tokens)"
            ),
        }
    )
    return counted_df.selectExpr(
        "conv_id",
        "position",
        "concat(system, array_join(turns.written, '')) AS text",
        "n_tokens",
        f"n_tokens > {budget} AS over_budget",
        "int(system != '') + size(filter(turns, turn -> turn.before < position)) AS n_repeated",
        f"{loss_spans_expr} AS loss_spans",
    )
