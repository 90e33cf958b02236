"""Format conversations as round-trip-validated training text using only built-in Spark functions.

    <|im_start|>role
    text<|im_end|>

Each turn is rendered, parsed and compared with its source. Escaping is applied only on a mismatch,
one level at a time, so ordinary text is unchanged. In the grammar, every `<|` starts a control
token, and the escape character ␛ is followed by `|`, by `n` for a newline in a role, or by `_`
for a literal escape character.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.ordered import ordered_groups

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CONTROL_PREFIX = "<|"
_ESCAPE_CHAR = "␛"
_ESCAPE_LEVELS = _AS_IT_IS, _CONTROLS_ESCAPED, _SIGNS_ESCAPED = range(3)


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_chars: int = 250_000,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `formatted` and
    `loss_spans`.

    Each span gives the zero-based `start` and `length`, in code points, of the text of a turn whose
    role is in `loss_roles`. Conversations are split at turn boundaries about every `part_chars`
    characters, with one row per part, so no conversation has to fit in a single task. The job fails
    if a part does not parse back into its turns.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns, and rows with a null `conv_id` form
    one conversation. Other columns are ignored. Empty input returns an empty result.
    """
    source = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    # Carry the escape level and size instead of the rendered turn so each text is shuffled once.
    rendered = F.coalesce(
        *(
            F.when(F.col("level") == level, _render_turn(level))
            for level in _ESCAPE_LEVELS
        )
    )
    sized = source.withColumn("level", _min_escape_level()).withColumns(
        {"conversation": F.to_json(F.struct("conv_id")), "size": F.length(rendered)}
    )
    ordered_turns = ordered_groups(
        sized, ["conversation"], ["unnumbered", "turn", "role", "text"]
    )
    offsets_df = ordered_turns.running_sum("end", F.col("size")).rows
    start = F.col("end") - F.col("size")
    turn = F.struct(start.alias("start"), rendered.alias("rendered"), "role", "text")
    parts = offsets_df.groupBy(
        "conversation", "conv_id", F.floor(start / part_chars).alias("part")
    )
    parts = parts.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = parts.withColumn("joined", F.array_join("turns.rendered", ""))

    def build_loss_span(turn: Column) -> Column:
        header_length = F.instr(turn["rendered"], "\n")
        start = turn["start"] - F.col("turns")[0]["start"] + header_length
        length = F.length(turn["rendered"]) - header_length - len(TURN_END)
        return F.struct(start.cast("int").alias("start"), length.alias("length"))

    expected_turns = F.transform(
        "turns", lambda turn: _turn_struct(turn["role"], turn["text"])
    )
    round_trip_ok = parse_turns(F.col("joined")).eqNullSafe(expected_turns)
    parse_error = F.raise_error(
        F.concat(F.lit("does not parse back: "), "conversation")
    )
    loss_turns = F.filter("turns", lambda turn: turn["role"].isin(*loss_roles))
    return parts.select(
        "conv_id",
        "part",
        F.when(round_trip_ok, F.col("joined"))
        .otherwise(parse_error)
        .alias("formatted"),
        F.transform(loss_turns, build_loss_span).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (`role`, `text`) structs; malformed turns are null."""
    # Java's split produces no empty leading element for a zero-width match at the start.
    pieces = F.split(formatted, rf"(?=\Q{TURN_START}\E)")
    return F.transform(pieces, _parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each span of the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(formatted.substr(span["start"] + 1, span["length"])),
    )


def _min_escape_level() -> Column:
    """Return the lowest escape level at which the row's turn round-trips."""
    source = _turn_struct(F.col("role"), F.col("text"))
    return F.coalesce(
        *(
            F.when(_parse_turn(_render_turn(level)) == source, level)
            for level in _ESCAPE_LEVELS
        )
    )


def _render_turn(level: int) -> Column:
    role, text = F.col("role"), F.col("text")
    if level >= _SIGNS_ESCAPED:
        role, text = (
            _replace(field, _ESCAPE_CHAR, f"{_ESCAPE_CHAR}_") for field in (role, text)
        )
    if level >= _CONTROLS_ESCAPED:
        role, text = (
            _replace(field, _CONTROL_PREFIX, f"<{_ESCAPE_CHAR}|")
            for field in (role, text)
        )
        role = _replace(role, "\n", f"{_ESCAPE_CHAR}n")
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END))


def _parse_turn(piece: Column) -> Column:
    delimiter_chars = len(TURN_START) + len(TURN_END)
    body = piece.substr(F.lit(len(TURN_START) + 1), F.length(piece) - delimiter_chars)
    has_delimiters = piece.startswith(TURN_START) & piece.endswith(TURN_END)
    is_well_formed = (
        has_delimiters & body.contains("\n") & ~body.contains(_CONTROL_PREFIX)
    )
    role = F.substring_index(body, "\n", 1)
    text = F.substr(body, F.instr(body, "\n") + 1)
    return F.when(is_well_formed, _turn_struct(_unescape(role), _unescape(text)))


def _unescape(text: Column) -> Column:
    for code, replacement in (("|", "|"), ("n", "\n"), ("_", _ESCAPE_CHAR)):
        text = _replace(text, _ESCAPE_CHAR + code, replacement)
    return text


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
