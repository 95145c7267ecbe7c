"""Bounded edit distance as SQL expressions over characters (code points).

Uses the diagonal-band variant of Myers' bit-parallel algorithm (Hyyrö, 2003). The 2k + 1 cells
around the diagonal in one column of the distance matrix are stored as bit vectors, and one step of
word arithmetic advances them all to the next column.
"""

from pyspark.sql import DataFrame

from blockmill.functions.binding import let
from blockmill.operators.frames import compute_once

MAX_EDITS = 30


def common_prefix_length(left: str, right: str) -> str:
    """Return SQL that finds the common prefix length of two strings by binary search."""
    min_length = f"least(length({left}), length({right}))"
    next_length = "(agreed + shiftleft(1, power))"
    search_expr = (
        f"aggregate(sequence(CAST(log2({min_length} + 1) AS INT), 0, -1), 0, (agreed, power) -> "
        f"IF(left({left}, {next_length}) = left({right}, {next_length}), {next_length}, agreed))"
    )
    return f"least({search_expr}, {min_length})"


def bigram_parity(line: str) -> str:
    """Return SQL for a 64-bit parity signature of hashed bigrams. An edit flips at most 4 bits."""
    bigrams = (
        f"regexp_extract_all(substr({line}, {start}), '(?s)..', 0)" for start in (1, 2)
    )
    return (
        f"aggregate(concat({', '.join(bigrams)}), 0L, "
        "(bits, pair) -> bits ^ shiftleft(1L, hash(pair) & 63))"
    )


def banded_distance(left: str, right: str, max_edits: int) -> str:
    """Return SQL for the edit distance of two character arrays, capped at `max_edits` + 1."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The bound must lie between 0 and {MAX_EDITS}")
    width = 2 * max_edits + 1
    band_mask = f"{2**width - 1}L"
    length_diff = f"(size({left}) - size({right}))"
    match_mask = " | ".join(
        f"IF(get({left}, state.done + {bit - max_edits}) = letter, {2**bit}L, 0L)"
        for bit in range(width)
    )
    # Bits of `same` mark cells equal to their diagonal neighbour; `up` and `down` mark cells that
    # are one more or one less than the cell above. The score follows the diagonal of the last cell.
    diagonal_zero = f"((((matches & state.up) + state.up) ^ state.up) | matches | state.down) & {band_mask}"
    horizontal_positive = "(state.down | ~(same | state.up))"
    next_state = f"""named_struct(
        'up', ((same & state.up) | ~(shiftright(same, 1) | {horizontal_positive})) & {band_mask},
        'down', shiftright(same, 1) & {horizontal_positive},
        'score', state.score + 1 - getbit(same, {max_edits} + {length_diff}),
        'done', state.done + 1)"""
    initial_state = f"""named_struct(
        'up', {2**width - 2**max_edits}L, 'down', 0L, 'score', greatest({length_diff}, 0), 'done', 0)"""
    step_expr = let("matches", match_mask, let("same", diagonal_zero, next_state))
    return f"""IF(abs({length_diff}) > {max_edits}, {max_edits + 1}, aggregate(
        {right}, {initial_state}, (state, letter) -> IF(state.score > {max_edits}, state, {step_expr}),
        state -> state.score))"""


def within_edits(
    pairs: DataFrame, left_col: str, right_col: str, max_edits: int
) -> DataFrame:
    """Keep rows whose two strings are at most `max_edits` apart, and drop both string columns.

    The common prefix and suffix are trimmed first, so the band only covers the part that differs.
    """
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    for _ in ("beginning", "end"):
        pairs = compute_once(pairs, _shared=common_prefix_length(left_col, right_col))
        reversed_fields = ", ".join(
            f"reverse(substr({c}, _shared + 1)) AS {c}" for c in (left_col, right_col)
        )
        pairs = pairs.selectExpr(
            *other_cols, f"inline(array(struct({reversed_fields})))"
        )
    char_arrays = {
        f"_{c}": f"regexp_extract_all({c}, '(?s).', 0)" for c in (left_col, right_col)
    }
    matched = compute_once(pairs, **char_arrays).filter(
        f"{banded_distance(*char_arrays, max_edits)} <= {max_edits}"
    )
    return matched.select(*other_cols)
