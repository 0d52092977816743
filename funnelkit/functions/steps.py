"""Funnel step numbers of event types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.schemas import UNKNOWN_STEP

# A session's known steps are kept as a bit mask in a bigint, so at most 62 steps.
MAX_STEPS = 62


def check_steps(steps: Sequence[str]) -> tuple[str, ...]:
    steps = tuple(steps)
    if not 1 <= len(steps) <= MAX_STEPS or len(set(steps)) != len(steps):
        raise ValueError(f"a funnel needs 1..{MAX_STEPS} distinct step names")
    return steps


def step_number(event_type: Column, steps: Sequence[str]) -> Column:
    """1..n for the funnel's event types (exact text), null for any other event."""
    expr = None
    for i, name in enumerate(check_steps(steps), 1):
        expr = (F.when if expr is None else expr.when)(event_type == F.lit(name), F.lit(i))
    return expr


def funnel_step(event_type: Column, steps: Sequence[str]) -> Column:
    """1..n for the funnel's event types, 999 for any other event."""
    return F.coalesce(step_number(event_type, steps), F.lit(UNKNOWN_STEP))


def known_step(step: Column, steps: Sequence[str]) -> Column:
    """funnel_step restricted to the funnel: the step when in 1..n, else null."""
    return F.when(step.between(1, len(steps)), step)


def step_bit(step_num: Column) -> Column:
    """Bit of a known step in a session's step mask (null for unknown events)."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), step_num - 1)


def mask_is_complete_prefix(mask: Column) -> Column:
    """True when a step mask holds exactly steps 1..k for some k >= 1.

    Equivalent to min_step = 1 and distinct_steps = max_step; null masks are false.
    """
    return F.coalesce((mask > 0) & ((mask.bitwiseAND(mask + 1)) == 0), F.lit(False))
