"""Spell rules: which days belong to a run, which of them are severe, and when a run counts.

A rule is plain data (column names, comparison operators and thresholds), so it
can be built from parameters, printed, compared and turned into Spark columns or
SQL text on demand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    ">=": lambda c, t: c >= t,
    ">": lambda c, t: c > t,
    "<=": lambda c, t: c <= t,
    "<": lambda c, t: c < t,
}


@dataclass(frozen=True)
class Condition:
    """``column op threshold`` on a daily value; a null value never passes."""

    column: str
    op: str
    threshold: float

    def __post_init__(self):
        if self.op not in _OPS:
            raise ValueError(f"comparison must be one of {sorted(_OPS)}, got {self.op!r}")

    def expr(self) -> Column:
        return _OPS[self.op](F.col(self.column), F.lit(float(self.threshold)))

    def sql(self) -> str:
        return f"{self.column} {self.op} {float(self.threshold)!r}"


@dataclass(frozen=True)
class SpellRule:
    """A spell: at least ``min_days`` consecutive member days, ``min_severe`` of them severe.

    ``peak`` ('max' or 'min') of ``peak_column`` over the run's days describes its
    intensity.  ``severe_name`` and ``peak_name`` name the output columns.
    """

    kind: str
    member: Condition
    severe: Condition
    min_days: int = 5
    min_severe: int = 3
    peak: str = "max"
    peak_column: str = "max_temperature"
    severe_name: str = "number_severe_days"
    peak_name: str = "peak_temperature"

    def __post_init__(self):
        if self.peak not in ("max", "min"):
            raise ValueError(f"peak must be 'max' or 'min', got {self.peak!r}")
        if self.min_days < 1 or self.min_severe < 0:
            raise ValueError("min_days must be at least 1 and min_severe at least 0")

    def peak_agg(self) -> Column:
        fn = F.max if self.peak == "max" else F.min
        return fn(self.peak_column)

    def columns(self) -> set[str]:
        return {self.member.column, self.severe.column, self.peak_column}

    def reading_prefilter(self) -> Condition | None:
        """A filter on single readings that keeps every member day's result intact.

        When members are days whose maximum reaches a threshold and nothing else
        in the rule looks at another column, a day is a member exactly when one
        of its readings passes the same test, and the readings that fail cannot
        change the day maximum of a member day.  Dropping them before the daily
        aggregate then shrinks the shuffle to the hot readings alone.  Any other
        rule (a cold rule, where one warm reading cancels an ice day) gets None.
        """
        m = self.member
        if m.column == "max_temperature" and m.op in (">=", ">") and self.columns() == {"max_temperature"}:
            if self.peak == "max":
                return m
        return None

    @staticmethod
    def of(member: tuple[str, str, float], severe: tuple[str, str, float], min_days: int = 5, min_severe: int = 3,
           peak: tuple[str, str] = ("max", "max"), kind: str = "spell") -> "SpellRule":
        """A rule from plain parameters: tests as (``'max'`` or ``'min'``, comparison, threshold), and the peak
        as (``'max'`` or ``'min'`` aggregate, ``'max'`` or ``'min'`` daily value).

        ``SpellRule.of(("max", "<", 0.0), ("min", "<", -10.0), peak=("min", "min"))`` is the cold rule.
        """
        def column(side: str) -> str:
            if side not in ("max", "min"):
                raise ValueError(f"a test reads the daily 'max' or 'min', got {side!r}")
            return f"{side}_temperature"

        return SpellRule(kind, Condition(column(member[0]), member[1], member[2]),
                         Condition(column(severe[0]), severe[1], severe[2]), min_days, min_severe,
                         peak[0], column(peak[1]), "number_severe_days", "peak_temperature")

    def renamed(self, severe_name: str, peak_name: str) -> "SpellRule":
        return SpellRule(self.kind, self.member, self.severe, self.min_days, self.min_severe,
                         self.peak, self.peak_column, severe_name, peak_name)


# The heat-wave definition: 5+ days with a maximum of 25.0 or more, 3+ of them 30.0 or more.
HEAT = SpellRule(
    kind="heat",
    member=Condition("max_temperature", ">=", 25.0),
    severe=Condition("max_temperature", ">=", 30.0),
    min_days=5,
    min_severe=3,
    peak="max",
    peak_column="max_temperature",
    severe_name="number_tropical_days",
    peak_name="max_temperature",
)

# The cold-wave definition: 5+ ice days (maximum below 0.0), 3+ of them with a minimum below -10.0.
COLD = SpellRule(
    kind="cold",
    member=Condition("max_temperature", "<", 0.0),
    severe=Condition("min_temperature", "<", -10.0),
    min_days=5,
    min_severe=3,
    peak="min",
    peak_column="min_temperature",
    severe_name="number_severe_frost_days",
    peak_name="min_temperature",
)
