"""Declarative metrics: a filter that selects plays, and ordered rules that assign each play a category."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from playmix.functions.sql_text import sql_literal

OFFENSE = "off"
DEFENSE = "def"
OTHER_SIDE = {OFFENSE: DEFENSE, DEFENSE: OFFENSE}


def build_code_rules(column: str, labels: Mapping[str | int, str]) -> dict[str, str]:
    """Build rules that map a column's exact codes to labels. Several codes may share a label."""
    codes_by_label: dict[str, list[str]] = {}
    for code, label in labels.items():
        codes_by_label.setdefault(label, []).append(sql_literal(code))
    return {
        label: f"`{column}` IN ({', '.join(literals)})"
        for label, literals in codes_by_label.items()
    }


@dataclass(frozen=True)
class Metric:
    """A classification of a team's plays into categories.

    Attributes:
        name: The display name, stored as ``metric_type``.
        keep: SQL predicate that selects the plays to count.
        rules: SQL predicate for each label. The first match wins.
        default: Label for plays that match no rule. If unset, they form a null category, which still counts
            towards the total.
        side: The side reported as ``team``; the other is ``opp``.
        of_opponent: Whether the denominator is the opponent's plays that week rather than the team's.
        ordered: Whether the rules are ascending ranges whose order charts must preserve.
        charted: Whether the predicates apply to hand-charted plays rather than play-by-play data.
    """

    name: str
    keep: str
    rules: Mapping[str, str]
    default: str | None = None
    side: str = OFFENSE
    of_opponent: bool = False
    ordered: bool = False
    charted: bool = False

    def __post_init__(self) -> None:
        if not self.rules or self.default in self.rules:
            raise ValueError(
                f"{self.name} needs at least one rule, and a default that is no rule's label."
            )
        if self.side not in OTHER_SIDE:
            raise ValueError(
                f"The side of {self.name} must be {OFFENSE!r} or {DEFENSE!r}."
            )

    @property
    def labels(self) -> list[str | None]:
        """All category labels, with the default last. A category's slot is its index in this list."""
        return [*self.rules, self.default]

    @property
    def total_side(self) -> str:
        """The side whose weekly play count is the denominator of the rates."""
        return OTHER_SIDE[self.side] if self.of_opponent else self.side

    def slot_sql(self) -> str:
        """Return SQL for a play's category slot, which is null if the play fails the ``keep`` filter."""
        return f"IF({self.keep}, {self._first_match(range(len(self.labels)))}, NULL)"

    def category(self) -> Column:
        """Return a play's category label, ignoring the ``keep`` filter."""
        return expr(self._first_match(self.labels))

    def from_other_side(self) -> "Metric":
        """Return a copy of this metric reported for the opposing side."""
        return replace(self, side=OTHER_SIDE[self.side])

    def require_play_by_play(self) -> None:
        """Raise ``ValueError`` if this is a charted metric, for jobs that read only play-by-play data."""
        if self.charted:
            raise ValueError(
                f"This job reads only the play-by-play, but {self.name} is a charted metric."
            )

    def _first_match(self, results: Sequence[str | int | None]) -> str:
        cases = " ".join(
            f"WHEN {rule} THEN {sql_literal(r)}"
            for rule, r in zip(self.rules.values(), results)
        )
        return f"CASE {cases} ELSE {sql_literal(results[-1])} END"


def label_plays(plays: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return one row per play and metric that counts it, with ``metric_type`` and ``category`` added."""
    label_structs = [
        struct(
            lit(m.name).alias("metric_type"),
            m.category().alias("category"),
            expr(m.keep).alias("_counts"),
        )
        for m in metrics
    ]
    return (
        filter_counted_plays(plays, metrics)
        .select("*", inline(array(*label_structs)))
        .filter("_counts")
        .drop("_counts")
    )


def filter_counted_plays(plays: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Filter to plays counted by at least one metric, using a predicate that can be pushed down to the scan."""
    return plays.filter(
        " OR ".join(
            f"({predicate})"
            for predicate in dict.fromkeys(metric.keep for metric in metrics)
        )
    )
