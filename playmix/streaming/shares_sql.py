"""DuckDB reference query for the expected final output of the coverage corrections stream."""

from playmix.plans.corrections_sql import LATEST_VERSIONS
from playmix.plans.metrics_sql import SHELL_LABEL, shares
from playmix.plans.plays_sql import standard_code

CURRENT_PLAYS = f"""
SELECT seas, week, {standard_code("off")} AS off, {standard_code("def")} AS def, shell
FROM ({LATEST_VERSIONS}) LEFT JOIN games USING (gid) WHERE off IS NOT NULL AND def IS NOT NULL
"""

CORRECTED_SHARES = shares(
    CURRENT_PLAYS,
    "Shell Coverages",
    "shell <> ''",
    SHELL_LABEL,
    team="def",
    total_by="off",
)
