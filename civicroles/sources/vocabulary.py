"""Keyword lists and rules, collected from small lookup tables for use in Column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

MAX_VOCABULARY_ROWS = 20_000
BLOCKLIST = "blocklist"

# Labels in priority order; the first with a matching term is used.
ORG_TYPE_ORDER = ("federal", "local", "state", "nonprofit")
SECTOR_ORDER = (
    "politics",
    "technology",
    "social_services",
    "public_health",
    "education",
    "environment",
    "legal",
    "finance",
    "communications",
    "policy",
)


def collect_vocabulary(df: DataFrame) -> list[Row]:
    """Collect a lookup table, sorted by its first column. Raise if it exceeds ``MAX_VOCABULARY_ROWS``."""
    rows = df.limit(MAX_VOCABULARY_ROWS + 1).collect()
    if len(rows) > MAX_VOCABULARY_ROWS:
        raise ValueError(
            f"a vocabulary may hold {MAX_VOCABULARY_ROWS} rows; {df.columns} has more"
        )
    return sorted(rows, key=lambda row: row[0])


@dataclass(frozen=True)
class Keywords:
    """The keyword lists used during ingestion, as rows of ``list_name``, ``label`` and ``term``."""

    rows: Sequence[Row]

    @property
    def public(self) -> list[str]:
        """Terms that indicate a public-sector job."""
        return self.terms("public")

    @property
    def sectors(self) -> dict[str, list[str]]:
        """Title terms by sector, in priority order."""
        return self._by_label("sector", SECTOR_ORDER)

    def org_types(self, list_name: str = "org_type") -> dict[str, list[str]]:
        """Return terms by organization type, in priority order."""
        return self._by_label(list_name, ORG_TYPE_ORDER)

    def terms(self, list_name: str) -> list[str]:
        """Return all terms in a list, regardless of label."""
        return [row.term for row in self.rows if row.list_name == list_name]

    def _by_label(self, list_name: str, labels: Sequence[str]) -> dict[str, list[str]]:
        return {
            label: [
                row.term
                for row in self.rows
                if (row.list_name, row.label) == (list_name, label)
            ]
            for label in labels
        }
