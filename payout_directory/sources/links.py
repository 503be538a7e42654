"""A common schema for the two tables that link banks and payers to client companies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from payout_directory.operators.joins import union_all
from payout_directory.sources.directory import Directory


@dataclass(frozen=True)
class LinkTable:
    """A link table definition. ``kind`` is also the name of the referenced entity table."""

    kind: str
    table: str
    entity_column: str
    company_column: str

    def to_common(self, links_df: DataFrame) -> DataFrame:
        """Convert this table's rows to the common schema ``(kind, company_id, entity_id, id, created_at)``."""
        return links_df.selectExpr(
            f"'{self.kind}' AS kind",
            f"{self.company_column} AS company_id",
            f"{self.entity_column} AS entity_id",
            "id",
            "created_at",
        )

    def from_common(self, links_df: DataFrame) -> DataFrame:
        """Convert links from the common schema to this table's schema."""
        return links_df.selectExpr(
            "id",
            "created_at",
            f"entity_id AS {self.entity_column}",
            f"company_id AS {self.company_column}",
        )


BANK_LINKS = LinkTable("bank", "mto_bank", "bank_id", "company_id")
PAYER_LINKS = LinkTable("payer", "mto_payer", "payer_id", "mto_id")
LINK_TABLES = (BANK_LINKS, PAYER_LINKS)


def get_link_table(kind: str) -> LinkTable:
    """Return the link table for ``"bank"`` or ``"payer"``. Raises ``ValueError`` for any other kind."""
    for link_table in LINK_TABLES:
        if link_table.kind == kind:
            return link_table
    raise ValueError(f"cannot enable {kind!r}; choose bank or payer")


def read_links(directory: Directory) -> DataFrame:
    """Return the union of bank and payer links in the common schema."""
    return union_all(
        link_table.to_common(directory.read(link_table.table))
        for link_table in LINK_TABLES
    )
