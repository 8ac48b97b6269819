"""Table definitions for a corpus."""

from __future__ import annotations

from starwright.sources.table import Table

DOCUMENTS = Table(
    "corpus/documents",
    doc_id="bigint",
    text="string",
    lang="string",
    source="string",
    n_chars="bigint",
)
LABELS = Table("corpus/labels", doc_id="bigint", quality="int", toxic="int")
PAGES = Table("corpus/pages", page_id="bigint", url="string", html="string")
EMBEDDINGS = Table("corpus/embeddings", vec_id="bigint", embedding="array<double>")
