"""Query plan helpers for truncating lineage, controlling broadcasts and avoiding recomputation."""
