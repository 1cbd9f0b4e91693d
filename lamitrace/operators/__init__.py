"""DataFrame operators: cleaning, lineage, lot, order and BOM reports, exploration."""
