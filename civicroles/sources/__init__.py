"""Data sources and sinks: schemas, tables, rule vocabularies and feed formats."""
