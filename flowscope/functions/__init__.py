"""Column-level building blocks: lenient parsers, geometry and indexing helpers."""
