"""Table primitives that work on any DataFrame: keyed dedupe, global
numbering and ranking, top-k, lookups, sampling, graph components, checks."""
