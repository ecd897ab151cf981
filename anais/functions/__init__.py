"""Column-level helpers: text folding, Metaphone and character diffs."""
