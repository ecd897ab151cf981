"""anais: cleaning, matching and publishing conference-abstract records on Spark."""
