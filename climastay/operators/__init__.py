"""Table-level building blocks: each takes and returns DataFrames."""
