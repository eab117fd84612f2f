"""Generic DataFrame operators: merges, checks, watermarks, proximity and components."""
