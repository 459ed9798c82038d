"""DataFrame operators: collocations, tagging, tracking, counts, sketches
and record validation.  Each takes and returns DataFrames."""
