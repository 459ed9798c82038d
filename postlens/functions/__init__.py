"""Column expressions shared by the operators: text folding, tokens, skip
pairs, event times, strict JSON decoding and plan-shaping helpers."""
