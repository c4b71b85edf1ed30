"""Writers: text lines, JSON objects and arrays, CSV, split outputs and keyed tables."""
