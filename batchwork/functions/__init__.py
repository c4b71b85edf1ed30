"""Column expressions shared by the jobs: tokenizers, line parsers and exact arithmetic."""
