"""DataFrame operators: normalization, validation, history, staging, matching and reports."""
