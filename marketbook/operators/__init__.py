"""Pure DataFrame operators: ledger positions, returns, the stock dimension,
incremental-load logic, change reports, data-quality checks and sketches."""
