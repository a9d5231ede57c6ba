"""Column-expression building blocks: metrics, periods and display formats."""
