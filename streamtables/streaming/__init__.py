"""Running streaming queries: bounded runs, batch handlers, offset ledgers."""
