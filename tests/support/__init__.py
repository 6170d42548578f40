"""Test helpers: synthetic tables, a row-by-row reference model, and result comparison."""
