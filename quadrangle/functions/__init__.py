"""Column expressions: cell parsing, file years, code labels, mergeable means and geometry."""
