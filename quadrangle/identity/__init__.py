"""Entity resolution: campus history, shared and changed opeids, and records with missing ids."""
