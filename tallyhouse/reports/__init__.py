"""Dashboard metrics computed from the star schema, either stored or derived from the change logs."""
