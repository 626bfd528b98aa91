"""End-to-end jobs built from the operators: export, import and merge."""
