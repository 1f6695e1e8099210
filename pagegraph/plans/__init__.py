"""Jobs built from the operators, and their command-line entry points."""
