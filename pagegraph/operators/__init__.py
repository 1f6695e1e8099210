"""DataFrame operators of extraction, graph cleaning, ranking and checks."""
