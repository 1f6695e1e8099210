"""Preparation of language-model training data as Spark jobs over tables of documents."""
