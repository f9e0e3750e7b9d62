"""Generic DataFrame operators: checks, dictionary recoding, aggregates and matrices."""
