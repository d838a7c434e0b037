"""Table operators: cleaning, profiling, splitting, encoding, models, evaluation, explanation."""
