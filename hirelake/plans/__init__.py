"""Plans: named questions and jobs over a data folder, built from operators."""
