"""Column expressions shared by the jobs: trip keys, fares, distances, evaluation barriers."""
