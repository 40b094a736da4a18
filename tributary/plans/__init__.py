"""Table builders of the three domains and the jobs that run them."""
