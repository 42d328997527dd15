"""DataFrame operators: tagging, rating, aggregation and running totals."""
