"""DataFrame -> DataFrame steps: cleaning, features, assignment, aggregation, seeding, convergence, k-means, upserts."""
