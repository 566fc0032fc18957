"""The domain: cleaning, the star schema, queries, measures, dashboard
datasets, checks and the batch jobs that write tables."""
