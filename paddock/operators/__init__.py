"""DataFrame operators: cleaning, histories, contests, factors, models."""
