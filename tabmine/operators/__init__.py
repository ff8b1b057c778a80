"""DataFrame operators: relational core, baskets, text, statistics, features, models, evaluation."""
