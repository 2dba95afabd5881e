"""ML models that supplement the rule-based logic for categories, producers, outcomes, stamps and trends."""
