"""Generation, routing, grouping and tuning of spike and price move alerts."""
