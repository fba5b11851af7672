"""A/A and A/B tests on the feed's CTR."""
