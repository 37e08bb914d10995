"""Analytics on cleaned claims: members, providers, hospital care, billing and networks."""
