"""Silver layer: transform raw rows into deduplicated, validated claim and member records."""
