SELECT batch_id, quality_check, expected, observed, matches_expected
FROM reconciled_issues
