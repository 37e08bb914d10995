SELECT
    quality_check,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(quality_check, '_')], ' ')
        AS check_label,
    coalesce(found, 0)::BIGINT AS observed_count
FROM (
    SELECT
        sum(COLUMNS(* EXCLUDE (batch_id, claim_rows))),
        (SELECT count(*) - count(DISTINCT claim_id) FROM claims) AS duplicate_claim_ids
    FROM batch_issues
) UNPIVOT INCLUDE NULLS (found FOR quality_check IN (COLUMNS(*)))
