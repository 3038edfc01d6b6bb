WITH batches AS (SELECT *, false AS delivered FROM ${clean_batches})
SELECT * EXCLUDE (new_batches) FROM ${quality_months}
