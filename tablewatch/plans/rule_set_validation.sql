-- Distinct rule-set entries with split names, bare predicates and a validity flag.
WITH entries AS (
    SELECT DISTINCT qualified_name, predicate FROM rule_set
), split AS (
    SELECT *, string_split(qualified_name, '.') AS parts FROM entries
), named AS (
    SELECT qualified_name, predicate,
        CASE WHEN len(parts) = 2 AND trim(parts[1]) <> '' AND trim(parts[2]) <> '' THEN trim(parts[1]) END AS schema_name,
        CASE WHEN len(parts) = 2 AND trim(parts[1]) <> '' AND trim(parts[2]) <> '' THEN trim(parts[2]) END AS table_name,
        regexp_replace(trim(predicate), '(?i)^where\b\s*', '') AS bare_predicate
    FROM split
)
SELECT *,
    coalesce(schema_name IS NOT NULL AND bare_predicate <> ''
        AND count(*) OVER (PARTITION BY schema_name, table_name) = 1, false) AS is_valid
FROM named
