WITH RECURSIVE named AS (
    SELECT nullif(lower(trim(doc ->> '$.id', ' ')), '') AS a, nullif(lower(trim(doc ->> '$.aliases', ' ')), '') AS b
    FROM docs
    WHERE ends_with(index_name, '--vardict')
), links AS MATERIALIZED (
    SELECT a, b FROM named UNION SELECT b, a FROM named
), reached AS (
    SELECT a AS variable_name, a AS other FROM links WHERE a IS NOT NULL
    UNION
    SELECT variable_name, b FROM reached JOIN links ON a = other AND b IS NOT NULL
)
SELECT variable_name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY variable_name
