WITH RECURSIVE annotated AS (
    SELECT doc ->> '$.CHEM_ID' AS chem_id, doc FROM docs
    WHERE ends_with(index_name, '--analytes') AND chem_id IS NOT NULL
), claims AS (
    SELECT DISTINCT chem_id, registry, doc ->> registry AS identifier
    FROM (SELECT *, unnest(['INCHIKEY', 'HMDB', 'KEGG', 'PUBCHEM']) AS registry FROM annotated)
), links AS MATERIALIZED (
    SELECT DISTINCT x.chem_id AS a, y.chem_id AS b FROM claims x JOIN claims y USING (registry, identifier)
), reached AS (
    SELECT chem_id, chem_id AS other FROM annotated
    UNION
    SELECT chem_id, b FROM reached JOIN links ON a = other
)
SELECT chem_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY chem_id
