-- Every value of every document, at any depth.
SELECT doc_id, index_name, field, []::BIGINT[] AS list_order, value FROM doc_fields
UNION ALL
SELECT doc_id, index_name, field || child.step, list_order || child.place, child.value
FROM (
    SELECT doc_id, index_name, field, list_order, unnest(CASE json_type(value)
        WHEN 'OBJECT' THEN list_transform(map_entries(value::MAP(VARCHAR, JSON)),
            lambda e: {'step': '.' || e.key, 'place': []::BIGINT[], 'value': e.value})
        WHEN 'ARRAY' THEN list_transform(value::JSON[], lambda v, i: {'step': '', 'place': [i], 'value': v})
    END) AS child
    FROM doc_nodes
)
