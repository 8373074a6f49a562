SELECT subject_id, wave, sex, visit_date, freezethaw, weight, height, weight / pow(nullif(height, 0) / 100, 2) AS bmi
FROM (
    SELECT *, unnest([40, 50, 60]) AS wave, unnest([vip40_date, vip50_date, vip60_date]) AS visit_date,
           unnest([vip40_freezethaw, vip50_freezethaw, vip60_freezethaw]) AS freezethaw,
           unnest([vip40_weight, vip50_weight, vip60_weight]) AS weight
    FROM subjects
)
