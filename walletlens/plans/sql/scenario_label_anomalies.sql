-- Scenarios with missing, padded or case-variant labels.
WITH labels AS (
    SELECT scenario_id, category, sub_category,
           regexp_replace(category, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS cat_trim,
           regexp_replace(sub_category, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS sub_trim
    FROM scenario_dim
),
cat_canon AS (
    SELECT folded, spelling FROM (
        SELECT lower(cat_trim) AS folded, cat_trim AS spelling,
               row_number() OVER (PARTITION BY lower(cat_trim) ORDER BY count(*) DESC, cat_trim ASC) AS pick
        FROM labels WHERE category IS NOT NULL GROUP BY cat_trim
    ) WHERE pick = 1
),
sub_canon AS (
    SELECT folded, spelling FROM (
        SELECT lower(sub_trim) AS folded, sub_trim AS spelling,
               row_number() OVER (PARTITION BY lower(sub_trim) ORDER BY count(*) DESC, sub_trim ASC) AS pick
        FROM labels WHERE sub_category IS NOT NULL GROUP BY sub_trim
    ) WHERE pick = 1
),
flagged AS (
    SELECT l.scenario_id, l.category, l.sub_category,
           concat_ws(',',
               CASE WHEN l.category IS NULL THEN 'category:null' END,
               CASE WHEN l.category <> l.cat_trim THEN 'category:blank' END,
               CASE WHEN l.cat_trim <> c.spelling THEN 'category:case' END,
               CASE WHEN l.sub_category IS NULL THEN 'sub_category:null' END,
               CASE WHEN l.sub_category <> l.sub_trim THEN 'sub_category:blank' END,
               CASE WHEN l.sub_trim <> s.spelling THEN 'sub_category:case' END) AS issues
    FROM labels AS l
    LEFT JOIN cat_canon AS c ON lower(l.cat_trim) = c.folded
    LEFT JOIN sub_canon AS s ON lower(l.sub_trim) = s.folded
)
SELECT * FROM flagged WHERE issues <> ''
