-- Repeatable 80/20 split per leave label, and of leavers for the notice model.
labelled AS (
    SELECT company_id, employee_id, CASE WHEN status = 'Resigned' THEN 1 ELSE 0 END AS label, lead_time,
           ('0x' || substr(md5('42|split|' || company_id::VARCHAR || '|' || employee_id), 1, 8))::UBIGINT % 10000
               AS b_split,
           ('0x' || substr(md5('42|notice_split|' || company_id::VARCHAR || '|' || employee_id), 1, 8))::UBIGINT
               % 10000 AS b_notice
    FROM scored
),
split AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY label ORDER BY b_split, company_id, employee_id)
                        <= (count(*) OVER (PARTITION BY label) + 4) // 5 THEN 'test' ELSE 'train' END AS split
    FROM labelled
),
notice AS (
    SELECT company_id, employee_id,
           CASE WHEN row_number() OVER (ORDER BY b_notice, company_id, employee_id) <= (count(*) OVER () + 4) // 5
                THEN 'test' ELSE 'train' END AS notice_split
    FROM labelled WHERE label = 1 AND lead_time > 0
)
SELECT s.company_id, s.employee_id, s.label, s.split, n.notice_split
FROM split s LEFT JOIN notice n ON s.company_id = n.company_id AND s.employee_id = n.employee_id
