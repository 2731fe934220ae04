WITH e AS (
  SELECT seq, action, id, description, unit, category, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS q,
         CASE WHEN coalesce(regexp_replace(date, '^\s+|\s+$', '', 'g'), '') = ''
              THEN strftime(TIMESTAMP '{now}', '%Y-%m-%dT%H:%M:%S.000Z')
              ELSE regexp_replace(date, '^\s+|\s+$', '', 'g') END AS d
  FROM expense_changes WHERE action = 'update'
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(a AS DECIMAL(38,18)) END AS av,
    coalesce(regexp_full_match(q, '-[0-9]+') AND TRY_CAST(q AS BIGINT) < 0, false) AS qneg,
    CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS qv,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
         THEN TRY_CAST(replace(replace(d, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS dv
  FROM e
), r AS (
  SELECT *, CASE WHEN NOT EXISTS (SELECT 1 FROM expenses x WHERE x.id = p.id) THEN 'unknown id'
                 ELSE CASE WHEN description IS NULL OR description = '' THEN 'missing description'
              WHEN NOT coalesce(av > 0, false) THEN 'bad amount'
              WHEN qneg THEN 'bad quantity'
              WHEN d IS NULL OR d = '' THEN 'missing date'
              WHEN dv IS NULL THEN 'bad date' END END AS reason
  FROM p
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                 FROM r WHERE reason IS NULL) WHERE rn = 1
)
SELECT x.id,
       CASE WHEN w.id IS NULL THEN x.description ELSE w.description END AS description,
       CASE WHEN w.id IS NULL THEN x.amount ELSE round(w.av, 2)::DECIMAL(18,2) END AS amount,
       CASE WHEN w.id IS NULL THEN x.quantity ELSE (CASE WHEN w.qv IS NULL OR w.qv = 0 THEN 1 ELSE w.qv END) END::INTEGER AS quantity,
       CASE WHEN w.id IS NULL THEN x.category ELSE coalesce(nullif(w.category, ''), 'General') END AS category,
       CASE WHEN w.id IS NULL THEN x.date ELSE w.dv END AS date,
       x.created_at,
       CASE WHEN w.id IS NULL THEN x.unit ELSE coalesce(w.unit, '') END AS unit
FROM expenses x LEFT JOIN w ON w.id = x.id
