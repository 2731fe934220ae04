WITH e AS (
  SELECT seq, action, id, description, unit, category, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS q,
         CASE WHEN coalesce(regexp_replace(date, '^\s+|\s+$', '', 'g'), '') = ''
              THEN strftime(TIMESTAMP '{now}', '%Y-%m-%dT%H:%M:%S.000Z')
              ELSE regexp_replace(date, '^\s+|\s+$', '', 'g') END AS d
  FROM expense_changes WHERE action = 'insert'
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(a AS DECIMAL(38,18)) END AS av,
    coalesce(regexp_full_match(q, '-[0-9]+') AND TRY_CAST(q AS BIGINT) < 0, false) AS qneg,
    CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS qv,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
         THEN TRY_CAST(replace(replace(d, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS dv
  FROM e
), r AS (SELECT *, CASE WHEN description IS NULL OR description = '' THEN 'missing description'
              WHEN NOT coalesce(av > 0, false) THEN 'bad amount'
              WHEN qneg THEN 'bad quantity'
              WHEN d IS NULL OR d = '' THEN 'missing date'
              WHEN dv IS NULL THEN 'bad date' END AS reason FROM p)
SELECT seq, (coalesce((SELECT max(id) FROM expenses), 0) + row_number() OVER (ORDER BY seq))::BIGINT AS id,
       description, round(av, 2)::DECIMAL(18,2) AS amount,
       (CASE WHEN qv IS NULL OR qv = 0 THEN 1 ELSE qv END)::INTEGER AS quantity,
       coalesce(nullif(category, ''), 'General') AS category, dv AS date,
       TIMESTAMP '{now}' AS created_at, coalesce(unit, '') AS unit
FROM r WHERE reason IS NULL ORDER BY seq
